"""Skew-resistant many-to-one joins and per-key counts.

A pooled loan can account for a third of the ledger, and one borrower for a third of the loans.
Operators pre-aggregate the many side by the join key where possible, or else use ``lookup_join``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.session import estimate_size_bytes, fits_broadcast, shuffle_partitions

# Hot keys are detected by sampling. This only affects partitioning, never which rows are returned.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_MIN_HITS = 10
# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Target on-disk bytes per partition. The rows can be thirty times as large in memory.
TARGET_PARTITION_BYTES = 8 * 2**20
# Approximate upper bound on the distinct keys counted by one task.
KEYS_PER_TASK = 1_000_000

_SALT = "_salt"


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``dimension`` that has at most one row per ``key``.

    The dimension is broadcast if small enough. Otherwise both sides are shuffled once: hot keys
    are salted across all tasks, and only their dimension rows are replicated. If ``rows`` is small,
    such as a micro-batch, the dimension is filtered to matching keys before the shuffle.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``counted`` optionally names a
    dimension column of per-key row counts, used to detect hot keys instead of sampling.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), key, how)
    if fits_broadcast(join_keys := rows.select(key)):
        dimension = dimension.join(F.broadcast(join_keys), key, "left_semi")

    if counted:
        key_counts = dimension.select(
            key, (F.col(counted) * HOT_KEY_SAMPLE).alias("count")
        )
    else:
        key_counts = _sample_key_counts(rows, key)
    key_type = rows.schema[key].dataType.simpleString()
    is_hot = _is_hot_key(key_counts, F.xxhash64(F.col(key).try_cast(key_type)))
    num_salts = shuffle_partitions(rows.sparkSession)
    # Salting by input partition also separates identical rows, and is deterministic on retry.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted = rows.withColumn(_SALT, salt)
    return salted.join(dimension.withColumn(_SALT, all_salts), [key, _SALT], how).drop(
        _SALT
    )


def flag_unmatched(
    rows: DataFrame, column: str, keys: DataFrame, flag: str
) -> DataFrame:
    """Add a ``flag`` column marking non-null ``column`` values missing from the unique ``keys``."""
    known_keys = keys.toDF(column).withColumn(flag, F.lit(False))
    joined = lookup_join(rows, known_keys, column, "left")
    return joined.select(
        *rows.columns, F.coalesce(flag, F.isnotnull(column)).alias(flag)
    )


def repartition_by_key(rows: DataFrame, *key: str, sized_like: DataFrame) -> DataFrame:
    """Repartition ``rows`` by an unskewed ``key`` so that each partition fits in task memory.

    Spark sizes partitions by compressed bytes, which puts millions of installments into each.
    This is a no-op if the stored table given as ``sized_like`` is small enough to broadcast.
    """
    if fits_broadcast(sized_like):
        return rows
    num_partitions = 1 + estimate_size_bytes(sized_like) // TARGET_PARTITION_BYTES
    return rows.repartition(
        max(num_partitions, shuffle_partitions(rows.sparkSession)), *key
    )


def key_set(rows: DataFrame, *key: str, sized_like: DataFrame) -> DataFrame:
    """Select the keys and apply ``repartition_by_key`` for a sort-free semi or anti join."""
    keys = repartition_by_key(rows.select(*key), *key, sized_like=sized_like)
    return keys if fits_broadcast(sized_like) else keys.hint("shuffle_hash")


def count_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Count rows per key, including null, in bounded memory even for high-cardinality keys.

    A plain count holds every key a task has read in memory. Here only hot keys are aggregated
    map-side. The rest are counted after the shuffle, by a number of tasks that scales with the
    input. The input is counted and sampled eagerly, so materialize it first if it is expensive.
    """
    keys = rows.select(key)
    num_tasks = 1 + keys.count() // KEYS_PER_TASK
    if num_tasks == 1:
        return keys.groupBy(key).count()
    is_hot = _is_hot_key(_sample_key_counts(keys, key), F.xxhash64(key))
    cold_keys = keys.filter(~is_hot).repartition(
        max(num_tasks, shuffle_partitions(rows.sparkSession)), key
    )
    return (
        cold_keys.groupBy(key)
        .count()
        .unionByName(keys.filter(is_hot).groupBy(key).count())
    )


def _sample_key_counts(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(key).sample(HOT_KEY_SAMPLE, seed=0).groupBy(key).count()


def _is_hot_key(key_counts: DataFrame, key_hash: Column) -> Column:
    """Build a predicate for the most frequent keys, including null, valid on both join sides."""
    hot_keys = key_counts.filter(F.col("count") >= HOT_KEY_MIN_HITS).orderBy(
        F.desc("count")
    )
    return key_hash.isin(
        [value for (value,) in hot_keys.select(key_hash).take(MAX_HOT_KEYS)]
    )
