"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the documents whose hash starts with its ``prefix`` of ``depth`` bits. Only buckets
over the size limit are split, on the next bit, so new documents affect only the shards they hash
to. The bucket directory is a table built from hashes and sizes alone; text is shuffled once, when
it is partitioned into shards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanloom.llm.documents import document_key, text_or_empty, row_struct
from loanloom.operators.frames import union_all
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize

HASH_BITS = 63
# Extra levels resolved per pass, beyond the depth that uniformly filled buckets would need.
LEVELS_PER_PASS = 4


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``shard`` column: the letter ``b`` followed by the bucket's hash prefix in binary.

    A shard holds at most ``max_bytes`` of UTF-8 text, except that an oversized document gets its
    own shard. The hash covers both ID and text, so duplicate texts and null IDs do not cause skew.
    Duplicate rows share a shard unless they overflow it, in which case they are salted. Null text
    counts as zero bytes, empty input yields no shards, and an existing ``shard`` column is replaced.
    Each shard is contained in a single partition of the result.
    """
    hashed_df = docs.drop("shard").select(
        F.shiftrightunsigned(F.xxhash64(*document_key()), 1).alias("hash"),
        F.octet_length(text_or_empty()).alias("bytes"),
        row_struct(),
    )
    return _assign_buckets(hashed_df, max_bytes).select(
        "row.*", _shard_name().alias("shard")
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int) -> DataFrame:
    """Write one Parquet file per ``assign_shards`` shard to a new ``path`` and read them back."""
    sharded_df = assign_shards(docs, max_bytes)
    sharded_df.write.partitionBy("shard").parquet(path)
    schema = sharded_df.drop("shard").schema.add("shard", StringType())
    return docs.sparkSession.read.schema(schema).parquet(path)


def build_bucket_directory(sizes_df: DataFrame, max_bytes: int) -> DataFrame:
    """Build buckets (``depth``, ``prefix``, ``bytes``, ``rows``) from ``hash`` and ``bytes`` rows.

    Empty buckets are omitted. A bucket whose rows all have the same hash cannot be split.
    """
    overflow_df = materialize(sizes_df.select("hash", "bytes"), "sizes")
    total_bytes = overflow_df.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + LEVELS_PER_PASS
    directory_parts = []
    while True:
        max_depth = min(max_depth, HASH_BITS)
        buckets_df = materialize(
            _split_levels(overflow_df, min_depth, max_depth, max_bytes), "buckets"
        )
        directory_parts.append(buckets_df.filter(~F.col("splits")).drop("splits"))
        pending_df = buckets_df.filter(
            F.col("splits") & (F.col("depth") == max_depth)
        ).select("prefix")
        if pending_df.isEmpty():
            return union_all(directory_parts)
        prefixed_df = overflow_df.withColumn(
            "prefix", _hash_prefix("hash", HASH_BITS, max_depth)
        )
        overflow_df = materialize(
            lookup_join(prefixed_df, pending_df, "prefix", "left_semi"), "sizes"
        )
        min_depth = max_depth + 1
        max_depth = max_depth + LEVELS_PER_PASS


def _split_levels(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets in the inclusive depth range whose parent splits, with a ``splits`` flag."""
    aggregations = [
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    deepest_level_df = (
        sizes_df.withColumns(
            {"rows": F.lit(1), "lowest": F.col("hash"), "highest": F.col("hash")}
        )
        .groupBy(_hash_prefix("hash", HASH_BITS, max_depth).alias("prefix"))
        .agg(*aggregations)
    )
    buckets_df = (
        deepest_level_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .groupBy(
            "depth", _hash_prefix("prefix", max_depth, F.col("depth")).alias("prefix")
        )
        .agg(*aggregations)
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = (F.sum("bytes").over(sibling_window) > max_bytes) & (
        F.min("lowest").over(sibling_window) < F.max("highest").over(sibling_window)
    )
    should_split = (F.col("bytes") > max_bytes) & (F.col("lowest") < F.col("highest"))
    return (
        buckets_df.withColumn("exists", (F.col("depth") == 0) | parent_splits)
        .filter(F.col("exists"))
        .select("depth", "prefix", "bytes", "rows", should_split.alias("splits"))
    )


def _assign_buckets(hashed_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return each ``row`` with the ``depth`` and ``prefix`` of its bucket."""
    needs_salting = (F.col("bytes") > max_bytes) & (F.col("rows") > 1)
    buckets_df = build_bucket_directory(hashed_df, max_bytes)
    directory_df = buckets_df.select("depth", "prefix", needs_salting.alias("jammed"))
    min_depth, any_needs_salting = directory_df.agg(
        F.min("depth"), F.bool_or("jammed")
    ).first()

    # The join key is the first min_depth bits, which identify a directory page of a few buckets.
    page_bits = min_depth or 0
    directory_pages_df = directory_df.withColumn(
        "page", _hash_prefix("prefix", F.col("depth"), page_bits)
    )
    keyed_df = hashed_df.withColumn("page", _hash_prefix("hash", HASH_BITS, page_bits))
    in_bucket = _hash_prefix("hash", HASH_BITS, F.col("depth")) == F.col("prefix")
    if not any_needs_salting:
        return (
            keyed_df.repartition("page")
            .join(directory_pages_df, "page")
            .filter(in_bucket)
        )

    overflow_df = (
        directory_pages_df.filter("jammed")
        .groupBy("page")
        .agg(F.collect_list(F.struct("depth", "prefix")))
    )
    in_overflowing_bucket = F.exists(
        "buckets",
        lambda bucket: _hash_prefix("hash", HASH_BITS, bucket["depth"])
        == bucket["prefix"],
    )
    salted_hash = F.shiftrightunsigned(
        F.xxhash64("hash", F.monotonically_increasing_id()), 1
    )
    rehashed_df = lookup_join(
        keyed_df, overflow_df.toDF("page", "buckets"), "page", "left"
    ).select(
        F.when(in_overflowing_bucket, salted_hash)
        .otherwise(F.col("hash"))
        .alias("hash"),
        "bytes",
        "row",
    )
    # Duplicate rows are salted by position, so materialize to keep the salted hashes stable.
    return _assign_buckets(materialize(rehashed_df, "salted"), max_bytes)


def _hash_prefix(col_name: str, bit_width: Column | int, depth: Column | int) -> Column:
    return F.call_function("shiftright", F.col(col_name), F.lit(bit_width - depth))


def _shard_name() -> Column:
    return F.concat(F.lit("b"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
