"""Generic DataFrame utilities shared by several operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanloom.session import estimate_size_bytes, shuffle_partitions

MIN_BYTES_TO_EXPAND = 64 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def merge_partial_totals(dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge partial totals by grouping on the ``by`` columns and summing all other columns."""
    sums = [F.sum(name).alias(name) for name in dfs[0].columns if name not in by]
    return union_all(dfs).groupBy(*by).agg(*sums)


def first_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order. Nulls sort first."""
    return _deduplicate_by_key(rows, key, order_by, F.min_by)


def last_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order_by`` order. Nulls sort first."""
    return _deduplicate_by_key(rows, key, order_by, F.max_by)


def repartition_for_explode(
    loans: DataFrame, key: str, sized_like: DataFrame
) -> DataFrame:
    """Repartition loans before exploding each into roughly thirty installments.

    Spark sizes partitions by input bytes, which leaves too few tasks for the exploded output.
    """
    num_partitions = 1 + estimate_size_bytes(sized_like) // MIN_BYTES_TO_EXPAND
    return loans.repartition(
        min(num_partitions, shuffle_partitions(loans.sparkSession)), key
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising ``ValueError`` rather than truncating above ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return collected


def _deduplicate_by_key(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Aggregate instead of using a window, so each task shuffles one row per key regardless of skew.
    value_columns = [name for name in rows.columns if name != key]
    deduped = rows.groupBy(key).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduped.select(key, "_row.*").select(*rows.columns)
