"""Validate load files against the star schema's declared types, primary keys and foreign keys.

Parquet enforces none of these, so they are checked with queries. The ``*_report`` functions profile
raw string tables; ``cast_and_validate_rows`` and the ``reject_*`` steps validate each row on load.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import null_to_zero
from loanloom.functions.parsing import is_blank, read_declared
from loanloom.operators.frames import union_all
from loanloom.operators.joins import count_per_key, flag_unmatched, lookup_join
from loanloom.schema import Table
from loanloom.sources.book import Book
from loanloom.sources.csv_files import WRONG_FIELD_COUNT, ragged_line
from loanloom.sources.scratch import ScratchFolder

# Rejection reasons. The first one that applies to a row takes precedence.
BAD_TYPE = "bad_type"
NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
ORPHAN = "orphan"
REJECT_REASONS = (BAD_TYPE, NULL_KEY, REPEATED_KEY, ORPHAN)

RawTables = Mapping[Table, DataFrame]


def type_report(raw_tables: RawTables) -> DataFrame:
    """Count each column's blank values and values that do not match the declared type."""
    return union_all(
        _count_column_errors(table, raw_df) for table, raw_df in raw_tables.items()
    )


def primary_key_report(raw_tables: RawTables) -> DataFrame:
    """Report duplicate and null primary keys. Blank and unparseable keys both count as null."""
    return union_all(
        _count_keys(raw_df, table, table.key)
        .filter((F.col("n") > 1) | F.isnull("key"))
        .select(F.lit(table.raw_name).alias("table_name"), _key_as_string(), "n")
        for table, raw_df in raw_tables.items()
    )


def foreign_key_report(raw_tables: RawTables) -> DataFrame:
    """Report foreign key values that have no matching row in the parent file."""
    return union_all(
        _find_orphan_keys(
            _count_keys(raw_df, table, fk.column),
            _count_keys(raw_tables[fk.parent], fk.parent, fk.parent.key),
        ).select(F.lit(fk.name).alias("relation"), _key_as_string(), "n")
        for table, raw_df in raw_tables.items()
        for fk in table.foreign_keys
    )


def count_key_violations(book: Book) -> DataFrame:
    """Count the rows of a typed book that violate each primary or foreign key constraint."""

    def select_key(table: Table, column: str) -> DataFrame:
        return book[table].select(F.col(column).alias("key"))

    pk_counts = {
        table: count_per_key(select_key(table, table.key), "key") for table in book
    }
    violations = {}
    for table, key_counts in pk_counts.items():
        violations[f"{table.name}_key"] = key_counts.filter(
            (F.col("count") > 1) | F.isnull("key")
        )
        for fk in table.foreign_keys:
            fk_counts = select_key(table, fk.column).groupBy("key").count()
            violations[fk.name] = _find_orphan_keys(fk_counts, pk_counts[fk.parent])
    return union_all(
        key_counts.agg(
            F.lit(rule).alias("rule_name"), null_to_zero(F.sum("count")).alias("n")
        )
        for rule, key_counts in violations.items()
    )


def cast_and_validate_rows(raw_df: DataFrame, table: Table) -> DataFrame:
    """Cast a load file to its schema and set ``reason`` on rows with a failed cast or null key.

    Rejected rows keep their raw strings in ``record``, since casting discards invalid values.
    Lines with too many or too few fields are also rejected, and preserved in full in ``line``.
    """
    typed_df = raw_df.select(
        *[_cast_column(table, name).alias(name) for name in table.columns],
        F.struct(*table.columns).alias("record"),
        ragged_line(raw_df).alias("line"),
    )
    cast_failures = [
        F.isnull(name) & ~is_blank(F.col(f"record.{name}")) for name in table.columns
    ]
    reason = F.when(F.isnotnull("line"), WRONG_FIELD_COUNT)
    reason = reason.when(F.greatest(*cast_failures), BAD_TYPE).when(
        F.isnull(table.key), NULL_KEY
    )
    record = F.when(F.isnotnull("reason"), F.col("record"))
    return typed_df.withColumn("reason", reason).withColumn("record", record)


def reject_duplicate_keys(
    typed_df: DataFrame, table: Table, scratch: ScratchFolder
) -> DataFrame:
    """Mark rows with duplicate keys as rejected, accepting one if all copies are identical."""
    rows = scratch.materialize(
        typed_df.withColumn("_row", F.monotonically_increasing_id()), "rows"
    )
    values = F.struct(*table.columns[1:])
    survivor_id = F.when(F.min(values) == F.max(values), F.min("_row")).otherwise(-1)
    duplicates = (
        rows.filter(F.isnull("reason"))
        .groupBy(table.key)
        .agg(survivor_id.alias("_survivor"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    joined = lookup_join(
        rows, scratch.materialize(duplicates, "repeated-keys"), table.key, "left"
    )
    return _mark_rejected(
        joined, F.col("_row") != F.col("_survivor"), REPEATED_KEY
    ).select(*typed_df.columns)


def reject_orphans(rows: DataFrame, table: Table, parents: Book) -> DataFrame:
    """Mark rows as rejected if a non-null foreign key is missing from the loaded ``parents``."""
    for fk in table.foreign_keys:
        parent_keys = parents[fk.parent].select(fk.parent.key)
        flagged = flag_unmatched(rows, fk.column, parent_keys, "_orphan")
        rows = _mark_rejected(flagged, F.col("_orphan"), ORPHAN).drop("_orphan")
    return rows


def _mark_rejected(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    return rows.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def _cast_column(table: Table, column: str) -> Column:
    return read_declared(F.col(column), table.types[column])


def _count_column_errors(table: Table, raw_df: DataFrame) -> DataFrame:
    def count_errors(column: str) -> Column:
        blank = is_blank(F.col(column))
        return F.struct(
            F.lit(table.raw_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count_if(blank).alias("null_values"),
            F.count_if(~blank & _cast_column(table, column).isNull()).alias(
                "bad_values"
            ),
        )

    error_counts = F.array(*[count_errors(column) for column in table.columns])
    return raw_df.agg(error_counts.alias("faults")).select(F.inline("faults"))


def _count_keys(raw_df: DataFrame, table: Table, column: str) -> DataFrame:
    return raw_df.groupBy(_cast_column(table, column).alias("key")).agg(
        F.count("*").alias("n")
    )


def _find_orphan_keys(fk_counts: DataFrame, pk_counts: DataFrame) -> DataFrame:
    """Return the rows of ``fk_counts`` whose non-null key is missing from ``pk_counts``.

    Spark would push an anti join below the aggregation, sending all rows of a hot key to one task.
    """
    parent_keys = pk_counts.select(F.col("key").alias("parent"))
    joined = fk_counts.filter(F.isnotnull("key")).join(
        parent_keys, F.col("key") == F.col("parent"), "left"
    )
    return joined.filter(F.isnull("parent")).drop("parent")


def _key_as_string() -> Column:
    return F.col("key").cast("string").alias("key_value")
