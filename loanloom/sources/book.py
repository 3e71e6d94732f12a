"""Read the loan book's four star schema tables from Parquet, CSV or the catalog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loanloom.schema import STAR_SCHEMA_TABLES, Table
from loanloom.sources.csv_files import (
    RAGGED_LINE_COLUMN,
    read_text_csv,
    fail_on_ragged_lines,
)
from loanloom.sources.filesystem import Location

Book = Mapping[Table, DataFrame]


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a Parquet table under ``folder``."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, table_name))


def read_book(
    spark: SparkSession, folder: str, tables: Sequence[Table] = STAR_SCHEMA_TABLES
) -> Book:
    """Read the loan book from a folder of Parquet tables."""
    return {table: read_table(spark, folder, table.name) for table in tables}


def read_catalog_book(
    spark: SparkSession, database: str, tables: Sequence[Table] = STAR_SCHEMA_TABLES
) -> Book:
    """Read the loan book from a database in the session catalog."""
    return {table: spark.table(f"{database}.{table.name}") for table in tables}


def read_csv_book(
    spark: SparkSession, folder: str, tables: Sequence[Table] = STAR_SCHEMA_TABLES
) -> Book:
    """Read the loan book from trusted CSV files. A ragged line or invalid cast fails the job."""
    return {
        table: fail_on_ragged_lines(read_raw_csv(spark, folder, table)).select(
            *map(_cast_strictly, StructType.fromDDL(table.schema))
        )
        for table in tables
    }


def locate_raw_csv(spark: SparkSession, folder: str, table: Table) -> Location:
    """Find the CSV file, or folder of CSV files, for ``table``."""
    candidate_names = [
        name + suffix
        for name in (table.name, table.raw_name)
        for suffix in ("", ".csv")
    ]
    for name in candidate_names:
        if (location := Location(spark, folder) / name).exists():
            return location
    raise FileNotFoundError(f"{folder} holds none of {', '.join(candidate_names)}")


def read_raw_csv(
    spark: SparkSession, folder: str, table: Table, multiline: bool = True
) -> DataFrame:
    """Read a table's declared columns from raw CSV as strings, plus the corrupt record column."""
    path = locate_raw_csv(spark, folder, table).path
    return read_text_csv(spark, path, table.columns, multiline).select(
        *table.columns, RAGGED_LINE_COLUMN
    )


def _cast_strictly(field: StructField) -> Column:
    raw_value = F.col(field.name)
    cast_error = F.raise_error(
        F.concat(F.lit(f"Cannot read {field.name} from "), raw_value)
    )
    typed_value = F.coalesce(raw_value.try_cast(field.dataType), cast_error)
    return F.when(raw_value.isNotNull(), typed_value).alias(field.name)
