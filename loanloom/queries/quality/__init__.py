"""Data quality checks for the raw load files and the stored loan book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import constraints
from loanloom.queries.inputs import BOOK_AS_OF, Inputs
from loanloom.schema import CUSTOMERS, LOANS, PAYMENTS, STAR_SCHEMA_TABLES
from loanloom.sources.book import read_book, read_table


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Report blank values and type mismatches for each column of the raw load files."""
    return constraints.type_report(_read_raw_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and duplicate primary keys in the raw load files."""
    return constraints.primary_key_report(_read_raw_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report foreign keys in the raw load files with no matching customer, loan or calendar date."""
    return constraints.foreign_key_report(_read_raw_tables(spark, folder))


def check_stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each primary and foreign key constraint."""
    return constraints.count_key_violations(read_book(spark, folder))


def _read_raw_tables(spark: SparkSession, folder: str) -> constraints.RawTables:
    return {
        table: read_table(spark, folder, table.raw_name) for table in STAR_SCHEMA_TABLES
    }
