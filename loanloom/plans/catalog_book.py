"""Store the loan book in a catalog database, with persistent views and risk scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.plans.views import create_views
from loanloom.schema import LOANS, STAR_SCHEMA_TABLES, Table
from loanloom.scoring.model import PROBABILITY
from loanloom.session import run_concurrently
from loanloom.sources.book import Book
from loanloom.sources.catalog import validate_database_name, create_database
from loanloom.sources.csv_files import read_typed_csv
from loanloom.sources.scratch import cached

RISK_SCORES = "dim_risk_score"
RISK_SCORE_SCHEMA = f"loan_id bigint, {PROBABILITY} double"


def create_book_tables_and_views(
    spark: SparkSession, database: str, location: str | None = None
) -> list[str]:
    """Create any missing tables as empty tables and replace the sixteen persistent views."""
    create_database(spark, database, location)
    for table in STAR_SCHEMA_TABLES:
        _create_table(spark, f"{database}.{table.name}", table.schema)
    return create_views(spark, database)


def overwrite_book_tables(spark: SparkSession, book: Book, database: str) -> None:
    """Overwrite the given tables. Views reflect the new data without being recreated."""

    def overwrite_table(table: Table) -> None:
        df = book[table].select(*table.columns)
        df.write.insertInto(
            f"{validate_database_name(database)}.{table.name}", overwrite=True
        )

    run_concurrently(spark, [partial(overwrite_table, table) for table in book])


def load_risk_scores(spark: SparkSession, csv_path: str, database: str) -> DataFrame:
    """Overwrite ``dim_risk_score`` from an exported CSV folder and return the table.

    Raises ``ValueError`` and leaves the table unchanged if any loan id is duplicated or unknown.
    """
    table_name = f"{validate_database_name(database)}.{RISK_SCORES}"
    loans = spark.table(f"{database}.{LOANS.name}").select(
        "loan_id", F.lit(True).alias("known")
    )
    with cached(read_typed_csv(spark, csv_path, RISK_SCORE_SCHEMA)) as scores:
        score_counts = scores.groupBy("loan_id").count().join(loans, "loan_id", "left")
        violations = score_counts.agg(
            F.count_if(F.col("count") > 1), F.count_if(F.isnull("known"))
        )
        duplicate_count, unknown_count = violations.first()
        if duplicate_count or unknown_count:
            raise ValueError(
                f"{csv_path} has {duplicate_count} repeated and {unknown_count} unknown loans"
            )
        _create_table(spark, table_name, RISK_SCORE_SCHEMA)
        scores.write.insertInto(table_name, overwrite=True)
    return spark.table(table_name)


def _create_table(spark: SparkSession, table_name: str, schema: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet")
