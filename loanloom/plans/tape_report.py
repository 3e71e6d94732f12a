"""End-to-end pipeline from a raw loan tape to Parquet tables, views and the vintage report."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators import tape
from loanloom.operators.calendar import calendar_since_earliest
from loanloom.operators.constraints import count_key_violations
from loanloom.operators.tape_ledger import rebuild_ledger
from loanloom.operators.vintage import COHORT_COLUMNS
from loanloom.plans.progress import Progress, StageListener
from loanloom.plans.views import publish_views
from loanloom.schema import CALENDAR, CUSTOMERS, LOANS, PAYMENTS, STAR_SCHEMA_TABLES
from loanloom.session import run_concurrently
from loanloom.sources.book import Book, table_path
from loanloom.sources.filesystem import Location
from loanloom.sources.tape_files import read_tape


def build_vintage_report(
    spark: SparkSession,
    tape_path: str,
    output: str,
    as_of: date,
    on_finished: StageListener | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load a tape into a loan book, validate its keys, publish views and return the vintage report.

    Records are deduplicated by loan ID, keeping the last one. Earlier duplicates are written to
    ``superseded_records`` and invalid records to ``rejected_records``. Each stage is checkpointed
    as a Parquet table under ``output``, so rerunning an interrupted call skips completed stages.
    """
    inputs = (Location(spark, tape_path).fingerprint(), as_of, multiline)
    progress = Progress(spark, output, inputs, on_finished)

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = table_path(output, name)
        progress.run(name, lambda: build().write.parquet(path, mode="overwrite"))
        return spark.read.parquet(path)

    read_raw_tape = partial(read_tape, spark, tape_path, multiline)
    screened_df = run_stage("screened_records", lambda: tape.screen(read_raw_tape()))
    current_df = run_stage(
        "current_records",
        lambda: tape.current_records(tape.get_valid_records(screened_df)),
    )
    stage_builders = {
        PAYMENTS.name: lambda: rebuild_ledger(current_df, as_of).select(
            *PAYMENTS.columns
        ),
        CUSTOMERS.name: lambda: tape.build_customers(current_df),
        LOANS.name: lambda: tape.build_loans(current_df).select(*LOANS.columns),
        CALENDAR.name: lambda: calendar_since_earliest(current_df, "issue_d", as_of),
        "rejected_records": lambda: tape.get_rejected_records(screened_df),
        "superseded_records": lambda: _get_superseded_records(
            tape.get_valid_records(screened_df), current_df
        ),
    }
    stages = [partial(run_stage, name, build) for name, build in stage_builders.items()]
    stage_outputs = dict(zip(stage_builders, run_concurrently(spark, stages)))
    book = {table: stage_outputs[table.name] for table in STAR_SCHEMA_TABLES}
    progress.run("key_check", lambda: validate_key_constraints(book))
    publish_views(spark, book)
    return run_stage(
        "vintage_report", lambda: spark.table("kpi_vintage_analysis")
    ).orderBy(*COHORT_COLUMNS)


def validate_key_constraints(book: Book) -> None:
    """Check the book's primary and foreign keys, raising a ``ValueError`` that lists any violations."""
    if violations := sorted(
        count_key_violations(book).filter(F.col("n") > 0).collect()
    ):
        details = ", ".join(
            f"{constraint} ({row_count} rows)" for constraint, row_count in violations
        )
        raise ValueError(f"The book breaks its keys: {details}")


def _get_superseded_records(valid_df: DataFrame, current_df: DataFrame) -> DataFrame:
    return valid_df.join(current_df, "record_no", "left_anti").withColumn(
        "reason", F.lit("superseded")
    )
