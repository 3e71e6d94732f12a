"""Jobs that build star schema tables and export them as CSV folders.

Each job overwrites its output, so it is safe to rerun after an interruption. Reported totals are
computed by reading back the written files.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import sum_money
from loanloom.functions.columns import null_to_zero
from loanloom.functions.labels import DEFAULTED, LATE
from loanloom.operators import schedule, tape
from loanloom.operators.audit import control_counts, control_totals
from loanloom.operators.calendar import calendar_since_earliest
from loanloom.operators.tape_ledger import rebuild_ledger
from loanloom.schema import CALENDAR, CUSTOMERS, LOANS, PAYMENTS
from loanloom.session import run_concurrently
from loanloom.sources.book import Book
from loanloom.sources.csv_files import export_csv
from loanloom.sources.scratch import cached, materialize
from loanloom.sources.tape_files import read_tape

log = logging.getLogger(__name__)

EXPORT_TOTALS = (
    "table_name",
    "row_count",
    "defaulted_rows",
    "amount_total",
    "first_date",
    "last_date",
)


def export_book(spark: SparkSession, book: Book, output: str) -> Book:
    """Overwrite one CSV folder per table under ``output``, and return the tables as written."""
    write_tasks = [
        partial(export_csv, df, output, table.name) for table, df in book.items()
    ]
    return dict(zip(book, run_concurrently(spark, write_tasks)))


def export_tape(
    spark: SparkSession,
    tape_path: str,
    output: str,
    as_of: date,
    multiline: bool = True,
) -> DataFrame:
    """Export a raw tape as the four star schema tables and return one row of totals for each.

    Rejected records are written to ``output/quarantine`` with a reason. Duplicate loans are kept.
    """
    with cached(tape.screen(read_tape(spark, tape_path, multiline))) as screened:
        tape.get_rejected_records(screened).write.parquet(
            f"{output}/quarantine", mode="overwrite"
        )
        records = tape.get_valid_records(screened)
        book = {
            CUSTOMERS: tape.build_customers(records),
            LOANS: tape.build_loans(records),
            CALENDAR: calendar_since_earliest(records, "issue_d", as_of),
            PAYMENTS: rebuild_ledger(records, as_of).select(*PAYMENTS.columns),
        }
        return control_totals(export_book(spark, book, output)).select(*EXPORT_TOTALS)


def quarantine_rejects(raw_tape: DataFrame, folder: str) -> DataFrame:
    """Write a tape's full rejected records to a new ``folder`` and return them as written."""
    rejects = tape.get_rejected_records(tape.screen(raw_tape))
    rejects.write.parquet(folder)
    return raw_tape.sparkSession.read.schema(rejects.schema).parquet(folder)


def export_ledger_from_terms(
    loans: DataFrame, notices: DataFrame, output: str, as_of: date
) -> DataFrame:
    """Export the ledger built from loan terms and notices, and the loans with derived statuses.

    Row and default counts are written to ``output/control_totals``. Returns one row per loan with
    its status and installment totals. The written ledger is read back only once.
    """
    ledger = export_csv(
        schedule.apply_outcomes(loans, notices, as_of), output, PAYMENTS.name
    )
    with cached(_aggregate_by_loan(ledger)) as loan_totals:
        ledger_statuses = loan_totals.withColumn(
            "status", F.when(F.col("defaulted_rows") > 0, DEFAULTED)
        )
        updated_loans = schedule.derive_loan_status(
            loans, ledger_statuses, one_per_loan=True
        )
        exported_loans = export_csv(updated_loans, output, LOANS.name)
        totals = control_totals(
            {LOANS: exported_loans, PAYMENTS: loan_totals}, counted=[PAYMENTS]
        )
        counts = totals.select("table_name", "row_count", "defaulted_rows")
        for table_counts in export_csv(counts, output, "control_totals").collect():
            log.info("Wrote %s: %d rows, %d of them defaulted", *table_counts)
        return materialize(
            _build_loan_report(exported_loans, loan_totals), "loan-report"
        )


def _aggregate_by_loan(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("loan_id").agg(
        *control_counts(PAYMENTS),
        F.count_if(F.col("status") == LATE).alias("late_installments"),
        sum_money("amount_due").alias("amount_due"),
        sum_money("amount_paid").alias("amount_paid"),
        F.min("payment_id").alias("first_payment_id"),
    )


def _build_loan_report(loans: DataFrame, loan_totals: DataFrame) -> DataFrame:
    return loans.join(loan_totals, "loan_id", "left").select(
        "loan_id",
        "loan_status",
        null_to_zero("row_count").alias("installments"),
        *[
            null_to_zero(name).alias(name)
            for name in ("late_installments", "amount_due", "amount_paid")
        ],
        "first_payment_id",
    )
