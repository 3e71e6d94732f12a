"""Queries that build and reconcile the ledger using loan terms and servicing notices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import schedule
from loanloom.queries.inputs import BOOK_AS_OF, Inputs


def expand_schedule(
    spark: SparkSession, folder: str, as_of: date = BOOK_AS_OF
) -> DataFrame:
    """Expand each loan's terms into the 30-day installments due by ``as_of``."""
    return schedule.expand_schedule(Inputs(spark, folder).loans, as_of)


def apply_outcomes(
    spark: SparkSession, folder: str, as_of: date = BOOK_AS_OF
) -> DataFrame:
    """Build the ledger by applying recorded defaults and late payments to the schedule."""
    inputs = Inputs(spark, folder)
    return schedule.apply_outcomes(inputs.loans, inputs.notices, as_of)


def rollup_loan_status(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each loan's status from its installments and compare it with the stored status."""
    inputs = Inputs(spark, folder)
    return schedule.compare_loan_status(inputs.loans, inputs.payments)


def assign_payment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive payment IDs from 1 across the ledger, ordered by loan and due date."""
    renumbered_df = schedule.renumber_payments(Inputs(spark, folder).payments)
    return renumbered_df.select(
        "payment_id", "loan_id", "new_payment_id", "installment_no"
    )


def schedule_reconcile(
    spark: SparkSession, folder: str, as_of: date = BOOK_AS_OF
) -> DataFrame:
    """Find missing, unscheduled, duplicate and misbilled installments in the stored ledger."""
    inputs = Inputs(spark, folder)
    expected_df = schedule.expand_schedule(inputs.loans, as_of)
    return schedule.reconcile_schedule(expected_df, inputs.payments)
