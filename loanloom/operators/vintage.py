"""Vintage reports: loan performance by origination month and months on book.

All inputs are staged tables. The results have at most one row per pair of calendar months.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import share
from loanloom.functions.columns import null_to_zero
from loanloom.functions.dates import (
    inclusive_range,
    month_start,
    calendar_months_between,
)
from loanloom.operators.joins import lookup_join
from loanloom.operators.staging import is_installment_defaulted

COHORT_COLUMNS = ("vintage_month", "months_on_book")


def cohort_counts(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Count installments per origination month and calendar month on book.

    The column names are kept for dashboard compatibility but can be misleading:
    ``loans_in_cohort`` counts installments, and ``cumulative_defaults`` counts defaulted
    installments. The latter only looks cumulative because a defaulted loan keeps missing
    installments. For true cumulative rates, see ``cumulative_default_curves``.
    """
    months_on_book = calendar_months_between("vintage_month", "due_date").alias(
        "months_on_book"
    )
    return (
        lookup_join(payments, _get_loan_vintages(loans), "loan_id")
        .groupBy("vintage_month", months_on_book)
        .agg(
            F.count("*").alias("loans_in_cohort"),
            F.count_if(is_installment_defaulted()).alias("cumulative_defaults"),
        )
    )


def with_cohort_rate(counts: DataFrame) -> DataFrame:
    """Add the installment default rate to the output of ``cohort_counts``."""
    return counts.withColumn(
        "cohort_default_rate", share("cumulative_defaults", "loans_in_cohort")
    )


def vintage_analysis(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return default rates grouped and sorted by origination month and months on book."""
    return with_cohort_rate(cohort_counts(loans, payments)).orderBy(*COHORT_COLUMNS)


def cohort_snapshot(analysis: DataFrame, months_on_book: int = 6) -> DataFrame:
    """Rank ``vintage_analysis`` cohorts by rounded rate at ``months_on_book``, highest first."""
    rank = F.rank().over(Window.orderBy(F.desc("cohort_default_rate")))
    return (
        analysis.filter(F.col("months_on_book") == months_on_book)
        .drop("months_on_book")
        .withColumn("worst_cohort_rank", rank.cast("bigint"))
    )


def preview_vintage_analysis(analysis: DataFrame, num_rows: int = 20) -> DataFrame:
    """Return the first rows of ``vintage_analysis``. Their counts still cover the whole ledger."""
    return analysis.orderBy(*COHORT_COLUMNS).limit(num_rows)


def cumulative_default_curves(
    loans: DataFrame, payments: DataFrame, as_of: date
) -> DataFrame:
    """Return each vintage's cumulative loan default rate for every month on book up to ``as_of``.

    A loan defaults at its earliest defaulted installment, regardless of its ``loan_status``.
    """
    first_defaults = (
        payments.filter(is_installment_defaulted())
        .groupBy("loan_id")
        .agg(F.min("due_date").alias("defaulted_on"))
    )
    age_at_default = calendar_months_between("vintage_month", "defaulted_on")
    default_month = (
        F.when(age_at_default < 0, 0).otherwise(age_at_default).alias("month")
    )
    new_defaults = F.when(F.isnotnull("month"), F.struct("month", "count"))
    cohorts = (
        _get_loan_vintages(loans)
        .join(first_defaults, "loan_id", "left")
        .groupBy("vintage_month", default_month)
        .count()
        .groupBy("vintage_month")
        .agg(
            F.sum("count").alias("cohort_loans"),
            F.map_from_entries(F.collect_list(new_defaults)).alias("defaults_by_month"),
        )
    )

    month_offsets = inclusive_range(
        F.lit(0), calendar_months_between("vintage_month", F.lit(as_of))
    )
    vintage_window = Window.partitionBy("vintage_month").orderBy("months_on_book")
    running_defaults = F.sum(
        null_to_zero(F.try_element_at("defaults_by_month", "months_on_book"))
    ).over(vintage_window)
    return (
        cohorts.withColumn("months_on_book", F.explode(month_offsets))
        .select(
            *COHORT_COLUMNS, "cohort_loans", running_defaults.alias("defaulted_loans")
        )
        .withColumn("cumulative_default_rate", share("defaulted_loans", "cohort_loans"))
    )


def _get_loan_vintages(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id", month_start("origination_date").alias("vintage_month")
    )
