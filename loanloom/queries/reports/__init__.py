"""Portfolio reports beyond the standard KPIs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import delinquency, estimates, exposure, portfolio, vintage
from loanloom.operators.roll_rates import (
    observed_roll_rates,
    project_bucket_distribution,
)
from loanloom.queries.inputs import BOOK_AS_OF, Inputs

HISTORY_START = date(2021, 1, 1)


def segment_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute default rate, portfolio at risk and recovery by segment, with subtotals and a grand total."""
    inputs = Inputs(spark, folder)
    return portfolio.segment_scorecard(
        inputs.staged_loans, inputs.staged_customers, inputs.staged_payments
    )


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize loans, arrears and payment behavior in one row per customer."""
    inputs = Inputs(spark, folder)
    return portfolio.customer_summary(
        inputs.staged_loans, inputs.staged_customers, inputs.staged_payments
    )


def top_risky_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten customers by exposure at default in each region."""
    return exposure.top_customers_by_region(Inputs(spark, folder).customer_exposures)


def fiscal_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate amounts billed, amounts collected and cash received by fiscal quarter."""
    inputs = Inputs(spark, folder)
    return portfolio.fiscal_collections(inputs.staged_payments, inputs.calendar)


def arrears_history(
    spark: SparkSession,
    folder: str,
    as_of: date = BOOK_AS_OF,
    since: date = HISTORY_START,
) -> DataFrame:
    """Report loans and amounts in arrears at each month end before the as-of date."""
    last_month_end = as_of.replace(day=1) - timedelta(days=1)
    return delinquency.arrears_history(
        Inputs(spark, folder).staged_payments, since, last_month_end
    )


def vintage_cumulative_defaults(
    spark: SparkSession, folder: str, as_of: date = BOOK_AS_OF
) -> DataFrame:
    """Compute the cumulative default rate by origination month and months on book."""
    inputs = Inputs(spark, folder)
    return vintage.cumulative_default_curves(
        inputs.staged_loans, inputs.staged_payments, as_of
    )


def roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute transition rates between days-past-due buckets across consecutive installments."""
    return observed_roll_rates(Inputs(spark, folder).staged_payments)


def roll_rate_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the days-past-due bucket distribution twelve installments ahead."""
    return project_bucket_distribution(Inputs(spark, folder).staged_payments)


def delinquency_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run of consecutive late installments, its severity and whether the loan cured."""
    return delinquency.delinquency_spells(Inputs(spark, folder).staged_payments)


def approx_days_late_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of days late by loan type and due year."""
    inputs = Inputs(spark, folder)
    return estimates.days_late_quantiles(inputs.staged_loans, inputs.staged_payments)


def approx_late_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct counts of billed, late and ever-late borrowers."""
    inputs = Inputs(spark, folder)
    return estimates.late_borrowers(inputs.staged_loans, inputs.staged_payments)


def approx_exposure_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the exposure percentile of each customer with defaulted loans."""
    return estimates.exposure_percentiles(Inputs(spark, folder).customer_exposures)
