"""Queries for the staging views and the KPIs derived from them."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import default_rates, delinquency, exposure, vintage
from loanloom.queries.inputs import Inputs


def stg_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with null values filled."""
    return Inputs(spark, folder).staged_customers


def stg_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Return loans with a positive principal, filling null loan types and normalizing the status."""
    return Inputs(spark, folder).staged_loans


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return installments with null amounts filled, a normalized status and a days-past-due bucket."""
    return Inputs(spark, folder).staged_payments


def kpi_default_rate_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate across all loans."""
    return default_rates.overall_default_rate(stg_loan(spark, folder))


def kpi_default_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate by origination month."""
    return default_rates.default_rate_by_month(stg_loan(spark, folder))


def kpi_default_rate_mom_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each origination month's default rate with the previous and next months."""
    return default_rates.month_over_month(kpi_default_rate_by_month(spark, folder))


def kpi_default_rate_rolling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling average default rate over three origination months."""
    return default_rates.rolling_average(kpi_default_rate_by_month(spark, folder))


def kpi_default_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate by region, income band and loan type."""
    return default_rates.default_rate_by_segment(
        stg_loan(spark, folder), stg_customer(spark, folder)
    )


def kpi_default_rate_by_segment_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Compute segment default rates, merging labels that differ only in case or accents."""
    return default_rates.merge_label_variants(
        kpi_default_rate_by_segment(spark, folder)
    )


def kpi_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count approved and defaulted loans per segment, ordered by descending default rate."""
    return default_rates.default_funnel(kpi_default_rate_by_segment(spark, folder))


def kpi_delinquency_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate installment counts and amounts due by days-past-due bucket."""
    return delinquency.delinquency_buckets(stg_payments(spark, folder))


def kpi_portfolio_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of the outstanding balance owed on loans that have ever been delinquent."""
    return exposure.portfolio_at_risk(exposure.loan_totals(stg_payments(spark, folder)))


def kpi_ead_lgd(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exposure at default (EAD) and loss given default (LGD) for each defaulted loan."""
    return exposure.loss_given_default(Inputs(spark, folder).loan_exposures)


def kpi_recovery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the principal-weighted recovery rate on defaulted loans."""
    return exposure.recovery_rate(Inputs(spark, folder).loan_exposures)


def kpi_top_risky_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers with defaulted loans by exposure at default."""
    return exposure.rank_customers(Inputs(spark, folder).customer_exposures)


def kpi_vintage_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate by origination month and months on book."""
    return vintage.vintage_analysis(
        stg_loan(spark, folder), stg_payments(spark, folder)
    )


def kpi_cohort_6mo_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rank origination months by default rate at six months on book."""
    return vintage.cohort_snapshot(kpi_vintage_analysis(spark, folder))


def vintage_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first twenty rows of the vintage report."""
    return vintage.preview_vintage_analysis(kpi_vintage_analysis(spark, folder))
