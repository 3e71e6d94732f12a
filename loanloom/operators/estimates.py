"""Approximate reports that accept a small, bounded error to avoid sorting or deduplication.

All inputs are staged tables. Each task builds sketches locally; only the sketches are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.dates import month_start
from loanloom.operators.joins import lookup_join
from loanloom.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 registers give distinct counts with a standard error of about 0.8%.
HLL_REGISTER_BITS = 14

DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def days_late_quantiles(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of payment delays per loan type and due year."""
    late_payments = payments.filter((F.col("days_late") > 0) & F.isnotnull("due_date"))
    quantiles = F.percentile_approx(
        "days_late", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup_join(late_payments, loans.select("loan_id", "loan_type"), "loan_id")
        .groupBy("loan_type", F.year("due_date").alias("due_year"))
        .agg(
            F.count("*").alias("late_installments"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ],
        )
    )


def late_borrowers(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate distinct billed and late borrowers per month, and distinct late ones to date."""
    borrowers = loans.select("loan_id", "customer_id").filter(
        F.isnotnull("customer_id")
    )
    monthly_sketches = (
        lookup_join(payments.filter(F.isnotnull("due_date")), borrowers, "loan_id")
        .groupBy(month_start("due_date").alias("due_month"))
        .agg(
            F.count("*").alias("installments"),
            _hll_sketch(F.col("customer_id")).alias("billed"),
            _hll_sketch(F.when(F.col("days_late") > 0, F.col("customer_id"))).alias(
                "late"
            ),
        )
    )
    # The window merges one fixed-size sketch per calendar month.
    late_to_date = F.hll_union_agg("late").over(Window.orderBy("due_month"))
    return monthly_sketches.select(
        "due_month",
        "installments",
        F.hll_sketch_estimate("billed").alias("billed_borrowers"),
        F.hll_sketch_estimate("late").alias("late_borrowers"),
        F.hll_sketch_estimate(late_to_date).alias("late_borrowers_to_date"),
    )


def exposure_percentiles(customer_totals: DataFrame) -> DataFrame:
    """Assign each ``customer_exposures`` row an approximate percentile (1-100) without sorting."""
    exposures = materialize(
        customer_totals.select("customer_id", "total_ead"), "exposures"
    )
    cutoffs = exposures.approxQuantile(
        "total_ead", [percent / 100 for percent in range(1, 100)], 1 / QUANTILE_ACCURACY
    )
    cutoffs_below = F.filter(
        F.lit(cutoffs).cast("array<double>"),
        lambda cutoff: cutoff < F.col("total_ead").cast("double"),
    )
    return exposures.withColumn("exposure_percentile", F.size(cutoffs_below) + 1)


def _hll_sketch(customer_id: Column) -> Column:
    return F.hll_sketch_agg(customer_id, HLL_REGISTER_BITS)
