"""Default rates by loan count. All inputs are staged tables.

The windows here run over one row per calendar month, so they need no partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import SHARE, share
from loanloom.functions.dates import month_start
from loanloom.operators.joins import lookup_join
from loanloom.operators.staging import is_loan_defaulted

SEGMENT_COLUMNS = ("region", "income_band", "loan_type")

# Case- and accent-insensitive Unicode collation. Spaces remain significant.
FOLDING_COLLATION = "UNICODE_CI_AI"


def with_segment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the borrower's region and income band, dropping loans with no matching customer."""
    return lookup_join(
        loans, customers.select("customer_id", "region", "income_band"), "customer_id"
    )


def overall_default_rate(loans: DataFrame) -> DataFrame:
    """Return a single row with the default rate across all loans."""
    return _rates_by(loans).select(
        "default_rate", "total_loans", F.col("defaults").alias("defaulted_loans")
    )


def default_rate_by_month(loans: DataFrame) -> DataFrame:
    """Return the default rate of each origination month that has loans, oldest first."""
    return (
        _rates_by(loans, month_start("origination_date").alias("origination_month"))
        .withColumnRenamed("total_loans", "loans_originated")
        .orderBy("origination_month")
    )


def default_rate_by_segment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the default rate per region, income band and loan type, matching labels exactly."""
    return _rates_by(with_segment(loans, customers), *SEGMENT_COLUMNS)


def merge_label_variants(segments: DataFrame) -> DataFrame:
    """Merge ``default_rate_by_segment`` rows whose labels differ only in case or accents.

    Each merged label uses the spelling that sorts first, so the report is deterministic.
    The collation also equates other variants of a character, such as ``2`` and superscript two.
    """
    collated = [
        F.collate(column, FOLDING_COLLATION).alias(f"_{column}")
        for column in SEGMENT_COLUMNS
    ]
    merged = segments.groupBy(*collated).agg(
        *[F.min(column).alias(column) for column in SEGMENT_COLUMNS],
        F.sum("total_loans").alias("total_loans"),
        F.sum("defaults").alias("defaults"),
    )
    return merged.select(*SEGMENT_COLUMNS, "total_loans", "defaults", default_rate())


def default_funnel(segments: DataFrame) -> DataFrame:
    """Format ``default_rate_by_segment`` as an approved-to-defaulted funnel, highest rate first."""
    stage_names = {"total_loans": "loans_approved", "defaults": "loans_defaulted"}
    return segments.withColumnsRenamed(stage_names).orderBy(F.desc("default_rate"))


def month_over_month(monthly_rates: DataFrame) -> DataFrame:
    """Compare adjacent rows of ``default_rate_by_month``. Months without loans are skipped."""
    window = Window.orderBy("origination_month")
    previous_rate = F.lag("default_rate").over(window)
    return monthly_rates.select(
        "origination_month",
        "default_rate",
        previous_rate.alias("prev_month_default_rate"),
        (F.col("default_rate") - previous_rate).cast(SHARE).alias("mom_change"),
        F.lead("default_rate").over(window).alias("next_month_default_rate"),
    )


def rolling_average(monthly_rates: DataFrame, window_size: int = 3) -> DataFrame:
    """Average ``default_rate_by_month``, unweighted, over the trailing ``window_size`` rows."""
    window = Window.orderBy("origination_month").rowsBetween(
        1 - window_size, Window.currentRow
    )
    mean = share(F.sum("default_rate").over(window), F.count("*").over(window))
    return monthly_rates.select(
        "origination_month",
        "default_rate",
        mean.alias(f"rolling_{window_size}mo_avg_default_rate"),
    )


def default_counts() -> list[Column]:
    """Return the ``total_loans`` and ``defaults`` aggregates. The latter is null on empty input."""
    return [
        F.count("*").alias("total_loans"),
        F.sum(is_loan_defaulted().cast("int")).alias("defaults"),
    ]


def default_rate() -> Column:
    """Compute ``default_rate`` from the ``default_counts`` columns."""
    return share("defaults", "total_loans").alias("default_rate")


def _rates_by(loans: DataFrame, *keys: Column | str) -> DataFrame:
    return loans.groupBy(*keys).agg(*default_counts()).select("*", default_rate())
