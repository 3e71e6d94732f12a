"""Categorical labels for the loan book and the rules that assign them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, as_column, null_to_zero

UNKNOWN = "Unknown"

# A loan is ACTIVE (even after repayment) or DEFAULTED. An installment is PAID, LATE or DEFAULTED.
ACTIVE = "ACTIVE"
DEFAULTED = "DEFAULTED"
PAID = "PAID"
LATE = "LATE"
LOAN_STATUSES = (ACTIVE, DEFAULTED)
PAYMENT_STATUSES = (PAID, LATE, DEFAULTED)

# Annual income bands. Each edge is the inclusive lower bound of the next band.
INCOME_BANDS = ("<25k", "25k-50k", "50k-75k", "75k-100k", "100k+")
INCOME_BAND_EDGES = (25_000, 50_000, 75_000, 100_000)

# Days-past-due (DPD) buckets. Each edge is the inclusive lower bound of the next bucket.
DPD_BUCKETS = ("Current", "1-29 DPD", "30-59 DPD", "60-89 DPD", "90+ DPD")
DPD_BUCKET_EDGES = (1, 30, 60, 90)

# The four US Census regions and their state postal codes, including DC.
CENSUS_REGIONS = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV",
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY",
}


def null_to_unknown(label: ColumnOrName) -> Column:
    """Replace a null label with ``Unknown``."""
    return F.coalesce(label, F.lit(UNKNOWN))


def normalize_status(status: ColumnOrName) -> Column:
    """Uppercase a status and trim spaces. Tabs are preserved so they show up in audits."""
    return F.upper(F.trim(status))


def income_band(income: ColumnOrName) -> Column:
    """Return the annual income band. An income on an edge belongs to the upper band."""
    return null_to_unknown(
        _bucketize(as_column(income), INCOME_BAND_EDGES, INCOME_BANDS)
    )


def dpd_bucket(days_late: ColumnOrName) -> Column:
    """Return the DPD bucket. Null maps to ``Current``, negative values to the worst bucket."""
    days = null_to_zero(days_late)
    return F.when(days < 0, DPD_BUCKETS[-1]).otherwise(
        _bucketize(days, DPD_BUCKET_EDGES, DPD_BUCKETS)
    )


def census_region(state: ColumnOrName) -> Column:
    """Return the Census region for an uppercase state code, or ``Unknown``."""
    matches = [
        F.when(as_column(state).isin(codes.split()), region)
        for region, codes in CENSUS_REGIONS.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def _bucketize(
    value: Column, edges: tuple[int, ...], labels: tuple[str, ...]
) -> Column:
    bucket = F.when(value >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels):
        bucket = bucket.when(value < edge, label)
    return bucket
