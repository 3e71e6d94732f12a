"""Exact decimal arithmetic on monetary amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, as_column, null_to_zero

MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"
RATIO = "decimal(24,4)"
SHARE = "decimal(5,4)"


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient rounded half away from zero to 4 places, or null for a zero divisor.

    Spark rounds the quotient of high-precision decimals before ``round`` is applied, and this
    double rounding can push a value just below a tie over it. Subtracting the remainder first
    truncates the quotient to exactly 5 places, which never changes how the fourth place rounds.
    """
    dividend, divisor = (
        as_column(operand).cast("decimal(28,4)") for operand in (numerator, denominator)
    )
    truncated_dividend = dividend - dividend % (divisor * F.lit(Decimal("0.00001")))
    return F.when(divisor != 0, F.round(truncated_dividend / divisor, 4)).cast(RATIO)


def share(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``safe_ratio`` cast to ``SHARE``, for ratios known to be between 0 and 1."""
    return safe_ratio(part, total).cast(SHARE)


def recovered_share(exposure: ColumnOrName, principal: ColumnOrName) -> Column:
    """Return the recovery rate: 1 minus the rounded principal loss rate, not clamped to 0..1."""
    return (1 - safe_ratio(exposure, principal)).cast(RATIO)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(MONEY_TOTAL)


def level_installment(principal: ColumnOrName, term_months: ColumnOrName) -> Column:
    """Return the equal monthly installment without interest, rounded half to even to cents."""
    return F.bround(F.try_divide(principal, term_months), 2).cast(MONEY)
