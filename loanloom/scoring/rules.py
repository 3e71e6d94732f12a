"""A rule-based default risk score that requires no training."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every loan starts at BASE_RISK. Each matching rule adds its increment, capped at MAX_RISK.
BASE_RISK = Decimal("0.05")
MAX_RISK = Decimal("0.55")
RISK_INCREMENTS = {
    "income_band IN ('<25k', '25k-50k')": Decimal("0.10"),
    "employment_type IN ('Self-Employed', 'Unemployed')": Decimal("0.08"),
    "age < 28": Decimal("0.05"),
    "interest_rate > 15": Decimal("0.06"),
}


def rule_risk() -> Column:
    """Return the exact decimal risk score of a ``model_features`` row. Null features add no risk."""
    total_increment = sum(
        F.when(F.expr(condition), increment).otherwise(0)
        for condition, increment in RISK_INCREMENTS.items()
    )
    return F.least(total_increment + BASE_RISK, F.lit(MAX_RISK)).cast("decimal(3,2)")
