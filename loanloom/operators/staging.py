"""Staging: the light cleaning that every report applies to the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import null_to_zero
from loanloom.functions.labels import DEFAULTED, UNKNOWN, normalize_status, dpd_bucket
from loanloom.schema import CUSTOMERS, LOANS, PAYMENTS, Table


def stage_customers(customers: DataFrame) -> DataFrame:
    """Fill null numbers with 0 and labels with ``Unknown``. The income band is not recomputed."""
    return (
        _drop_null_keys(customers, CUSTOMERS)
        .withColumns(_zero_fill_exprs("age", "income"))
        .fillna(UNKNOWN, CUSTOMERS.text_columns)
    )


def stage_loans(loans: DataFrame) -> DataFrame:
    """Keep loans with a positive principal, fill null loan types and normalize the status."""
    return (
        _drop_null_keys(loans, LOANS)
        .filter(F.col("loan_amount") > 0)
        .fillna(UNKNOWN, ["loan_type"])
        .withColumn("loan_status", normalize_status("loan_status"))
    )


def stage_payments(payments: DataFrame) -> DataFrame:
    """Fill null amounts and days late with 0, normalize the status and add ``dpd_bucket``."""
    return (
        _drop_null_keys(payments, PAYMENTS)
        .withColumns(_zero_fill_exprs("amount_due", "amount_paid", "days_late"))
        .withColumns(
            {
                "status": normalize_status("status"),
                "dpd_bucket": dpd_bucket("days_late"),
            }
        )
    )


def is_loan_defaulted() -> Column:
    """Return whether a staged loan has defaulted. False for a null status."""
    return F.col("loan_status").eqNullSafe(DEFAULTED)


def is_installment_defaulted() -> Column:
    """Return whether a staged installment has defaulted. False for a null status."""
    return F.col("status").eqNullSafe(DEFAULTED)


def is_installment_delinquent() -> Column:
    """Return whether a staged installment is in any DPD bucket other than ``Current``."""
    return F.col("days_late") != 0


def unpaid_amount() -> Column:
    """Return the unpaid amount of a staged installment; negative after an overpayment."""
    return F.col("amount_due") - F.col("amount_paid")


def _drop_null_keys(df: DataFrame, table: Table) -> DataFrame:
    return df.select(*table.columns).filter(F.isnotnull(table.key))


def _zero_fill_exprs(*columns: str) -> dict[str, Column]:
    return {name: null_to_zero(name) for name in columns}
