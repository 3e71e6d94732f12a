"""Dashboard tables that combine several portfolio metrics. All inputs are staged tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import sum_money, safe_ratio, recovered_share
from loanloom.functions.columns import null_to_zero
from loanloom.operators.default_rates import (
    SEGMENT_COLUMNS,
    default_counts,
    default_rate,
    with_segment,
)
from loanloom.operators.exposure import loan_totals
from loanloom.operators.staging import is_loan_defaulted


def segment_scorecard(
    loans: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute default rate, portfolio at risk and recovery per segment, subtotal and grand total.

    Rolled-up dimensions are null. The cube is built from the finest-grained segments, so each
    loan is aggregated once instead of eight times.
    """
    has_exposure = is_loan_defaulted() & F.isnotnull("balance")
    segments = (
        with_segment(loans, customers)
        .join(loan_totals(payments), "loan_id", "left")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            *default_counts(),
            sum_money("balance").alias("balance"),
            _sum_money_if(F.col("ever_delinquent"), "balance").alias("at_risk"),
            _sum_money_if(has_exposure, "balance").alias("ead"),
            _sum_money_if(has_exposure, "loan_amount").alias("exposed_principal"),
        )
    )
    cube = segments.cube(*SEGMENT_COLUMNS).agg(
        F.sum("total_loans").alias("total_loans"),
        F.sum("defaults").alias("defaults"),
        sum_money("balance").alias("total_outstanding"),
        safe_ratio(F.sum("at_risk"), F.sum("balance")).alias("portfolio_at_risk_ratio"),
        recovered_share(F.sum("ead"), F.sum("exposed_principal")).alias(
            "recovery_rate"
        ),
    )
    return cube.select(
        *SEGMENT_COLUMNS,
        "total_loans",
        "defaults",
        default_rate(),
        "total_outstanding",
        "portfolio_at_risk_ratio",
        "recovery_rate",
    )


def customer_summary(
    loans: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Summarize borrowing, arrears and payment behaviour per customer, with or without loans."""
    aggregates = {
        "loans": F.count("*"),
        "defaulted_loans": F.count_if(is_loan_defaulted()),
        "principal": sum_money("loan_amount"),
        "installments": F.sum("installments"),
        "late_installments": F.sum("late_installments"),
        "outstanding": sum_money("balance"),
    }
    customer_totals = (
        loans.join(loan_totals(payments), "loan_id", "left")
        .groupBy("customer_id")
        .agg(
            *[expr.alias(name) for name, expr in aggregates.items()],
            F.max("worst_days_late").alias("worst_days_late"),
            F.max("last_paid_date").alias("last_paid_date"),
        )
    )
    return (
        customers.select("customer_id")
        .join(customer_totals, "customer_id", "left")
        .withColumns({name: null_to_zero(name) for name in aggregates})
    )


def fiscal_collections(payments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate billings and cash receipts for every fiscal period in the calendar.

    ``amount_paid`` is the amount collected, at any time, on the period's bills. ``cash_received``
    is the amount collected during the period, on any bill. One scan aggregates by both dates.
    """
    is_billed = F.isnotnull("due_date")
    is_received = F.isnotnull("paid_date")
    daily_totals = payments.groupingSets(
        [["due_date"], ["paid_date"]], "due_date", "paid_date"
    ).agg(
        F.count("*").alias("rows"),
        F.sum("amount_due").alias("due"),
        F.sum("amount_paid").alias("paid"),
    )
    return (
        calendar.filter(F.isnotnull("fiscal_period"))
        .join(
            daily_totals,
            F.col("date_key") == F.coalesce("due_date", "paid_date"),
            "left",
        )
        .groupBy("fiscal_period")
        .agg(
            null_to_zero(F.sum(F.when(is_billed, F.col("rows")))).alias("installments"),
            _sum_money_if(is_billed, "due").alias("amount_due"),
            _sum_money_if(is_billed, "paid").alias("amount_paid"),
            _sum_money_if(is_received, "paid").alias("cash_received"),
        )
        .select(
            "fiscal_period",
            "installments",
            "amount_due",
            "amount_paid",
            safe_ratio("amount_paid", "amount_due").alias("collection_rate"),
            "cash_received",
        )
    )


def _sum_money_if(condition: Column, amount_column: str) -> Column:
    return sum_money(F.when(condition, F.col(amount_column)))
