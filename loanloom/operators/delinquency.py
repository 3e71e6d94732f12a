"""Delinquency metrics: days-past-due buckets, delinquency spells and arrears history.

All inputs are staged payments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import sum_money, share
from loanloom.functions.columns import null_to_zero
from loanloom.functions.dates import inclusive_range, calendar_months_between
from loanloom.functions.labels import dpd_bucket
from loanloom.operators.staging import is_installment_delinquent, unpaid_amount
from loanloom.operators.windows import SlicedWindow
from loanloom.sources.scratch import materialize


def bucket_totals(payments: DataFrame) -> DataFrame:
    """Count installments and sum amounts due per days-past-due bucket."""
    return payments.groupBy("dpd_bucket").agg(
        F.count("*").alias("installment_count"),
        sum_money("amount_due").alias("total_amount_due"),
    )


def bucket_deltas(changes: DataFrame) -> DataFrame:
    """Compute deltas to ``bucket_totals`` from installments' ``before`` and ``after`` states."""
    signed_states = F.create_map(F.lit(-1), "before", F.lit(1), "after")
    return (
        changes.select(F.explode(signed_states).alias("sign", "state"))
        .filter(F.isnotnull("state"))
        .groupBy(dpd_bucket("state.days_late").alias("dpd_bucket"))
        .agg(
            F.sum("sign").alias("installment_count"),
            sum_money(F.col("sign") * F.col("state.amount_due")).alias(
                "total_amount_due"
            ),
        )
    )


def with_bucket_share(totals: DataFrame) -> DataFrame:
    """Add each bucket's fraction of all installments to the five rows of ``bucket_totals``."""
    total_installments = F.sum("installment_count").over(Window.partitionBy())
    return totals.withColumn(
        "pct_of_installments", share("installment_count", total_installments)
    )


def delinquency_buckets(payments: DataFrame) -> DataFrame:
    """Return the installment count, amount due and installment share per days-past-due bucket."""
    return with_bucket_share(bucket_totals(payments))


def due_date_window(payments: DataFrame, *columns: str) -> SlicedWindow:
    """Build a per-loan window ordered by due date and payment ID, dropping null loan IDs or dates.

    The ledger is scanned once, materializing only these keys and ``columns``.
    """
    projected = _drop_null_loan_or_due_date(payments).select(
        "loan_id", "due_date", "payment_id", *columns
    )
    return SlicedWindow.over(
        materialize(projected, "due"), ["due_date", "payment_id"], ["loan_id"]
    )


def delinquency_spells(payments: DataFrame) -> DataFrame:
    """Summarize each run of consecutive late installments per loan, including whether it cured."""
    is_late = is_installment_delinquent()
    previous_is_late = null_to_zero("previous_days_late") != 0
    numbered = (
        due_date_window(payments, "days_late", "amount_due", "amount_paid")
        .with_previous("previous_days_late", "days_late")
        .with_running_total("spell_no", (is_late & ~previous_is_late).cast("int"))
        .result()
    )
    # The on-time installment that ends a spell still has that spell's number.
    return (
        numbered.filter(is_late | previous_is_late)
        .groupBy("loan_id", "spell_no")
        .agg(
            F.min("due_date").alias("first_due_date"),
            F.max(F.when(is_late, F.col("due_date"))).alias("last_due_date"),
            F.count_if(is_late).alias("installments"),
            F.max(F.when(is_late, F.col("days_late"))).alias("max_days_late"),
            sum_money(F.when(is_late, unpaid_amount())).alias("unpaid"),
            F.bool_or(~is_late).alias("cured"),
        )
    )


def arrears_history(
    payments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count loans in arrears and sum their overdue amounts per bucket at each past month end.

    Uses only due dates, paid dates and amounts, since the stored status and days late reflect the
    current state. A loan's days past due are those of its oldest open installment.
    """
    month_end = F.last_day(F.add_months(F.lit(first_month), "month"))
    # After the first aggregation even a pooled loan has at most one row per pair of months.
    # Repartition by loan before exploding, so the per-month rows are never shuffled.
    loan_months = (
        _open_periods(payments, first_month, last_month)
        .groupBy("loan_id", "opens", "closes")
        .agg(F.sum("unpaid").alias("unpaid"), F.min("due_date").alias("due_date"))
        .repartition("loan_id")
        .withColumn("month", F.explode(inclusive_range("opens", "closes")))
        .groupBy("loan_id", "month")
        .agg(
            F.sum("unpaid").alias("unpaid"), F.min("due_date").alias("oldest_due_date")
        )
        .withColumn("month_end", month_end)
    )
    bucket = dpd_bucket(F.datediff("month_end", "oldest_due_date")).alias("dpd_bucket")
    return loan_months.groupBy("month_end", bucket).agg(
        F.count("*").alias("loans"), sum_money("unpaid").alias("arrears")
    )


def _open_periods(
    payments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the month-end ranges when an installment was overdue, as offsets from ``first_month``.

    There are at most two: one for the full amount until payment, and one for any shortfall after.
    """
    start = F.lit(first_month)
    last_offset = calendar_months_between(start, F.lit(last_month))
    overdue_from = F.col("overdue_from")
    paid_from = F.col("paid_from")

    def build_period(opens: Column, closes: Column, unpaid: Column) -> Column:
        return F.struct(
            opens.alias("opens"), closes.alias("closes"), unpaid.alias("unpaid")
        )

    periods = F.array(
        build_period(overdue_from, paid_from - 1, F.col("amount_due")),
        build_period(F.greatest(overdue_from, paid_from), last_offset, unpaid_amount()),
    )
    month_offsets = {
        "overdue_from": F.greatest(
            calendar_months_between(start, F.date_add("due_date", 1)), F.lit(0)
        ),
        "paid_from": F.least(
            calendar_months_between(start, "paid_date"), last_offset + 1
        ),
    }
    # Most installments are paid in full and on time. Filter them out before the date arithmetic.
    is_settled = (F.col("paid_date") <= F.col("due_date")) & (unpaid_amount() <= 0)
    return (
        _drop_null_loan_or_due_date(payments)
        .filter(~is_settled.eqNullSafe(True))
        .withColumns(month_offsets)
        .select("loan_id", "due_date", F.inline(periods))
        .filter((F.col("opens") <= F.col("closes")) & (F.col("unpaid") > 0))
    )


def _drop_null_loan_or_due_date(payments: DataFrame) -> DataFrame:
    return payments.filter(F.isnotnull("loan_id") & F.isnotnull("due_date"))
