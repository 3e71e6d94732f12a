"""Build a payment ledger from loan terms and derive loan statuses from a ledger.

The contractual schedule has a level installment every 30 days, without interest or a final
adjustment. These operators take stored loans directly, without staging.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import level_installment, sum_money
from loanloom.functions.columns import null_to_zero
from loanloom.functions.labels import ACTIVE, DEFAULTED, LATE, PAID, normalize_status
from loanloom.operators.frames import repartition_for_explode
from loanloom.operators.windows import SlicedWindow
from loanloom.sources.scratch import materialize

DAYS_PER_INSTALLMENT = 30

# A DEFAULT notice marks an installment and all later ones as unpaid; DELAY marks one as paid late.
DEFAULT_NOTICE = "DEFAULT"
DELAY_NOTICE = "DELAY"


def expand_schedule(loans: DataFrame, as_of: date) -> DataFrame:
    """Return one row per loan and installment number ``m`` due on or before ``as_of``."""
    return _explode_installments(_build_payment_plans(loans, as_of)).select(
        "loan_id", "m", "due_date", "amount_due"
    )


def apply_outcomes(loans: DataFrame, notices: DataFrame, as_of: date) -> DataFrame:
    """Build the ledger by applying a servicer's default and delay notices to the schedule.

    Notices are joined and payment ids are reserved at the loan level, so the exploded installments
    need no shuffle. Ids are consecutive from 1, ordered by loan and due date.
    """
    plans = _build_payment_plans(loans, as_of)
    numbered = (
        SlicedWindow.over(plans, ["loan_id"])
        .with_running_total("ids_used", "due")
        .result()
    )
    repartitioned = repartition_for_explode(numbered, "loan_id", sized_like=loans)

    installment_no = F.col("m")
    due_date = F.col("due_date")
    is_missed = F.coalesce(installment_no >= F.col("first_default"), F.lit(False))
    delay = F.col("delay")
    return (
        _explode_installments(
            repartitioned.join(_aggregate_notices(notices, plans), "loan_id", "left")
        )
        .withColumn("delay", null_to_zero(F.try_element_at("delays", installment_no)))
        .select(
            (F.col("ids_used") - F.col("due") + installment_no).alias("payment_id"),
            "loan_id",
            due_date,
            F.when(~is_missed, F.date_add(due_date, delay)).alias("paid_date"),
            "amount_due",
            F.when(is_missed, 0).otherwise(F.col("amount_due")).alias("amount_paid"),
            F.when(is_missed, F.datediff(F.lit(as_of), due_date))
            .otherwise(delay)
            .alias("days_late"),
            F.when(is_missed, DEFAULTED)
            .when(delay > 0, LATE)
            .otherwise(PAID)
            .alias("status"),
        )
    )


def derive_loan_status(
    loans: DataFrame, payments: DataFrame, one_per_loan: bool = False
) -> DataFrame:
    """Set ``loan_status`` to DEFAULTED if any installment has defaulted, otherwise ACTIVE.

    Set ``one_per_loan`` to skip deduplication when ``payments`` already has one row per loan.
    """
    missed = payments.filter(normalize_status("status") == DEFAULTED).select("loan_id")
    loan_ids = missed if one_per_loan else missed.distinct()
    defaulted = loan_ids.withColumn("ledger_status", F.lit(DEFAULTED))
    return (
        loans.join(defaulted, "loan_id", "left")
        .withColumn("loan_status", F.coalesce("ledger_status", F.lit(ACTIVE)))
        .select(*loans.columns)
    )


def compare_loan_status(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each loan's derived and stored statuses, flagging mismatches as ``changed``."""
    stored = loans.select(
        "loan_id", "loan_status", normalize_status("loan_status").alias("stored_status")
    )
    is_changed = ~F.equal_null("loan_status", "stored_status")
    return derive_loan_status(stored, payments).withColumn("changed", is_changed)


def renumber_payments(payments: DataFrame) -> DataFrame:
    """Assign a consecutive ``new_payment_id`` and ``installment_no``, by loan and due date.

    The key columns are materialized so that the ledger is scanned only once.
    """
    keys = materialize(
        payments.select("payment_id", "loan_id", "due_date"), "payment-keys"
    )
    return (
        SlicedWindow.over(keys, ["due_date", "payment_id"], group_by=["loan_id"])
        .with_overall_row_number("new_payment_id")
        .with_row_number("installment_no")
        .result()
    )


def reconcile_schedule(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Return discrepancies between the ledger and ``expand_schedule``, by loan and due date."""
    join_keys = ["loan_id", "due_date"]
    posted = (
        payments.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("postings"),
            sum_money("amount_due").alias("posted_amount"),
        )
    )
    finding = (
        F.when(F.isnull("postings"), "missing")
        .when(F.isnull("m"), "unscheduled")
        .when(F.col("postings") > 1, "repeated")
        .when(F.col("posted_amount") != F.col("amount_due"), "amount")
    )
    return (
        schedule.join(posted, join_keys, "full")
        .select(
            *join_keys,
            finding.alias("finding"),
            F.col("amount_due").alias("scheduled_amount"),
            null_to_zero("postings").alias("postings"),
            null_to_zero("posted_amount").alias("posted_amount"),
        )
        .filter(F.isnotnull("finding"))
    )


def _build_payment_plans(loans: DataFrame, as_of: date) -> DataFrame:
    """Return the installment count (``due``) and amount for each loan with installments due."""
    age_days = F.datediff(F.lit(as_of), "origination_date")
    periods = F.floor(age_days / DAYS_PER_INSTALLMENT).cast("int")
    return loans.filter(
        (F.col("term_months") > 0) & (age_days >= DAYS_PER_INSTALLMENT)
    ).select(
        "loan_id",
        "origination_date",
        F.least("term_months", periods).alias("due"),
        level_installment("loan_amount", "term_months").alias("amount_due"),
    )


def _explode_installments(plans: DataFrame) -> DataFrame:
    due_date = F.date_add("origination_date", DAYS_PER_INSTALLMENT * F.col("m"))
    installment_numbers = F.sequence(F.lit(1), "due")
    return plans.withColumn("m", F.explode(installment_numbers)).withColumn(
        "due_date", due_date
    )


def _aggregate_notices(notices: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each loan's ``first_default`` and a ``delays`` map of installment to maximum delay.

    Notices beyond the longest schedule cannot match any installment. Filtering them out bounds
    each map by the schedule length, regardless of how many notices the loan has.
    """
    notice_type = normalize_status("notice_type")
    installment_no = F.col("installment_no")
    delay = F.col("delay_days")
    max_installments = plans.agg(F.max("due")).scalar()
    return (
        notices.filter((installment_no >= 1) & (installment_no <= max_installments))
        .groupBy("loan_id", installment_no)
        .agg(
            F.bool_or(notice_type == DEFAULT_NOTICE).alias("defaults"),
            F.max(F.when(notice_type == DELAY_NOTICE, delay)).alias("delay_days"),
        )
        .groupBy("loan_id")
        .agg(
            F.min(F.when(F.col("defaults"), installment_no)).alias("first_default"),
            F.collect_list(F.when(delay > 0, F.struct(installment_no, delay))).alias(
                "delays"
            ),
        )
        .withColumn("delays", F.map_from_entries("delays"))
    )
