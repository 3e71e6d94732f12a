"""Unpaid balances: portfolio at risk, exposure at default, recovery and customer rankings.

A loan's balance is the amount due but unpaid, not the remaining principal. A loss can therefore
exceed the principal when installments include interest; no ratio here is clamped.

All inputs are staged tables. The ledger is always pre-aggregated to ``loan_totals`` before a join,
so a pooled loan is summed map-side and shuffled as one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import (
    MONEY_TOTAL,
    sum_money,
    safe_ratio,
    recovered_share,
)
from loanloom.operators.joins import lookup_join
from loanloom.operators.staging import (
    is_installment_delinquent,
    is_loan_defaulted,
    unpaid_amount,
)
from loanloom.operators.windows import rank_by_amount
from loanloom.sources.scratch import materialize


def loan_totals(payments: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per loan. Spark prunes any totals a report does not use."""
    return payments.groupBy("loan_id").agg(
        F.count("*").alias("installments"),
        F.count_if(F.col("days_late") > 0).alias("late_installments"),
        sum_money(unpaid_amount()).alias("balance"),
        sum_money("amount_paid").alias("paid"),
        F.bool_or(is_installment_delinquent()).alias("ever_delinquent"),
        F.max("days_late").alias("worst_days_late"),
        F.max("paid_date").alias("last_paid_date"),
    )


def portfolio_at_risk(totals: DataFrame) -> DataFrame:
    """Compute the share of the unpaid balance on loans that have ever been delinquent."""
    at_risk = F.when(F.col("ever_delinquent"), F.col("balance")).otherwise(0)
    balances = totals.agg(
        F.sum(at_risk).cast(MONEY_TOTAL).alias("balance_at_risk"),
        F.sum("balance").cast(MONEY_TOTAL).alias("total_outstanding"),
    )
    return balances.select(
        safe_ratio("balance_at_risk", "total_outstanding").alias(
            "portfolio_at_risk_ratio"
        ),
        "*",
    )


def defaulted_exposures(loans: DataFrame, totals: DataFrame) -> DataFrame:
    """Return defaulted loans that have installments, with the balance as exposure at default."""
    return (
        loans.filter(is_loan_defaulted())
        .join(totals, "loan_id")
        .select("loan_id", "customer_id", "loan_amount", F.col("balance").alias("ead"))
    )


def loss_given_default(exposures: DataFrame) -> DataFrame:
    """Compute the ratio of exposure to principal for each row of ``defaulted_exposures``."""
    return exposures.select(
        "loan_id",
        "loan_amount",
        "ead",
        safe_ratio("ead", "loan_amount").alias("lgd_ratio"),
    )


def recovery_rate(exposures: DataFrame) -> DataFrame:
    """Return a single row with the recovered share of defaulted principal."""
    return exposures.agg(
        recovered_share(F.sum("ead"), F.sum("loan_amount")).alias("recovery_rate")
    )


def customer_exposures(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum ``defaulted_exposures`` per customer, dropping those with no match in ``customers``."""
    return (
        exposures.groupBy("customer_id")
        .agg(sum_money("ead").alias("total_ead"))
        .join(customers, "customer_id")
        .select("customer_id", "region", "income_band", "total_ead")
    )


def rank_customers(customer_totals: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank ``customer_exposures``, largest first, optionally keeping only ranks up to ``top_n``."""
    ranked = rank_by_amount(customer_totals, "customer_id", "total_ead", "risk_rank")
    return ranked if top_n is None else ranked.filter(F.col("risk_rank") <= top_n)


def top_customers_by_region(customer_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return ``customer_exposures`` ranked up to ``top_n`` per region, with their regional share.

    Only each region's ``top_n`` largest amounts are collected into an array. Customers are then
    ranked against that array, which avoids skew even in a region with millions of ties.
    """
    exposures = materialize(
        customer_totals.select("customer_id", "region", "total_ead"), "exposures"
    )
    region_window = Window.partitionBy("region").orderBy(F.desc("total_ead"))
    top_amounts = (
        exposures.withColumn("place", F.row_number().over(region_window))
        .filter(F.col("place") <= top_n)
        .groupBy("region")
        .agg(F.collect_list("total_ead").alias("leading"))
    )
    region_totals = exposures.groupBy("region").agg(
        sum_money("total_ead").alias("region_ead")
    )
    regions = materialize(top_amounts.join(region_totals, "region"), "regions")

    num_larger = F.size(F.filter("leading", lambda amount: amount > F.col("total_ead")))
    return (
        lookup_join(exposures, regions, "region")
        .filter(F.col("total_ead") >= F.array_min("leading"))
        .select(
            "customer_id",
            "region",
            "total_ead",
            (num_larger + 1).cast("bigint").alias("region_rank"),
            safe_ratio("total_ead", "region_ead").alias("region_share"),
        )
    )
