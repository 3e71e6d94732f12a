"""Roll rates: loan transitions between days-past-due buckets, and projections based on them.

The staged ledger is aggregated to at most 30 distinct transitions, which all later steps use.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import share
from loanloom.functions.labels import DPD_BUCKETS, dpd_bucket
from loanloom.operators.delinquency import due_date_window


def observed_roll_rates(payments: DataFrame) -> DataFrame:
    """Compute bucket-to-bucket transition rates between consecutive installments of a loan."""
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_bucket"))
    return (
        _count_bucket_transitions(payments)
        .filter(F.isnotnull("from_bucket"))
        .withColumn("roll_rate", share("moves", total_outgoing))
    )


def project_bucket_distribution(payments: DataFrame, steps: int = 12) -> DataFrame:
    """Project expected loans per bucket up to ``steps`` installments ahead with a Markov chain.

    Step 0 counts loans by the bucket of their last installment. A bucket with no observed
    outgoing transitions is treated as an absorbing state.
    """

    def append_next_step(acc: Column, _: Column) -> Column:
        latest = F.element_at(acc, -1)
        return F.array_append(
            acc, F.transform("rates_into", lambda rates: _dot(latest, rates))
        )

    distributions = F.aggregate(
        F.array_repeat(F.lit(0), steps), F.array("first_mix"), append_next_step
    )
    loans_by_bucket = F.map_from_arrays(F.lit(list(DPD_BUCKETS)), "mix")
    total_loans = F.sum("expected_loans").over(Window.partitionBy("step"))
    return (
        _build_markov_chain(_count_bucket_transitions(payments))
        .select(F.posexplode(distributions).alias("step", "mix"))
        .select(
            "step", F.explode(loans_by_bucket).alias("dpd_bucket", "expected_loans")
        )
        .withColumn("share", F.try_divide("expected_loans", total_loans))
    )


def _count_bucket_transitions(payments: DataFrame) -> DataFrame:
    """Count installments by previous bucket (null for a loan's first) and current bucket."""
    window = due_date_window(payments, "days_late")
    lagged = window.with_previous("previous_days_late", "days_late").result()
    from_bucket = F.when(
        F.isnotnull("previous_days_late"), dpd_bucket("previous_days_late")
    )
    return lagged.groupBy(
        from_bucket.alias("from_bucket"), dpd_bucket("days_late").alias("to_bucket")
    ).agg(F.count("*").alias("moves"))


def _build_markov_chain(transitions: DataFrame) -> DataFrame:
    """Return one row: the initial vector ``first_mix`` and the matrix ``rates_into[to][from]``."""
    is_from = {bucket: F.col("from_bucket") == bucket for bucket in DPD_BUCKETS}
    is_to = {bucket: F.col("to_bucket") == bucket for bucket in DPD_BUCKETS}

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("moves"))), F.lit(0.0))

    def transition_rate(source: str, target: str) -> Column:
        observed = F.try_divide(
            count_where(is_from[source] & is_to[target]), count_where(is_from[source])
        )
        return F.coalesce(observed, F.lit(float(source == target)))

    # Incoming minus outgoing transitions gives the number of loans that end in each bucket.
    initial_counts = [
        count_where(is_to[bucket]) - count_where(is_from[bucket])
        for bucket in DPD_BUCKETS
    ]
    matrix = [
        F.array([transition_rate(source, target) for source in DPD_BUCKETS])
        for target in DPD_BUCKETS
    ]
    return transitions.agg(
        F.array(initial_counts).alias("first_mix"), F.array(matrix).alias("rates_into")
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
