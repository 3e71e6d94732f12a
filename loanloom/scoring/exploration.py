"""Exploratory feature analysis: weight of evidence and correlations.

Duplicate values are aggregated before sorting, and all ranks and bin boundaries are exact.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import MONEY
from loanloom.functions.columns import create_literal_df, null_to_zero
from loanloom.operators.joins import lookup_join
from loanloom.operators.windows import SlicedWindow
from loanloom.scoring.features import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    LABEL,
    NUMERIC_FEATURES,
    filter_labelled,
)
from loanloom.sources.scratch import materialize

NUM_BINS = 10
# Lower bound on bin shares, which avoids taking the logarithm of zero for an empty bin.
MIN_BIN_SHARE = 0.0001


def count_by_feature_bin(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each of the ``conditions``, per feature and bin.

    Numeric features are binned at the deciles of the rows matching the ``loans`` condition.
    Categorical features are binned by exact value, and nulls get their own bin. Each count has a
    per-feature total in ``all_<name>``.
    """
    value_counts_df = materialize(
        df.withColumns(conditions)
        .select(*conditions, F.inline(F.array(*map(_feature_value, FEATURE_COLUMNS))))
        .groupBy("feature", "number", "label")
        .agg(*[F.count_if(name).alias(name) for name in conditions]),
        "input-values",
    )
    totals_df = value_counts_df.groupBy("feature").agg(
        *[F.sum(name).alias(f"all_{name}") for name in conditions],
        F.sum(F.when(F.isnotnull("number"), F.col("loans"))).alias("ranked_loans"),
    )

    # Derive each value's decile from the number of loans with a smaller value.
    deciles_below = F.expr(
        f"{NUM_BINS} * (loans_so_far - loans) div nullif(ranked_loans, 0)"
    )
    decile = F.when(
        F.isnotnull("number"), F.least(null_to_zero(deciles_below), F.lit(NUM_BINS - 1))
    )
    numeric_df = (
        SlicedWindow.over(
            value_counts_df.filter(F.isnotnull("number")),
            ["number"],
            group_by=["feature"],
        )
        .with_running_total("loans_so_far", "loans")
        .result()
    )
    return (
        numeric_df.unionByName(
            value_counts_df.filter(F.isnull("number")), allowMissingColumns=True
        )
        # Safe to broadcast: the totals have one row per feature.
        .join(F.broadcast(totals_df), "feature")
        .groupBy(
            "feature",
            decile.alias("decile"),
            "label",
            *[f"all_{name}" for name in conditions],
        )
        .agg(
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            *[F.sum(name).alias(name) for name in conditions],
        )
    )


def bin_share(count_column: str) -> Column:
    """Return a bin's share of a ``count_by_feature_bin`` total, floored at ``MIN_BIN_SHARE``.

    The share is null if the total is zero.
    """
    share = F.try_divide(count_column, f"all_{count_column}")
    return F.when(share < MIN_BIN_SHARE, MIN_BIN_SHARE).otherwise(share)


def compute_weight_of_evidence(features_df: DataFrame) -> DataFrame:
    """Compute default rate and weight of evidence per bin, and information value per feature."""
    conditions = {
        "loans": F.lit(True),
        "defaults": F.col(LABEL) == 1,
        "repaid": F.col(LABEL) == 0,
    }
    good_share = bin_share("repaid")
    bad_share = bin_share("defaults")
    bins_df = count_by_feature_bin(filter_labelled(features_df), conditions).withColumn(
        "woe", F.ln(good_share / bad_share)
    )
    bins_df = materialize(bins_df, "bins")
    feature_stats_df = bins_df.groupBy("feature").agg(
        F.sum((good_share - bad_share) * F.col("woe")).alias("information_value"),
        F.sort_array(F.collect_set("decile")).alias("deciles"),
    )
    # Deciles with the same boundary collapse into one bin, so renumber the bins consecutively.
    bin_index = (F.array_position("deciles", F.col("decile")) - 1).cast("string")
    return bins_df.join(F.broadcast(feature_stats_df), "feature").select(
        "feature",
        F.coalesce(bin_index, "label").alias("bin"),
        "min_value",
        "max_value",
        "loans",
        "defaults",
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
        "woe",
        "information_value",
    )


def compute_feature_correlations(features_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the numeric features and the label.

    Each pair uses the loans where both values are non-null. Ties get their average rank.
    """
    pairs = list(combinations((*NUMERIC_FEATURES, LABEL), 2))

    def build_observation(pair_index: int, side: int) -> Column:
        value = F.col(pairs[pair_index][side]).cast(MONEY)
        return F.struct(
            F.lit(2 * pair_index + side).alias("series"), value.alias("value")
        )

    pair_structs = [
        F.struct(build_observation(i, 0), build_observation(i, 1))
        for i in range(len(pairs))
    ]
    value_pairs_df = features_df.select(
        F.inline(F.array(*pair_structs)).alias("a", "b")
    )
    value_pairs_df = (
        value_pairs_df.filter("a.value IS NOT NULL AND b.value IS NOT NULL")
        .groupBy("a", "b")
        .count()
    )
    value_pairs_df = materialize(value_pairs_df, "value-pairs")
    centred_df = materialize(_centre_values_and_ranks(value_pairs_df), "centred")
    for side in "ab":
        value_pairs_df = lookup_join(
            value_pairs_df, centred_df.toDF(side, f"value_{side}", f"rank_{side}"), side
        )

    def compute_correlation(measure: str) -> Column:
        a = F.col(f"{measure}_a")
        b = F.col(f"{measure}_b")
        count = F.col("count")
        denominator = F.sqrt(F.sum(count * a * a) * F.sum(count * b * b))
        return F.try_divide(F.sum(count * a * b), denominator)

    correlations_df = value_pairs_df.groupBy(
        F.expr("a.series div 2").alias("pair")
    ).agg(
        F.sum("count").alias("loans"),
        compute_correlation("value").alias("pearson"),
        compute_correlation("rank").alias("spearman"),
    )
    pair_rows = [
        {"pair": i, "feature_a": a, "feature_b": b} for i, (a, b) in enumerate(pairs)
    ]
    schema = "pair bigint, feature_a string, feature_b string"
    all_pairs_df = create_literal_df(features_df.sparkSession, pair_rows, schema)
    return (
        all_pairs_df.join(correlations_df, "pair", "left")
        .fillna(0, ["loans"])
        .drop("pair")
    )


def _centre_values_and_ranks(value_pairs_df: DataFrame) -> DataFrame:
    """Return the mean-centred value and rank of each distinct value in each series."""
    values = value_pairs_df.select(F.inline(F.array("a", "b")), "count").groupBy(
        "series", "value"
    )
    values = materialize(values.agg(F.sum("count").alias("ties")), "values")
    tie_count = F.col("ties")
    loan_count = F.col("loans")
    # The totals have two rows per pair, so they are safe to broadcast. Decimal arithmetic avoids
    # precision loss on large, nearly equal values.
    totals_df = values.groupBy("series").agg(
        F.sum(tie_count).alias("loans"),
        F.sum(tie_count * F.col("value")).alias("total"),
    )
    rank_window = SlicedWindow.over(values, ["value"], ["series"]).with_running_total(
        "through", tie_count
    )
    return (
        rank_window.result()
        .join(F.broadcast(totals_df), "series")
        .select(
            F.struct("series", "value").alias("observed"),
            (
                (F.col("value") * loan_count - F.col("total")).cast("double")
                / loan_count
            ).alias("from_mean"),
            (F.col("through") - (tie_count + loan_count) / 2).alias("from_mean_rank"),
        )
    )


def _feature_value(name: str) -> Column:
    return F.struct(
        F.lit(name).alias("feature"),
        (F.col(name) if name in NUMERIC_FEATURES else F.lit(None))
        .cast(MONEY)
        .alias("number"),
        (F.col(name) if name in CATEGORICAL_FEATURES else F.lit(None))
        .cast("string")
        .alias("label"),
    )
