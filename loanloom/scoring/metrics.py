"""Classification metrics for default risk scores. All metrics are exact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import MONEY
from loanloom.functions.columns import create_literal_df, null_to_zero
from loanloom.operators.windows import SlicedWindow
from loanloom.scoring.features import LABEL, NUMERIC_FEATURES, filter_labelled
from loanloom.scoring.model import PROBABILITY
from loanloom.scoring.rules import rule_risk
from loanloom.sources.scratch import materialize

CONFUSION_MATRIX_COLUMNS = ("tp", "fp", "fn", "tn")


def count_labels_by_score(
    scored_df: DataFrame, score_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives``, ``negatives`` and cumulative ``negatives_so_far`` per distinct score.

    Ties are aggregated before sorting, so even a heavily skewed score value is a single row.
    """
    counts_df = materialize(_count_labels(scored_df, *group_by, score_column), "scores")
    window = SlicedWindow.over(counts_df, [score_column], group_by)
    return window.with_running_total("negatives_so_far", "negatives").result()


def roc_auc() -> Column:
    """Aggregate ``count_labels_by_score`` output into ROC AUC, or null if a class is missing.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. Pairs are counted without being materialised, using decimals to avoid overflow.
    """
    positives = F.col("positives").cast("decimal(18,0)")
    twice_u_statistic = F.sum(
        positives * (2 * F.col("negatives_so_far") - F.col("negatives"))
    )
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(twice_u_statistic.cast("double"), 2 * pair_count)


def loan_count() -> Column:
    """Aggregate ``count_labels_by_score`` output into the total number of loans."""
    return null_to_zero(F.sum(F.col("positives") + F.col("negatives")))


def classification_report(scored_df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row with the AUC and the metrics at ``threshold`` for labelled, scored loans."""
    is_predicted_positive = F.col(PROBABILITY) >= threshold

    def count_loans(count_column: str, condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col(count_column))))

    counts_df = count_labels_by_score(scored_df, PROBABILITY).agg(
        loan_count().alias("test_loans"),
        roc_auc().alias("auc"),
        count_loans("positives", is_predicted_positive).alias("tp"),
        count_loans("negatives", is_predicted_positive).alias("fp"),
        count_loans("positives", ~is_predicted_positive).alias("fn"),
        count_loans("negatives", ~is_predicted_positive).alias("tn"),
    )
    return _with_classification_metrics(counts_df).drop("false_positive_rate")


def compute_feature_aucs(features_df: DataFrame) -> DataFrame:
    """Compute the univariate AUC of the rule score and each numeric feature, ignoring nulls."""
    scores = {"risk": rule_risk(), **{name: F.col(name) for name in NUMERIC_FEATURES}}
    unpivoted_df = (
        filter_labelled(features_df)
        .select(
            LABEL, *[score.cast(MONEY).alias(name) for name, score in scores.items()]
        )
        .unpivot(LABEL, list(scores), "score_name", "score")
        .dropna()
    )
    aucs_df = (
        count_labels_by_score(unpivoted_df, "score", ["score_name"])
        .groupBy("score_name")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            roc_auc().alias("auc"),
        )
    )
    name_rows = [{"score_name": name} for name in scores]
    score_names_df = create_literal_df(
        features_df.sparkSession, name_rows, "score_name string"
    )
    return score_names_df.join(aucs_df, "score_name", "left").fillna(
        0, ["positives", "negatives"]
    )


def evaluate_rule_cutoffs(features_df: DataFrame) -> DataFrame:
    """Compute classification metrics with each distinct rule score (at most 16) as the cutoff."""
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    counts_df = _count_labels(
        filter_labelled(features_df), rule_risk().alias("cutoff")
    ).select(
        "cutoff",
        positives.over(cumulative_window).alias("tp"),
        negatives.over(cumulative_window).alias("fp"),
        (positives.over(total_window) - positives.over(cumulative_window)).alias("fn"),
        (negatives.over(total_window) - negatives.over(cumulative_window)).alias("tn"),
    )
    return _with_classification_metrics(counts_df)


def compute_risk_deciles(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates by decile of labelled loans, riskiest first."""
    labelled_df = filter_labelled(scored_df).select("loan_id", LABEL, PROBABILITY)
    ranked_df = (
        SlicedWindow.over(
            labelled_df.withColumn("safety", -F.col(PROBABILITY)), ["safety", "loan_id"]
        )
        .with_row_number("position")
        .result()
        .withColumn("all_loans", labelled_df.agg(F.count("*")).scalar())
    )
    # Clamp the mean: with tied scores, rounding error could push it above the previous decile's.
    clamped_mean = F.greatest(
        F.min(PROBABILITY), F.least(F.avg(PROBABILITY), F.max(PROBABILITY))
    )
    decile = F.expr("int(1 + 10 * (position - 1) div all_loans)")
    deciles_df = ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("loans"),
        F.sum(LABEL).alias("defaults"),
        clamped_mean.alias("mean_probability"),
        F.avg(LABEL).alias("default_rate"),
    )
    defaults = F.sum("defaults")
    cumulative_defaults = defaults.over(Window.orderBy("decile"))
    return deciles_df.withColumn(
        "captured_share",
        F.try_divide(cumulative_defaults, defaults.over(Window.partitionBy())),
    )


def _count_labels(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def _with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(F.col, CONFUSION_MATRIX_COLUMNS)
    return counts_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "false_positive_rate": F.try_divide(fp, fp + tn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
