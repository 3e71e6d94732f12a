"""Scoring reports: expected loss, score explanations and feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import sum_money
from loanloom.functions.columns import create_literal_df, null_to_zero
from loanloom.operators.default_rates import SEGMENT_COLUMNS, with_segment
from loanloom.operators.exposure import defaulted_exposures, loan_totals, recovery_rate
from loanloom.operators.staging import is_loan_defaulted
from loanloom.scoring.exploration import bin_share, count_by_feature_bin
from loanloom.scoring.features import FEATURE_COLUMNS
from loanloom.scoring.model import PROBABILITY, DefaultModel
from loanloom.sources.scratch import materialize


def expected_loss_by_segment(
    loans_df: DataFrame,
    customers_df: DataFrame,
    payments_df: DataFrame,
    scores_df: DataFrame,
) -> DataFrame:
    """Compute the expected loss of non-defaulted loans per segment, from staged tables.

    Expected loss is probability of default x unpaid principal x loss given default (LGD), where
    LGD is one minus the recovery rate of the portfolio's defaulted loans.
    """
    totals_df = materialize(
        loan_totals(payments_df).select("loan_id", "balance", "paid"), "loan-totals"
    )
    recovery = recovery_rate(defaulted_exposures(loans_df, totals_df)).scalar()
    exposure = F.greatest(F.col("loan_amount") - null_to_zero("paid"), F.lit(0))
    return (
        with_segment(loans_df.filter(~is_loan_defaulted()), customers_df)
        .join(scores_df.select("loan_id", PROBABILITY), "loan_id")
        .join(totals_df, "loan_id", "left")
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            F.count("*").alias("loans"),
            sum_money(exposure).alias("exposure"),
            F.avg(PROBABILITY).alias("mean_probability"),
            F.sum(F.col(PROBABILITY) * exposure).alias("expected_loss"),
        )
        .withColumn("expected_loss", F.col("expected_loss") * (1 - recovery))
    )


def score_reasons(
    features_df: DataFrame, model: DefaultModel, top_n: int = 3
) -> DataFrame:
    """Return each loan's ``top_n`` features by log-odds contribution relative to the mean."""
    mean_contributions = features_df.agg(
        *[null_to_zero(F.avg(model.contribution(name))) for name in FEATURE_COLUMNS]
    ).first()
    # Sorting on the negated effect puts the largest first and breaks ties by name.
    factors = [
        F.struct(
            (mean - model.contribution(name)).alias("negated"),
            F.lit(name).alias("factor"),
        )
        for name, mean in zip(FEATURE_COLUMNS, mean_contributions)
    ]
    top_factors = F.slice(F.sort_array(F.array(*factors)), 1, top_n)
    return features_df.select(
        "loan_id", F.posexplode(top_factors).alias("position", "reason")
    ).select(
        "loan_id",
        (F.col("position") + 1).alias("reason_rank"),
        "reason.factor",
        (0 - F.col("reason.negated")).alias("effect"),
    )


def compute_feature_drift(
    features_df: DataFrame, applications_df: DataFrame
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between loans and applications.

    Numeric features are binned at the exact deciles of the loans, categorical features by exact
    value, and nulls get their own bin. As a rule of thumb, a PSI above 0.25 calls for retraining.
    """
    applicants_df = applications_df.select(
        "application_id", *FEATURE_COLUMNS
    ).distinct()
    population_df = features_df.select(
        *FEATURE_COLUMNS, F.lit(True).alias("is_loan")
    ).unionByName(applicants_df.select(*FEATURE_COLUMNS, F.lit(False).alias("is_loan")))
    bins_df = count_by_feature_bin(
        population_df, {"loans": F.col("is_loan"), "applicants": ~F.col("is_loan")}
    )
    actual = bin_share("applicants")
    expected = bin_share("loans")
    drift_df = bins_df.groupBy("feature").agg(
        F.count("*").alias("bins"),
        F.sum((actual - expected) * F.ln(actual / expected)).alias("psi"),
    )
    name_rows = [{"feature": name} for name in FEATURE_COLUMNS]
    feature_names_df = create_literal_df(
        features_df.sparkSession, name_rows, "feature string"
    )
    return feature_names_df.join(drift_df, "feature", "left").fillna(0, ["bins"])
