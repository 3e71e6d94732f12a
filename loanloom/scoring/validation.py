"""Out-of-sample validation: yearly backtests and cross-validation of regularisation strength.

All models share the same training passes over the loans. All test loans are then scored and
ranked in a single pass.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.frames import collect_bounded, union_all
from loanloom.scoring.features import (
    LABEL,
    MAX_LEVELS,
    OneHotEncoding,
    filter_labelled,
    model_features,
)
from loanloom.scoring.metrics import loan_count, count_labels_by_score, roc_auc
from loanloom.scoring.model import PROBABILITY, fit_models, log_odds_to_probability
from loanloom.scoring.newton import Trial
from loanloom.scoring.sampling import SEED, stratified_folds
from loanloom.sources.scratch import materialize

# Candidate values for c, the inverse regularisation strength.
PENALTY_GRID = tuple(map(Decimal, ("0.001", "0.01", "0.1", "1", "10")))
NUM_FOLDS = 4
MAX_YEARS = 10_000


def backtest_by_year(
    loans_df: DataFrame,
    customers_df: DataFrame,
    max_levels: int = MAX_LEVELS,
    max_years: int = MAX_YEARS,
) -> DataFrame:
    """Run an expanding-window backtest: for each origination year, train on all earlier years.

    Years whose training data lacks either class are skipped. Each year needs its own model, so
    exceeding ``max_years`` raises an error, as does exceeding ``max_levels``.
    """
    year = F.col("test_year")
    features_df = materialize(
        model_features(
            loans_df, customers_df, F.year("origination_date").alias("test_year")
        ),
        "backtest",
    )
    history_df = filter_labelled(features_df).filter(year.isNotNull())
    train_sizes = _get_training_sizes_by_year(history_df, max_years)
    trials = [Trial(year < test_year) for test_year in train_sizes]
    models = dict(
        zip(
            train_sizes,
            fit_models(history_df, OneHotEncoding.fit(features_df, max_levels), trials),
        )
    )

    log_odds = _lookup_by_selector(
        year,
        {test_year: model.log_odds() for test_year, model in models.items()},
        "double",
    )
    scored_df = history_df.filter(year.isin(*models)).withColumn(
        PROBABILITY, log_odds_to_probability(log_odds)
    )
    probability_sum = F.sum(
        F.col(PROBABILITY) * (F.col("positives") + F.col("negatives"))
    )
    return (
        count_labels_by_score(scored_df, PROBABILITY, ["test_year"])
        .groupBy(year)
        .agg(
            _lookup_by_selector(year, train_sizes, "bigint").alias("train_loans"),
            loan_count().alias("test_loans"),
            (F.sum("positives") / loan_count()).alias("default_rate"),
            (probability_sum / loan_count()).alias("mean_probability"),
            roc_auc().alias("auc"),
        )
    )


def cross_validate_penalties(
    features_df: DataFrame,
    grid: Sequence[Decimal] = PENALTY_GRID,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Cross-validate each ``c`` on the same stratified folds and flag the lowest mean log loss."""
    fold = F.col("fold")
    loans_df = materialize(stratified_folds(features_df, num_folds, seed), "folds")
    trial_params = list(product(grid, range(num_folds)))
    trials = [Trial(fold != test_fold, float(c)) for c, test_fold in trial_params]
    models = dict(
        zip(
            trial_params,
            fit_models(loans_df, OneHotEncoding.fit(features_df, max_levels), trials),
        )
    )

    def score_fold(test_fold: int) -> DataFrame:
        log_odds_by_c = F.map_from_arrays(
            F.lit(list(grid)), F.array(*[models[c, test_fold].log_odds() for c in grid])
        )
        scores = F.explode(log_odds_by_c).alias("c", "log_odds")
        return loans_df.filter(fold == test_fold).select(fold, LABEL, scores)

    scored_df = union_all(map(score_fold, range(num_folds)))
    log_odds = F.col("log_odds")
    loss = F.col("positives") * _softplus(-log_odds) + F.col("negatives") * _softplus(
        log_odds
    )
    return (
        count_labels_by_score(scored_df, "log_odds", ["c", "fold"])
        .groupBy("c", fold)
        .agg(
            loan_count().alias("loans"),
            (F.sum(loss) / loan_count()).alias("log_loss"),
            roc_auc().alias("auc"),
        )
        .groupBy("c")
        .agg(
            F.sum("loans").alias("loans"),
            F.avg("log_loss").alias("mean_log_loss"),
            F.avg("auc").alias("mean_auc"),
        )
        .withColumn(
            "best", F.row_number().over(Window.orderBy("mean_log_loss", "c")) == 1
        )
    )


def _get_training_sizes_by_year(
    history_df: DataFrame, max_years: int
) -> dict[int, int]:
    """Return the training set size for each year whose earlier loans include both classes."""
    yearly_counts_df = history_df.groupBy("test_year").agg(F.count("*"), F.sum(LABEL))
    train_sizes = {}
    prior_loans = 0
    prior_defaults = 0
    for year, num_loans, num_defaults in sorted(
        collect_bounded(yearly_counts_df, max_years, "years (max_years)")
    ):
        if 0 < prior_defaults < prior_loans:
            train_sizes[year] = prior_loans
        prior_loans += num_loans
        prior_defaults += num_defaults
    return train_sizes


def _lookup_by_selector(
    selector: Column, values: Mapping[int, Column | int], spark_type: str
) -> Column:
    cases = [F.when(selector == key, value) for key, value in values.items()]
    return F.coalesce(*cases, F.lit(None).cast(spark_type))


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
