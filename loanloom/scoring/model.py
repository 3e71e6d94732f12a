"""Logistic regression model for the probability of default.

The model is stored as a small table of weights and applied as a plain SQL expression, so
scoring needs neither feature vectors nor a shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import create_literal_df, null_to_zero, translate
from loanloom.scoring.features import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    MAX_LEVELS,
    NUMERIC_FEATURES,
    OneHotEncoding,
    feature_name,
    numeric_feature,
)
from loanloom.scoring.newton import Trial, minimise
from loanloom.scoring.sampling import SEED, TEST, TRAIN, stratified_split
from loanloom.sources.batch_table import BatchTable
from loanloom.sources.scratch import materialize

PROBABILITY = "default_probability"
INTERCEPT = "(intercept)"

SAVED_MODEL_SCHEMA = "input string, level string, weight double"


@dataclass(frozen=True)
class DefaultModel:
    """Model weights, in log-odds of default per unscaled numeric unit and per categorical level.

    ``level_weights`` includes every known level. The baseline level has weight 0.
    """

    intercept: float
    number_weights: Mapping[str, float]
    level_weights: Mapping[str, Mapping[str, float]]

    @classmethod
    def from_weights(
        cls, encoding: OneHotEncoding, intercept: float, *values: float
    ) -> DefaultModel:
        """Build a model from an intercept and one weight per entry in ``encoding.terms``."""
        weights = dict(zip(encoding.terms, values, strict=True))
        return cls(
            intercept,
            {name: weights[name, None] for name in NUMERIC_FEATURES},
            {
                name: {level: weights.get((name, level), 0.0) for level in levels}
                for name, levels in encoding.levels.items()
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DefaultModel:
        """Load the latest model version from ``path``."""
        rows = BatchTable(spark, path, SAVED_MODEL_SCHEMA).read().collect()
        dense_weights = {row.input: row.weight for row in rows if row.level is None}
        if set(dense_weights) != {INTERCEPT, *NUMERIC_FEATURES}:
            raise ValueError(f"{path} does not hold a default model")
        level_weights = {
            name: {row.level: row.weight for row in rows if row.input == name}
            for name in CATEGORICAL_FEATURES
        }
        return cls(dense_weights.pop(INTERCEPT), dense_weights, level_weights)

    def save(
        self,
        spark: SparkSession,
        path: str,
        version: str | None = None,
        **metadata: object,
    ) -> None:
        """Save the weights and levels as a new version, unless ``version`` already exists.

        The write is atomic: concurrent readers see the previous version until it completes.
        """
        dense_weights = {INTERCEPT: self.intercept, **self.number_weights}
        rows = [
            {"input": name, "weight": weight} for name, weight in dense_weights.items()
        ]
        rows += [
            {"input": name, "level": level, "weight": weight}
            for name, weights in self.level_weights.items()
            for level, weight in weights.items()
        ]
        model_table = BatchTable(spark, path, SAVED_MODEL_SCHEMA)
        weights_df = create_literal_df(spark, rows, SAVED_MODEL_SCHEMA)
        model_table.replace(version or uuid.uuid4().hex, weights_df, **metadata)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and the coefficient of each encoded feature."""
        weights_by_feature = {INTERCEPT: self.intercept, **self.number_weights}
        for name, weights in self.level_weights.items():
            weights_by_feature |= {
                feature_name(name, level): weights[level]
                for level in sorted(weights)[1:]
            }
        rows = [
            {"feature": feature, "coefficient": weight}
            for feature, weight in weights_by_feature.items()
        ]
        return create_literal_df(spark, rows, "feature string, coefficient double")

    def contribution(self, name: str) -> Column:
        """Return one feature's contribution to the log-odds."""
        if name in NUMERIC_FEATURES:
            return numeric_feature(name) * self.number_weights[name]
        return null_to_zero(self._level_weight(name))

    def log_odds(self) -> Column:
        """Return the log-odds of default, computed from the feature columns."""
        return sum(map(self.contribution, FEATURE_COLUMNS), F.lit(self.intercept))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``default_probability`` to a DataFrame that contains the feature columns."""
        return df.withColumn(PROBABILITY, log_odds_to_probability(self.log_odds()))

    def has_unseen_level(self) -> Column:
        """Flag rows with an unseen categorical level. Unseen levels score as the baseline."""
        unseen_flags = [
            F.isnotnull(name) & self._level_weight(name).isNull()
            for name in CATEGORICAL_FEATURES
        ]
        return F.greatest(*unseen_flags)

    def _level_weight(self, name: str) -> Column:
        return translate(name, self.level_weights[name], "double")


@dataclass(frozen=True)
class Training:
    """A training result: the fitted model and all loans with features, label, ``split`` and score."""

    model: DefaultModel
    scored: DataFrame

    @property
    def held_out(self) -> DataFrame:
        """The scored loans in the test split."""
        return self.scored.filter(F.col("split") == TEST)


def fit_models(
    loans_df: DataFrame, encoding: OneHotEncoding, trials: Sequence[Trial]
) -> list[DefaultModel]:
    """Fit one model per trial, sharing passes over the data. The intercept is not regularised."""
    fitted_weights = minimise(loans_df, encoding, trials)
    return [
        DefaultModel.from_weights(encoding, *weights.tolist())
        for weights in fitted_weights
    ]


def train(
    features_df: DataFrame,
    c: float = 1.0,
    seed: int = SEED,
    max_levels: int = MAX_LEVELS,
) -> Training:
    """Hold out a stratified 25% of ``model_features`` output, fit on the rest and score all loans.

    The encoding is fitted on all loans, so a level that only occurs outside the training split is
    still known and gets weight 0. Exceeding ``max_levels`` raises an error.
    """
    loans_df = materialize(stratified_split(features_df, seed=seed), "training")
    encoding = OneHotEncoding.fit(loans_df, max_levels)
    [model] = fit_models(loans_df, encoding, [Trial(F.col("split") == TRAIN, c)])
    return Training(model, model.score(loans_df))


def log_odds_to_probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def score_applications(applications_df: DataFrame, model: DefaultModel) -> DataFrame:
    """Score applications and deduplicate by ``application_id``. Supports batch and streaming."""
    unseen_level = model.has_unseen_level().alias("unseen_level")
    return (
        model.score(applications_df)
        .select("application_id", "submitted_at", unseen_level, PROBABILITY)
        .dropDuplicates(["application_id"])
    )
