"""Feature definitions and encoding for the default risk model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import null_to_zero, translate
from loanloom.functions.labels import DEFAULTED
from loanloom.operators.frames import collect_bounded
from loanloom.operators.joins import lookup_join

LOAN_FEATURES = ("loan_amount", "interest_rate", "term_months")
CUSTOMER_FEATURES = ("age", "income", "income_band", "employment_type")
FEATURE_COLUMNS = (*LOAN_FEATURES, *CUSTOMER_FEATURES)
CATEGORICAL_FEATURES = ("income_band", "employment_type")
NUMERIC_FEATURES = tuple(
    name for name in FEATURE_COLUMNS if name not in CATEGORICAL_FEATURES
)
LABEL = "defaulted"

# Default for ``max_levels``. Columns with higher cardinality than this are probably free text.
MAX_LEVELS = 2000


def model_features(
    loans_df: DataFrame, customers_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return the features and label of each stored loan with a matching customer, without staging."""
    borrowers_df = customers_df.select("customer_id", *CUSTOMER_FEATURES)
    return with_label(
        lookup_join(loans_df, borrowers_df, "customer_id"), *extra_columns
    )


def with_label(joined_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the features and add the label.

    The label is 1 if the status is exactly ``DEFAULTED``, null if it is null, and 0 otherwise.
    """
    label = (F.col("loan_status") == DEFAULTED).cast("int")
    return joined_df.select(
        "loan_id", *FEATURE_COLUMNS, label.alias(LABEL), *extra_columns
    )


def filter_labelled(features_df: DataFrame) -> DataFrame:
    """Return the loans with a non-null label."""
    return features_df.filter(F.isnotnull(LABEL))


def numeric_feature(name: str) -> Column:
    """Return a numeric feature as an unscaled double, with nulls replaced by 0."""
    return null_to_zero(name).cast("double")


def encode_long(features_df: DataFrame) -> DataFrame:
    """Encode features in long format (loan, feature, value), omitting zero-valued indicators."""

    def build_entry(feature: Column, value: Column) -> Column:
        return F.struct(feature.alias("feature"), value.alias("value"))

    def build_indicator(name: str) -> Column:
        is_non_baseline = F.col(name) != F.col(f"baseline.{name}")
        return build_entry(F.when(is_non_baseline, _indicator_name(name)), F.lit(1.0))

    baselines_df = features_df.agg(
        F.struct(*[F.min(name).alias(name) for name in CATEGORICAL_FEATURES])
    )
    entries = [
        build_entry(F.lit(name), numeric_feature(name)) for name in NUMERIC_FEATURES
    ]
    entries += [build_indicator(name) for name in CATEGORICAL_FEATURES]
    return (
        features_df.withColumn("baseline", baselines_df.scalar())
        .select("loan_id", F.inline(F.array(*entries)))
        .filter(F.isnotnull("feature"))
    )


@dataclass(frozen=True)
class OneHotEncoding:
    """The known levels of each categorical feature, sorted by code point.

    The first level is the baseline. Baseline, null and unseen levels are encoded as all zeros.
    """

    levels: Mapping[str, list[str]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, max_levels: int = MAX_LEVELS
    ) -> OneHotEncoding:
        """Collect the distinct levels of each categorical feature in ``features_df``.

        Training memory is quadratic in the number of levels, so exceeding ``max_levels`` raises an
        error. Levels are never silently dropped.
        """
        levels_df = (
            features_df.unpivot([], CATEGORICAL_FEATURES, "category", "level")
            .dropna()
            .distinct()
        )
        rows = collect_bounded(
            levels_df, max_levels, "income bands and employment types (max_levels)"
        )
        return cls(
            {
                name: sorted(row.level for row in rows if row.category == name)
                for name in CATEGORICAL_FEATURES
            }
        )

    @property
    def terms(self) -> list[tuple[str, str | None]]:
        """The (feature, level) at each feature vector position. Numeric features have no level."""
        indicators = [
            (name, level)
            for name in CATEGORICAL_FEATURES
            for level in self.levels[name][1:]
        ]
        return [(name, None) for name in NUMERIC_FEATURES] + indicators

    def positions(self) -> list[Column]:
        """Return numeric features as values and categorical features as indices into ``terms``.

        Indices are 1-based. A level without an indicator maps to ``len(terms) + 1``.
        """
        level_indices = {name: {} for name in FEATURE_COLUMNS}
        for index, (name, level) in enumerate(self.terms, 1):
            level_indices[name][level] = index
        fallback_index = F.lit(1 + len(self.terms))
        return [numeric_feature(name).alias(name) for name in NUMERIC_FEATURES] + [
            F.coalesce(
                translate(name, level_indices[name], "int"), fallback_index
            ).alias(name)
            for name in CATEGORICAL_FEATURES
        ]


def feature_name(category: str, level: str) -> str:
    """Return the indicator name for a categorical level, such as ``income_band_<25k``."""
    return f"{category}_{level}"


def _indicator_name(category: str) -> Column:
    return F.concat(F.lit(feature_name(category, "")), category)
