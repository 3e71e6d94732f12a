"""Retrain the default model and select the serving version (champion/challenger).

folder/versions/<n>     every fitted model, with its encoding
folder/history          each version's cutoff date, training set size and champion version
folder/model            the serving model, replaced in a single commit
folder/dim_risk_score   the serving model's scores, as CSV
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import create_literal_df
from loanloom.scoring.features import (
    MAX_LEVELS,
    OneHotEncoding,
    filter_labelled,
    model_features,
)
from loanloom.scoring.metrics import classification_report
from loanloom.scoring.model import (
    PROBABILITY,
    SAVED_MODEL_SCHEMA,
    DefaultModel,
    fit_models,
)
from loanloom.scoring.newton import Trial
from loanloom.sources.batch_table import BatchTable
from loanloom.sources.csv_files import export_csv
from loanloom.sources.scratch import materialize

HISTORY_SCHEMA = "version int, cutoff string, train_loans bigint, rival int"
REPORT_SCHEMA = "version int, train_loans bigint, test_loans bigint, auc double"


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of the default model's versions, stored under ``folder``."""

    spark: SparkSession
    folder: str
    max_levels: int = MAX_LEVELS

    @property
    def serving_version(self) -> int | None:
        """The serving model's version number, or None before the first training run."""
        return (
            BatchTable(self.spark, f"{self.folder}/model", SAVED_MODEL_SCHEMA)
            .notes()
            .get("serves")
        )

    def retrain(
        self, loans: DataFrame, customers: DataFrame, cutoff: date
    ) -> DataFrame:
        """Train on loans before ``cutoff`` and promote the model if it improves AUC on later loans.

        The first model is always promoted. Returns one row for the challenger and one for the
        champion it was compared with. Reusing a cutoff does not create a new version.
        """
        is_earlier = (F.col("origination_date") < cutoff).alias("is_earlier")
        features = materialize(
            model_features(loans, customers, is_earlier), "retraining"
        )
        history = BatchTable(self.spark, f"{self.folder}/history", HISTORY_SCHEMA)
        if not history.has(str(cutoff)):
            self._add_version(features, history, cutoff)

        versions = {entry.version: entry.asDict() for entry in history.read().collect()}
        challenger = next(
            entry for entry in versions.values() if entry["cutoff"] == str(cutoff)
        )
        serving = self.serving_version
        metrics = {
            version: versions[version]
            | self._test(version, features.filter("NOT is_earlier"))
            for version in {challenger["version"], challenger["rival"], serving}
            - {None}
        }
        if serving is None or (metrics[challenger["version"]]["auc"] or 0) > (
            metrics[serving]["auc"] or 0
        ):
            serving = challenger["version"]
            self._load(serving).save(self.spark, f"{self.folder}/model", serves=serving)

        scores = self._load(serving).score(features).select("loan_id", PROBABILITY)
        export_csv(scores, self.folder, "dim_risk_score")
        report = create_literal_df(self.spark, list(metrics.values()), REPORT_SCHEMA)
        return report.withColumn("serving", F.col("version") == serving)

    def _add_version(
        self, features: DataFrame, history: BatchTable, cutoff: date
    ) -> None:
        encoding = OneHotEncoding.fit(features, self.max_levels)
        [model] = fit_models(features, encoding, [Trial(F.col("is_earlier"))])
        version = history.read().count() + 1
        model.save(self.spark, f"{self.folder}/versions/{version}")
        entry = {
            "version": version,
            "cutoff": str(cutoff),
            "train_loans": filter_labelled(features).filter("is_earlier").count(),
            "rival": self.serving_version,
        }
        history.append(
            str(cutoff), create_literal_df(self.spark, [entry], HISTORY_SCHEMA)
        )

    def _test(self, version: int, holdout: DataFrame) -> dict:
        return (
            classification_report(self._load(version).score(filter_labelled(holdout)))
            .first()
            .asDict()
        )

    def _load(self, version: int) -> DefaultModel:
        return DefaultModel.load(self.spark, f"{self.folder}/versions/{version}")
