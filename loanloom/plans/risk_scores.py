"""Train the default model and export a probability of default for every loan."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from loanloom.operators import tape
from loanloom.scoring.features import model_features
from loanloom.scoring.metrics import classification_report
from loanloom.scoring.model import (
    PROBABILITY,
    DefaultModel,
    Training,
    score_applications,
    train,
)
from loanloom.session import run_concurrently
from loanloom.sources.csv_files import export_csv
from loanloom.sources.scratch import materialize
from loanloom.sources.tape_files import read_tape

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringRun:
    """The training result, exported scores and holdout metrics of a scoring run."""

    training: Training
    scores: DataFrame
    holdout: Row


def train_and_export(loans: DataFrame, customers: DataFrame, output: str) -> ScoringRun:
    """Train on 75% of the labelled loans, evaluate on the rest, and score all loans.

    Saves the ``model`` and overwrites the ``dim_risk_score`` and ``holdout_metrics`` CSV folders
    under ``output``.
    """
    spark = loans.sparkSession
    training = train(model_features(loans, customers))
    scores = training.scored.select("loan_id", PROBABILITY)

    def export_holdout_metrics() -> Row:
        report = classification_report(training.held_out)
        return export_csv(report, output, "holdout_metrics").first()

    export_tasks = [
        partial(export_csv, scores, output, "dim_risk_score"),
        export_holdout_metrics,
        partial(training.model.save, spark, f"{output}/model"),
    ]
    exported_scores, holdout_metrics, _ = run_concurrently(spark, export_tasks)
    auc = "undefined" if holdout_metrics.auc is None else f"{holdout_metrics.auc:.3f}"
    log.info("Hold-out AUC over %d loans: %s", holdout_metrics.test_loans, auc)
    return ScoringRun(training, exported_scores, holdout_metrics)


def score_tape(
    spark: SparkSession, tape_path: str, output: str, multiline: bool = True
) -> ScoringRun:
    """Run ``train_and_export`` on a raw tape, using the latest record for each loan."""
    records = materialize(
        tape.clean_tape(read_tape(spark, tape_path, multiline)), "records"
    )
    loans = tape.build_loans(tape.current_records(records))
    return train_and_export(loans, tape.build_customers(records), output)


def train_and_save(
    loans: DataFrame, customers: DataFrame, model_path: str
) -> DefaultModel:
    """Fit the default model on the training loans and save it with its encoding."""
    model = train(model_features(loans, customers)).model
    model.save(loans.sparkSession, model_path)
    return model


def score_with_saved_model(model_path: str, applications: DataFrame) -> DataFrame:
    """Score batch or streaming applications with a saved model, without refitting."""
    model = DefaultModel.load(applications.sparkSession, model_path)
    return score_applications(applications, model)
