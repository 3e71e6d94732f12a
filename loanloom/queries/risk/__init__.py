"""Default risk queries. Queries that need a model train it on the loans in the input folder."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.risk_scores import score_with_saved_model, train_and_save
from loanloom.queries.inputs import Inputs
from loanloom.scoring import exploration, metrics, reports, sampling, validation
from loanloom.scoring.features import LABEL, encode_long, filter_labelled
from loanloom.scoring.model import train
from loanloom.scoring.rules import rule_risk
from loanloom.sources.scratch import create_scratch_folder


def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan terms, borrower attributes and default label for each loan."""
    return Inputs(spark, folder).features


def rule_score(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rule-based default risk score for each loan."""
    return model_features(spark, folder).select("loan_id", rule_risk().alias("risk"))


def rule_score_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 of the rule score at every possible cutoff."""
    return metrics.evaluate_rule_cutoffs(model_features(spark, folder))


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC-AUC of the rule score and of each numeric feature."""
    return metrics.compute_feature_aucs(model_features(spark, folder))


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric and one-hot encoded features in long format, one row per loan and feature."""
    return encode_long(model_features(spark, folder))


def feature_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate, weight of evidence and information value for each feature bin."""
    return exploration.compute_weight_of_evidence(model_features(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute linear and rank correlations among the numeric features and the default label."""
    return exploration.compute_feature_correlations(model_features(spark, folder))


def stratified_split(
    spark: SparkSession, folder: str, seed: int = sampling.SEED
) -> DataFrame:
    """Return a reproducible, stratified 75/25 train/test split of the labelled loans."""
    split_df = sampling.stratified_split(
        filter_labelled(model_features(spark, folder)), seed=seed
    )
    return split_df.select("loan_id", LABEL, "split")


def fit_default_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic regression for default risk and return its coefficients."""
    inputs = Inputs(spark, folder)
    return train_and_save(
        inputs.loans, inputs.customers, _create_temp_model_path(spark)
    ).coefficients(spark)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the model's ROC-AUC, accuracy, precision, recall and F1 on the holdout set."""
    return metrics.classification_report(train(model_features(spark, folder)).held_out)


def risk_score_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed defaults by risk decile."""
    return metrics.compute_risk_deciles(train(model_features(spark, folder)).scored)


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features that increase each loan's default score the most."""
    training = train(model_features(spark, folder))
    return reports.score_reasons(training.scored, training.model)


def expected_loss_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected loss on non-defaulted loans by segment."""
    inputs = Inputs(spark, folder)
    scores = train(inputs.features).scored
    return reports.expected_loss_by_segment(
        inputs.staged_loans, inputs.staged_customers, inputs.staged_payments, scores
    )


def model_backtest_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the model on each origination year, training only on earlier years."""
    inputs = Inputs(spark, folder)
    return validation.backtest_by_year(inputs.loans, inputs.customers)


def model_penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross-validated loss and AUC for five regularization strengths."""
    return validation.cross_validate_penalties(model_features(spark, folder))


def score_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the model, then predict each applicant's probability of default."""
    inputs = Inputs(spark, folder)
    model_path = _create_temp_model_path(spark)
    train_and_save(inputs.loans, inputs.customers, model_path)
    return score_with_saved_model(model_path, inputs.applications).drop("submitted_at")


def applicant_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each feature between existing loans and applicants."""
    inputs = Inputs(spark, folder)
    return reports.compute_feature_drift(inputs.features, inputs.applications)


def _create_temp_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"
