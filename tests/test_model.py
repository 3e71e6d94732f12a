"""Test the default model and its reports against brute-force NumPy reference implementations."""

import math
from bisect import bisect_left
from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanloom.plans.model_registry import ModelRegistry
from loanloom.plans.risk_scores import score_with_saved_model, train_and_export
from loanloom.queries import jobs, kpis, risk
from loanloom.queries.catalog import duckdb_sql
from loanloom.queries.inputs import Inputs
from loanloom.schema import APPLICANT_SCHEMA
from loanloom.scoring import metrics, sampling, validation
from loanloom.scoring.features import (
    CATEGORICAL_FEATURES,
    FEATURE_COLUMNS,
    NUMERIC_FEATURES,
    OneHotEncoding,
    filter_labelled,
)
from loanloom.scoring.model import INTERCEPT, DefaultModel, fit_models, train
from loanloom.scoring.newton import Trial
from tests.support import connect_duckdb, make_df, collect_csv_lines, rows

FEATURE_SCHEMA = (
    "loan_id bigint, loan_amount decimal(14,2), interest_rate decimal(5,2), term_months int, "
    "age int, income decimal(12,2), income_band string, employment_type string, defaulted int"
)
SCORED_SCHEMA = "loan_id bigint, defaulted int, default_probability double"


def design_matrix(features: pd.DataFrame, reference: pd.DataFrame) -> pd.DataFrame:
    columns = {
        name: features[name].astype(float).fillna(0) for name in NUMERIC_FEATURES
    }
    for name in CATEGORICAL_FEATURES:
        for level in sorted(reference[name].dropna().unique())[1:]:
            columns[f"{name}_{level}"] = (features[name] == level).astype(float)
    return pd.DataFrame(columns).assign(**{INTERCEPT: 1.0})


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def log_losses(x, y, weights):
    return np.logaddexp(0, (1 - 2 * y) * (x @ weights))


def objective(x, y, weights, c=1.0) -> float:
    return log_losses(x, y, weights).sum() + (weights.drop(INTERCEPT) ** 2).sum() / (
        2 * c
    )


def newton(x: pd.DataFrame, y: pd.Series, c: float = 1.0) -> pd.Series:
    """Return the weights that minimize ``objective``, using Newton's method with step halving."""
    weights = pd.Series(0.0, x.columns)
    penalty = (x.columns != INTERCEPT) / c
    for _ in range(60):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve(
            x.T @ x.mul(p * (1 - p), axis=0) + np.diag(penalty), gradient
        )
        while objective(x, y, weights - step, c) > objective(x, y, weights, c):
            step /= 2
        weights -= step
    return weights


def pairwise_auc(scores, labels) -> float:
    differences = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return ((differences > 0) + 0.5 * (differences == 0)).mean()


def to_indexed_pandas(df, *key: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(list(key)).sort_index()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def book(request, spark) -> SimpleNamespace:
    """Load a dataset's loans into pandas, with their train/test split and a reference fit."""
    folder = request.getfixturevalue(f"{request.param}_folder")
    loans = to_indexed_pandas(risk.model_features(spark, folder), "loan_id")
    split = to_indexed_pandas(
        risk.stratified_split(spark, folder), "loan_id"
    ).split.reindex(loans.index)
    x = design_matrix(loans, loans)
    y = loans.defaulted
    is_train = split == "train"
    weights = newton(x[is_train], y[is_train])
    return SimpleNamespace(
        folder=folder,
        loans=loans,
        x=x,
        y=y,
        split=split,
        weights=weights,
        p=sigmoid(x @ weights),
    )


def test_fit_minimizes_objective(spark, book):
    coefficients = to_indexed_pandas(
        risk.fit_default_model(spark, book.folder), "feature"
    ).coefficient
    x = book.x[book.split == "train"]
    y = book.y[book.split == "train"]
    assert sorted(coefficients.index) == sorted(book.x.columns)
    assert objective(x, y, coefficients) == pytest.approx(
        objective(x, y, book.weights), rel=1e-7
    )


def test_every_loan_is_scored_and_exported(spark, book, tmp_path):
    inputs = Inputs(spark, book.folder)
    run = train_and_export(inputs.loans, inputs.customers, str(tmp_path))
    exported = pd.concat(map(pd.read_csv, (tmp_path / "dim_risk_score").glob("*.csv")))
    scores = exported.set_index("loan_id").sort_index().default_probability
    assert list(scores.index) == list(book.loans.index)
    np.testing.assert_allclose(scores, book.p, rtol=1e-3)
    is_test = book.split == "test"
    assert run.holdout.auc == pytest.approx(
        pairwise_auc(scores[is_test], book.y[is_test])
    )
    assert DefaultModel.load(spark, f"{tmp_path}/model") == run.training.model


def test_holdout_metrics_are_computed_on_test_split(spark, book):
    report = risk.holdout_metrics(spark, book.folder).first()
    p = book.p[book.split == "test"]
    y = book.y[book.split == "test"]
    confusion_matrix = Counter(zip(p >= 0.5, y == 1))
    assert report.test_loans == len(y)
    assert report.auc == pytest.approx(pairwise_auc(p, y), rel=1e-3)
    assert (report.tp, report.fp) == (
        confusion_matrix[True, True],
        confusion_matrix[True, False],
    )
    assert (report.fn, report.tn) == (
        confusion_matrix[False, True],
        confusion_matrix[False, False],
    )


def test_risk_deciles_are_ranked_by_score(spark, book, as_if_large):
    scored_df = train(risk.model_features(spark, book.folder)).scored
    loans = filter_labelled(scored_df).toArrow().to_pandas()
    loans = loans.sort_values(
        ["default_probability", "loan_id"], ascending=[False, True]
    )
    by_decile = loans.groupby(1 + 10 * np.arange(len(loans)) // len(loans))
    deciles = to_indexed_pandas(metrics.compute_risk_deciles(scored_df), "decile")
    assert dict(deciles.loans) == dict(by_decile.size())
    assert dict(deciles.defaults) == dict(by_decile.defaulted.sum())
    np.testing.assert_allclose(
        deciles.mean_probability, by_decile.default_probability.mean()
    )
    np.testing.assert_allclose(deciles.default_rate, by_decile.defaulted.mean())
    captured_share = by_decile.defaulted.sum().cumsum() / loans.defaulted.sum()
    np.testing.assert_allclose(deciles.captured_share, captured_share)


def test_score_reasons_are_top_three_feature_effects(spark, book):
    effects = (book.x - book.x.mean()) * book.weights
    by_factor = pd.DataFrame({name: effects[name] for name in NUMERIC_FEATURES})
    for name in CATEGORICAL_FEATURES:
        by_factor[name] = effects.filter(regex=f"^{name}_").sum(axis=1)
    reasons = to_indexed_pandas(
        risk.score_reasons(spark, book.folder), "loan_id", "reason_rank"
    )
    expected_effects = [
        by_factor.at[loan_id, factor] for (loan_id, _), factor in reasons.factor.items()
    ]
    top_effects = -np.sort(-by_factor.to_numpy())[:, :3]
    np.testing.assert_allclose(reasons.effect, expected_effects, atol=1e-3)
    np.testing.assert_allclose(reasons.effect, top_effects.ravel(), atol=1e-3)


def test_applicant_scoring_uses_encoding_fitted_on_loans(spark, book):
    applicants = to_indexed_pandas(
        Inputs(spark, book.folder).applications.distinct(), "application_id"
    )
    scores = to_indexed_pandas(
        risk.score_applicants(spark, book.folder), "application_id"
    )
    unseen_masks = [
        applicants[n].notna() & ~applicants[n].isin(book.loans[n])
        for n in CATEGORICAL_FEATURES
    ]
    expected = sigmoid(design_matrix(applicants, book.loans) @ book.weights)
    assert list(scores.index) == list(applicants.index)
    assert list(scores.unseen_level) == list(unseen_masks[0] | unseen_masks[1])
    assert scores.unseen_level.any()
    np.testing.assert_allclose(scores.default_probability, expected, rtol=1e-3)


def test_expected_loss_is_product_of_pd_ead_and_lgd(spark, book):
    loans = connect_duckdb(book.folder).sql(f"""
        SELECT loan_id, region, income_band, loan_type,
               greatest(loan_amount - coalesce(paid, 0), 0) AS exposure
        FROM ({duckdb_sql("segmented_loans")})
        LEFT JOIN (SELECT loan_id, sum(amount_paid) AS paid FROM fact_payments GROUP BY ALL)
            USING (loan_id)
        WHERE NOT defaulted
    """)
    loans = loans.to_arrow_table().to_pandas().set_index("loan_id").assign(p=book.p)
    lgd = 1 - float(kpis.kpi_recovery_rate(spark, book.folder).first().recovery_rate)
    loans["loss"] = loans.p * loans.exposure.astype(float) * lgd
    segment_columns = ["region", "income_band", "loan_type"]
    expected = loans.groupby(segment_columns)
    result = to_indexed_pandas(
        risk.expected_loss_by_segment(spark, book.folder), *segment_columns
    )
    assert dict(result.loans) == dict(expected.size())
    assert dict(result.exposure) == dict(expected.exposure.sum())
    np.testing.assert_allclose(result.mean_probability, expected.p.mean(), rtol=1e-3)
    np.testing.assert_allclose(result.expected_loss, expected.loss.sum(), rtol=1e-3)


def test_backtest_trains_on_prior_years_only(spark, book):
    years_df = Inputs(spark, book.folder).loans.selectExpr(
        "loan_id", "year(origination_date) AS y"
    )
    year = (
        to_indexed_pandas(years_df, "loan_id")
        .y.reindex(book.loans.index)
        .where(book.y.notna())
    )
    test_years = [
        y for y in sorted(year.dropna().unique()) if book.y[year < y].nunique() == 2
    ]
    result = to_indexed_pandas(
        risk.model_backtest_by_year(spark, book.folder), "test_year"
    )
    assert list(result.index) == test_years
    for test_year, row in result.iterrows():
        is_train = year < test_year
        is_test = year == test_year
        p, y = (
            sigmoid(book.x[is_test] @ newton(book.x[is_train], book.y[is_train])),
            book.y[is_test],
        )
        assert (row.train_loans, row.test_loans) == (is_train.sum(), is_test.sum())
        assert row.default_rate == pytest.approx(y.mean())
        assert row.mean_probability == pytest.approx(p.mean(), rel=1e-3)
        auc = pairwise_auc(p, y) if y.nunique() == 2 else math.nan
        assert row.auc == pytest.approx(auc, rel=1e-3, nan_ok=True)


def test_cross_validation_averages_out_of_fold_metrics(spark, book):
    features_df = risk.model_features(spark, book.folder)
    fold = to_indexed_pandas(
        sampling.stratified_folds(features_df, 4), "loan_id"
    ).fold.reindex(book.loans.index)
    result = to_indexed_pandas(validation.cross_validate_penalties(features_df), "c")
    assert list(result.index) == [Decimal(10) ** power for power in range(-3, 2)]
    assert list(result.index[result.best]) == [result.mean_log_loss.idxmin()]
    for c, row in result.iterrows():
        losses, aucs = [], []
        for test_fold in range(4):
            is_train = fold.notna() & (fold != test_fold)
            x = book.x[fold == test_fold]
            y = book.y
            weights = newton(book.x[is_train], y[is_train], float(c))
            losses.append(log_losses(x, y[x.index], weights).mean())
            aucs.append(pairwise_auc(x @ weights, y[x.index]))
        assert row.loans == book.y.count()
        assert row.mean_log_loss == pytest.approx(np.mean(losses), rel=1e-4)
        assert row.mean_auc == pytest.approx(np.mean(aucs), rel=2e-3)


def test_tape_scoring_handles_missing_ages(spark, sample_folder):
    loans = connect_duckdb(sample_folder).sql(f"""
        SELECT loan_id, {", ".join(FEATURE_COLUMNS)}, (loan_status = 'DEFAULTED')::INT AS defaulted
        FROM ({duckdb_sql("tape_current_loans")})
        JOIN ({duckdb_sql("tape_customers")}) USING (customer_id)
    """)
    loans = loans.to_arrow_table().to_pandas().set_index("loan_id").sort_index()
    x = design_matrix(loans, loans)
    y = loans.defaulted
    scores = to_indexed_pandas(
        jobs.tape_to_risk_scores(spark, sample_folder), "loan_id"
    )
    assert dict(scores.defaulted) == dict(y)
    assert scores.default_probability.mean() == pytest.approx(y.mean(), abs=0.01)
    assert (
        pairwise_auc(scores.default_probability, y)
        > pairwise_auc(x @ newton(x, y), y) - 0.03
    )


def test_split_holds_out_a_quarter_of_each_class(book):
    assert list(book.split.notna()) == list(book.y.notna())
    for label in (0, 1):
        class_split = book.split[book.y == label]
        assert abs((class_split == "test").sum() - len(class_split) / 4) <= 0.5


def test_split_depends_on_seed_not_row_order_or_partitioning(spark, sample_folder):
    features_df = filter_labelled(risk.model_features(spark, sample_folder))
    split = rows(sampling.stratified_split(features_df))
    assert (
        rows(sampling.stratified_split(features_df.orderBy("income").repartition(5)))
        == split
    )
    assert rows(sampling.stratified_split(features_df, seed=43)) != split
    first_half = [row[-1] for row in split[: len(split) // 2]]
    assert first_half.count("test") / len(first_half) == pytest.approx(0.25, abs=0.04)


@pytest.mark.parametrize("labels", [[], [0] * 8, [1] * 8 + [None]])
def test_training_requires_both_classes(labels):
    loans = [
        (n, 1000, 9, 12, 30, 500, "a", "b", label) for n, label in enumerate(labels)
    ]
    with pytest.raises(ValueError, match="both defaulted and other loans"):
        train(make_df(FEATURE_SCHEMA, loans))


def test_constant_training_features_get_zero_weight(spark):
    loans = [(n, 1000 * n, 9, None, None, None, None, "a", n % 2) for n in range(16)]
    loans.append((99, 5, 9, 12, 30, 500, None, "only unlabelled", None))
    weights = dict(
        rows(train(make_df(FEATURE_SCHEMA, loans)).model.coefficients(spark))
    )
    assert set(weights) == {
        INTERCEPT,
        *NUMERIC_FEATURES,
        "employment_type_only unlabelled",
    }
    assert {name for name, weight in weights.items() if weight} == {
        INTERCEPT,
        "loan_amount",
    }


def test_saved_model_handles_extreme_values_and_unseen_levels(spark, tmp_path):
    model = DefaultModel(
        0.0,
        dict.fromkeys(NUMERIC_FEATURES, 0.0) | {"loan_amount": 1.0},
        {"income_band": {"": 0.0, 'high "x"': math.log(3)}, "employment_type": {}},
    )
    model.save(spark, f"{tmp_path}/model")
    applicants = [
        (
            n,
            "2025-06-02 00:00:00",
            None,
            amount,
            None,
            None,
            None,
            None,
            band,
            None,
            None,
        )
        for n, amount, band in [
            (1, None, None),
            (1, None, None),
            (2, 0, 'high "x"'),
            (3, 0, "new"),
            (4, 999999999999, ""),
            (5, -999999999999, ""),
        ]
    ]
    scored_df = score_with_saved_model(
        f"{tmp_path}/model", make_df(APPLICANT_SCHEMA, applicants)
    )
    assert rows(scored_df.drop("submitted_at")) == [
        (1, False, 0.5),
        (2, False, pytest.approx(0.75)),
        (3, True, 0.5),
        (4, False, 1.0),
        (5, False, 0.0),
    ]


def test_report_counts_auc_ties_as_half_and_uses_inclusive_threshold():
    scored_df = make_df(
        SCORED_SCHEMA, [(1, 1, 0.9), (2, 1, 0.5), (3, 0, 0.5), (4, 0, 0.1)]
    )
    assert rows(metrics.classification_report(scored_df)) == [
        (4, 0.875, 2, 1, 0, 1, 0.75, pytest.approx(2 / 3), 1.0, 0.8)
    ]


def test_undefined_metrics_are_null():
    single_class_df = make_df(SCORED_SCHEMA, [(1, 0, 0.1)])
    assert collect_csv_lines(metrics.classification_report(single_class_df)) == [
        "1,,0,0,0,1,1.0,,,"
    ]
    assert collect_csv_lines(metrics.classification_report(make_df(SCORED_SCHEMA))) == [
        "0,,0,0,0,0,,,,"
    ]
    assert collect_csv_lines(metrics.compute_risk_deciles(single_class_df)) == [
        "1,1,0,0.1,0.0,"
    ]


def test_deciles_of_equal_scores_have_equal_means():
    scored_df = make_df(SCORED_SCHEMA, [(n, n % 2, 0.1) for n in range(25)])
    assert set(
        to_indexed_pandas(
            metrics.compute_risk_deciles(scored_df), "decile"
        ).mean_probability
    ) == {0.1}


@pytest.mark.parametrize("spread_over", [1, 3])
def test_fit_minimizes_objective_with_values_at_data_type_limits(
    spark, sample_folder, spread_over
):
    loans = to_indexed_pandas(
        filter_labelled(risk.model_features(spark, sample_folder)), "loan_id"
    )
    limits = {
        "income": "9999999999.99",
        "age": 2**31 - 1,
        "loan_amount": "999999999999.99",
    }
    limits |= {"term_months": 2**31 - 1} if spread_over == 1 else {}
    features_df = filter_labelled(risk.model_features(spark, sample_folder))
    for n, (name, limit) in enumerate(limits.items()):
        is_outlier = F.col("loan_id") == int(
            loans.index[loans.defaulted == 0][n % spread_over]
        )
        value = F.lit(limit).cast(features_df.schema[name].dataType)
        features_df = features_df.withColumn(
            name, F.when(is_outlier, value).otherwise(F.col(name))
        )

    [model] = fit_models(
        features_df, OneHotEncoding.fit(features_df), [Trial(F.lit(True))]
    )
    loans = to_indexed_pandas(features_df, "loan_id")
    x = design_matrix(loans, loans)
    y = loans.defaulted
    coefficients = to_indexed_pandas(model.coefficients(spark), "feature").coefficient
    assert objective(x, y, coefficients) == pytest.approx(
        objective(x, y, newton(x, y)), rel=1e-7
    )


def test_fit_raises_on_too_many_levels_or_non_convergence(
    spark, sample_folder, monkeypatch
):
    features_df = risk.model_features(spark, sample_folder)
    with pytest.raises(ValueError, match="more than 3 .*max_levels"):
        OneHotEncoding.fit(features_df, max_levels=3)
    monkeypatch.setattr("loanloom.scoring.newton.MAX_PASSES", 1)
    with pytest.raises(ValueError, match="not converged"):
        fit_models(features_df, OneHotEncoding.fit(features_df), [Trial(F.lit(True))])


def test_feature_correlations_match_pandas(spark, book):
    result = to_indexed_pandas(
        risk.feature_correlations(spark, book.folder), "feature_a", "feature_b"
    )
    assert len(result) == 15
    for pair, row in result.iterrows():
        complete_rows = book.loans[list(pair)].dropna().astype(float)
        expected = (
            len(complete_rows),
            complete_rows.corr().iloc[0, 1],
            complete_rows.rank().corr().iloc[0, 1],
        )
        assert tuple(row) == pytest.approx(expected)


def test_weight_of_evidence_matches_reference_binning(spark, book):
    result = risk.feature_evidence(spark, book.folder).collect()
    loans = book.loans[book.y.notna()]
    for name in FEATURE_COLUMNS:
        bins = loans[name].dropna()
        if name in NUMERIC_FEATURES:
            bin_edges = sorted(
                {sorted(bins)[-(-k * len(bins) // 10) - 1] for k in range(1, 10)}
            )
            bins = bins.map(partial(bisect_left, bin_edges)).astype(str)
        counts = pd.crosstab(
            bins.reindex(loans.index).fillna("(null)"), loans.defaulted
        )
        good, bad = (
            (counts[label] / counts[label].sum()).clip(0.0001) for label in (0, 1)
        )
        woe = np.log(good / bad)
        rows_by_bin = {
            "(null)" if r.bin is None else r.bin: r for r in result if r.feature == name
        }
        assert {key: row.loans for key, row in rows_by_bin.items()} == dict(
            counts.sum(axis=1)
        )
        assert {key: row.woe for key, row in rows_by_bin.items()} == pytest.approx(
            dict(woe)
        )
        for row in rows_by_bin.values():
            assert row.information_value == pytest.approx(((good - bad) * woe).sum())


def test_retrained_model_is_promoted_only_if_auc_improves(
    spark, sample_folder, tmp_path
):
    inputs = Inputs(spark, sample_folder)
    registry = ModelRegistry(spark, str(tmp_path))
    retrain = partial(registry.retrain, inputs.loans, inputs.customers)
    retrain(date(2023, 1, 1))
    with pytest.raises(ValueError, match="needs both"):
        retrain(date(1900, 1, 1))
    assert registry.serving_version == 1

    loans = to_indexed_pandas(inputs.features, "loan_id")
    year = pd.to_datetime(
        to_indexed_pandas(inputs.loans, "loan_id").origination_date
    ).dt.year[loans.index]
    x = design_matrix(loans, loans)
    y = loans.defaulted
    is_test = y.notna() & (year >= 2024)
    report = rows(retrain(date(2024, 1, 1)))
    for (_, *actual, _), cutoff in zip(report, (2023, 2024), strict=True):
        is_train = y.notna() & (year < cutoff)
        auc = pairwise_auc(x[is_test] @ newton(x[is_train], y[is_train]), y[is_test])
        assert actual == pytest.approx([is_train.sum(), is_test.sum(), auc])
    best_version = 2 if report[1][3] > report[0][3] else 1
    assert [row[-1] for row in report] == [best_version == 1, best_version == 2]
    serving_model = DefaultModel.load(spark, f"{tmp_path}/model")
    assert serving_model == DefaultModel.load(
        spark, f"{tmp_path}/versions/{best_version}"
    )
    assert rows(retrain(date(2024, 1, 1))) == report
