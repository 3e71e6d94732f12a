"""Test that streaming jobs match their batch results despite out-of-order rows and crashes."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loanloom.queries.catalog import duckdb_sql
from loanloom.queries.inputs import Inputs
from loanloom.schema import APPLICANT_SCHEMA, FEED_SCHEMA
from loanloom.scoring.features import NUMERIC_FEATURES
from loanloom.scoring.model import DefaultModel, score_applications
from loanloom.sources import batch_table
from loanloom.sources.csv_files import write_csv
from loanloom.streaming.applicants import ApplicantScoringJob
from loanloom.streaming.monitors import DailyPostingsJob, DefaultAlertsJob
from loanloom.streaming.sources import parquet_stream, tape_stream
from tests.support import assert_matches_sql, crash_on_commit, rows


@pytest.fixture
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


@pytest.fixture
def feed_through(spark, tmp_path, monkeypatch):
    """Return a helper that streams rows in three batches, recreating the job for every run.

    The second batch crashes just before ``crash_table`` commits. After the third, the last
    checkpoint commit is deleted to simulate a failure between writing a batch and checkpointing it.
    """
    monkeypatch.setattr(batch_table, "COMPACT_AFTER_BATCHES", 2)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def stream_in_batches(df, job_class, *job_args, schema=None, crash_table=None):
        open_stream = partial(parquet_stream, schema=schema) if schema else tape_stream

        def run_job():
            job = job_class(spark, str(output_dir), *job_args)
            job.catch_up(open_stream(spark, str(input_dir)))
            return job

        for batch_id, batch_df in enumerate(df.randomSplit([1.0] * 3, seed=1)):
            path = f"{input_dir}/{batch_id}"
            batch_df.write.parquet(path) if schema else write_csv(batch_df, path)
            if batch_id == 1 and crash_table:
                with crash_on_commit(crash_table), pytest.raises(
                    StreamingQueryException
                ):
                    run_job()
            run_job()
        for commit_file in (output_dir / "_checkpoint" / "commits").glob("*2*"):
            commit_file.unlink()
        return run_job()

    return stream_in_batches


def assert_matches_batch_query(result_df, inputs, query_name, columns="*"):
    assert_matches_sql(
        result_df, inputs.folder, f"SELECT {columns} FROM ({duckdb_sql(query_name)})"
    )


def test_daily_postings(inputs, feed_through):
    job = feed_through(
        inputs.feed, DailyPostingsJob, schema=FEED_SCHEMA, crash_table="daily_postings"
    )
    assert_matches_batch_query(job.read(), inputs, "daily_postings")


def test_default_alerts(inputs, feed_through):
    dimension_dfs = (inputs.loans, inputs.customers)
    job = feed_through(
        inputs.feed,
        DefaultAlertsJob,
        *dimension_dfs,
        schema=FEED_SCHEMA,
        crash_table="default_alerts",
    )
    assert_matches_batch_query(job.read(), inputs, "default_alerts")


def test_applicant_scores(spark, inputs, feed_through, tmp_path):
    levels = {
        "income_band": {"100k+": 0.0, "<25k": 0.7},
        "employment_type": {"Salaried": 0.0},
    }
    model = DefaultModel(-2.0, dict.fromkeys(NUMERIC_FEATURES, 1e-5), levels)
    model.save(spark, f"{tmp_path}/model")
    job = feed_through(
        inputs.applications,
        ApplicantScoringJob,
        f"{tmp_path}/model",
        schema=APPLICANT_SCHEMA,
    )
    assert job.read().count() == 120
    assert rows(job.read()) == rows(score_applications(inputs.applications, model))

    replace(model, intercept=0.0).save(spark, f"{tmp_path}/model")
    assert DefaultModel.load(spark, f"{tmp_path}/model") != model
    assert ApplicantScoringJob(spark, job.folder, f"{tmp_path}/model").model == model
