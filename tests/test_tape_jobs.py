"""Test the loan tape jobs: exports, delivery merges, ledger roll-forward and the report pipeline."""

import re
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loanloom.operators import tape
from loanloom.plans.exports import export_tape
from loanloom.plans.risk_scores import score_tape
from loanloom.plans.tape_report import build_vintage_report
from loanloom.queries.catalog import duckdb_sql
from loanloom.schema import LOANS
from loanloom.session import settings
from loanloom.sources.book import read_table
from loanloom.sources.csv_files import MissingColumnsError, write_csv
from loanloom.sources.tape_files import read_tape
from tests.small_book import (
    AS_OF,
    RESTATED_RECORD,
    TAPE_HEADER,
    TAPE_RECORDS,
    make_small_tape,
    write_lines,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    collect_csv_lines,
    rows,
    stop_after,
)


def test_export_overwrites_output_and_quarantines_full_records(spark, tmp_path):
    path = write_lines(tmp_path / "tape.csv", TAPE_HEADER, *TAPE_RECORDS)
    for _ in range(2):
        assert collect_csv_lines(
            export_tape(spark, path, f"{tmp_path}/out", AS_OF)
        ) == [
            "dim_customer,6,0,274000.00,2010-01-01,2016-01-01",
            "dim_date,2192,0,0.00,2010-01-01,2016-01-01",
            "dim_loan,7,2,27600.00,2010-01-01,2016-01-01",
            "fact_payments,94,44,11591.88,2010-02-01,2016-01-01",
        ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select("record.*")
    assert (
        collect_csv_lines(quarantined_df.drop("source_file", "record_no"))
        == TAPE_RECORDS[5:8]
    )


def test_export_writes_nothing_when_columns_are_missing(spark, tmp_path):
    path = write_lines(tmp_path / "tape.csv", "id,term", "1,36")
    with pytest.raises(MissingColumnsError, match="member_id, loan_amnt, int_rate"):
        export_tape(spark, path, f"{tmp_path}/out", AS_OF)
    assert not (tmp_path / "out").exists()


def test_edge_case_tape_read_and_export_match_reference_sql(
    spark, awkward_folder, tmp_path
):
    path = f"{tmp_path}/tape"
    write_csv(read_table(spark, awkward_folder, "loan_tape"), path)
    fields_df = tape.select_required_fields(read_tape(spark, path))
    assert_matches_sql(fields_df, awkward_folder, duckdb_sql("tape_read"))
    totals_df = export_tape(spark, path, f"{tmp_path}/out", AS_OF)
    assert_matches_sql(totals_df, awkward_folder, duckdb_sql("tape_to_star"))


@pytest.fixture
def deliveries():
    invalid_restatement = TAPE_RECORDS[0].replace("Dec-11", "soon")
    return [
        make_small_tape(),
        make_small_tape([RESTATED_RECORD, invalid_restatement], "b.csv", first=50),
    ]


def test_report_pipeline_resumes_after_crash_and_reruns_for_new_date(spark, tmp_path):
    path = write_lines(
        tmp_path / "tape.csv", TAPE_HEADER, *TAPE_RECORDS, RESTATED_RECORD
    )
    output_dir = f"{tmp_path}/out"
    build_report = partial(build_vintage_report, spark, path, output_dir)
    with pytest.raises(SimulatedCrash):
        build_report(AS_OF, stop_after(LOANS.name))

    resumed_steps = []
    rerun_steps = []
    new_date_steps = []
    report = collect_csv_lines(build_report(AS_OF, resumed_steps.append))
    assert not {"screened_records", "current_records", LOANS.name} & set(resumed_steps)
    assert resumed_steps[-2:] == ["key_check", "vintage_report"]
    assert len(report) == 94 - 48 + 2
    assert collect_csv_lines(build_report(AS_OF, rerun_steps.append)) == report
    assert rerun_steps == []
    superseded_df = read_table(spark, output_dir, "superseded_records")
    assert collect_csv_lines(superseded_df.select("id", "loan_amnt", "reason")) == [
        "102,6000.00,superseded"
    ]
    assert read_table(spark, output_dir, "rejected_records").count() == 3

    assert collect_csv_lines(build_report(date(2010, 2, 1), new_date_steps.append)) == [
        "2010-01-01,1,1,0,0.0000"
    ]
    assert "screened_records" in new_date_steps


def test_records_with_wrong_field_count_are_rejected(spark, tmp_path):
    ragged_lines = [
        TAPE_RECORDS[0].replace("car", "car,boat"),
        TAPE_RECORDS[1].split(",Charged")[0],
    ]
    path = write_lines(
        tmp_path / "tape.csv", TAPE_HEADER, *ragged_lines, TAPE_RECORDS[2]
    )
    screened_df = tape.screen(read_tape(spark, path))
    assert collect_csv_lines(tape.get_valid_records(screened_df).select("id")) == [
        "103"
    ]
    rejected_df = tape.get_rejected_records(screened_df).select("reason", "raw_value")
    assert rows(rejected_df) == [("wrong_field_count", line) for line in ragged_lines]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "job",
    [
        partial(export_tape, as_of=AS_OF),
        partial(build_vintage_report, as_of=AS_OF),
        score_tape,
    ],
)
def test_single_large_file_is_cleaned_in_multiple_partitions(
    spark, tmp_path, job, multiline
):
    path = write_lines(tmp_path / "tape.csv", TAPE_HEADER, *TAPE_RECORDS * 80)

    def raise_with_partition_count(raw_tape, *_):
        raise SimulatedCrash(raw_tape.select(F.spark_partition_id()).distinct().count())

    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}),
        patch.object(tape, "screen", raise_with_partition_count),
        pytest.raises(SimulatedCrash) as exc_info,
    ):
        job(spark, path, f"{tmp_path}/out", multiline=multiline)
    assert exc_info.value.args[0] >= 4
