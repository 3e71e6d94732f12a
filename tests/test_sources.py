"""Test CSV I/O, tape ingestion, batch tables and scratch storage."""

import gzip
from functools import partial
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from loanloom.operators.frames import collect_bounded, last_per_key
from loanloom.schema import CUSTOMERS, TAPE_COLUMNS
from loanloom.session import settings
from loanloom.sources import batch_table, scratch
from loanloom.sources.batch_table import BatchTable
from loanloom.sources.book import read_csv_book
from loanloom.sources.csv_files import (
    MissingColumnsError,
    export_csv,
    read_text_csv,
    fail_on_ragged_lines,
    write_csv,
)
from loanloom.sources.tape_files import read_tape
from tests.small_book import TAPE_HEADER, TAPE_RECORDS, write_lines
from tests.support import (
    SimulatedCrash,
    crash_on_commit,
    make_df,
    collect_csv_lines,
    physical_plan,
    rows,
)

EDGE_CASE_TEXT = st.text(
    ' ,"\\\r\n\t\x00#aé😀\N{ZERO WIDTH NO-BREAK SPACE}', min_size=1, max_size=6
)


@examples(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT | st.none()), min_size=50))
def test_csv_round_trip_preserves_arbitrary_text(spark, values):
    source_df = make_df("a string, b string", values)
    path = f"{scratch.create_scratch_folder(spark, 'csv')}/text"
    write_csv(source_df, path)
    result_df = fail_on_ragged_lines(read_text_csv(spark, path, ["a", "b"]))
    assert rows(result_df.select("a", "b")) == rows(source_df)


def test_csv_writes_never_clear_user_supplied_folder(tmp_path):
    existing_file = write_lines(tmp_path / "notes.txt", "keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(make_df("a int", "1"), str(tmp_path))
    for value in ("1", "2"):
        assert collect_csv_lines(
            export_csv(make_df("a int", value), str(tmp_path), "table")
        ) == [value]
    assert Path(existing_file).exists()


def test_read_csv_book_raises_on_malformed_value(spark, tmp_path):
    write_lines(
        tmp_path / "dim_customer.csv", ",".join(CUSTOMERS.columns), "1,old,,,,,"
    )
    with pytest.raises(SparkRuntimeException, match="Cannot read age from old"):
        read_csv_book(spark, str(tmp_path), [CUSTOMERS])[CUSTOMERS].collect()


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_lines(tmp_path / "first [1].csv", "\N{ZERO WIDTH NO-BREAK SPACE}a,b", "1,2")
    write_lines(tmp_path / "later" / "second.csv", ',b,"x.y",a,b', "0,4,extra,3,again")
    (tmp_path / "third.csv.gz").write_bytes(gzip.compress(b"b,a\r\n6,5\r\n"))
    (tmp_path / "empty.csv").touch()
    result_df = read_text_csv(spark, str(tmp_path), ["a", "b"])
    assert collect_csv_lines(result_df.select("a", "b")) == ["1,2", "3,4", "5,6"]


def test_read_tape_reports_all_missing_columns(spark, tmp_path):
    write_lines(tmp_path / "good.csv", TAPE_HEADER)
    write_lines(tmp_path / "short.csv", ",".join(TAPE_COLUMNS[1:-1]))
    with pytest.raises(
        MissingColumnsError, match="short.csv lacks the columns id, last_pymnt_d"
    ):
        read_tape(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [True, False])
def test_read_tape_generates_record_numbers_in_delivery_order(
    spark, tmp_path, multiline
):
    write_lines(tmp_path / "day 1.csv", TAPE_HEADER, *TAPE_RECORDS[:3])
    write_lines(tmp_path / "day 2.csv", TAPE_HEADER, *TAPE_RECORDS[3:])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        tape_df = read_tape(spark, str(tmp_path), multiline)
        record_numbers, ids, files = zip(
            *rows(tape_df.select("record_no", "id", "source_file"))
        )
    assert len(set(record_numbers)) == 10
    assert list(ids) == [str(loan_id) for loan_id in range(101, 111)]
    assert files == ("day 1.csv",) * 3 + ("day 2.csv",) * 7


def test_read_tape_raises_on_null_record_number(spark, tmp_path):
    path = write_lines(
        tmp_path / "tape.csv", f"record_no,{TAPE_HEADER}", f",{TAPE_RECORDS[0]}"
    )
    with pytest.raises(SparkRuntimeException, match="no usable record_no in tape.csv"):
        read_tape(spark, path).collect()


VERSION_SCHEMA = "key int, version int"


@pytest.fixture
def table(spark, tmp_path):
    get_latest_records = partial(last_per_key, key="key", order_by=["version"])
    return BatchTable(spark, str(tmp_path), VERSION_SCHEMA, "key", get_latest_records)


def test_append_is_idempotent_per_batch_name(table):
    assert collect_csv_lines(table.read()) == []
    table.append("a", make_df(VERSION_SCHEMA, "1,1"), last_id=1, owner="x")
    table.append("a", make_df(VERSION_SCHEMA, "9,9"), last_id=9)
    table.append("b", make_df(VERSION_SCHEMA, "2,1"), last_id=2)
    assert collect_csv_lines(table.read()) == ["1,1", "2,1"]
    assert collect_csv_lines(table.read_versions(before="b")) == ["1,1"]
    assert table.notes() == {"last_id": 2, "owner": "x"}


def test_failed_or_uncommitted_writes_are_not_visible(table):
    table.append("a", make_df(VERSION_SCHEMA, "1,1"))
    failing_df = table.read().withColumn("version", F.raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace("b", failing_df)
    with crash_on_commit(Path(table.path).name), pytest.raises(SimulatedCrash):
        table.replace("b", make_df(VERSION_SCHEMA, "8,8"))
    assert collect_csv_lines(table.read()) == ["1,1"]
    table.replace("b", make_df(VERSION_SCHEMA, "2,2"))
    assert collect_csv_lines(table.read()) == ["2,2"]


def test_compaction_preserves_upsert_results(table, monkeypatch):
    monkeypatch.setattr(batch_table, "COMPACT_AFTER_BATCHES", 2)
    table.append("base", make_df(VERSION_SCHEMA, "1,5\n2,5\n3,5"))
    table.upsert("newer", make_df(VERSION_SCHEMA, "1,7\n4,1"))
    table.compact_if_due()
    table.upsert("stale", make_df(VERSION_SCHEMA, "1,6\n2,4"))
    expected = ["1,7", "2,5", "3,5", "4,1"]
    assert collect_csv_lines(table.read()) == expected
    assert collect_csv_lines(table.read_versions().filter("key = 1")) == [
        "1,5",
        "1,6",
        "1,7",
    ]
    assert table.superseded_paths() == []

    table.compact_if_due()
    assert collect_csv_lines(table.read()) == expected
    assert "Join" not in physical_plan(table.read())
    assert [Path(path).stem for path in table.superseded_paths()] == [
        "base",
        "newer",
        "stale",
    ]


def test_upsert_only_table_is_scanned_once(table, as_if_large):
    table.upsert("a", make_df(VERSION_SCHEMA, "1,5\n1,5\n2,\n,1"))
    table.upsert("empty", make_df(VERSION_SCHEMA))
    table.upsert("b", make_df(VERSION_SCHEMA, "1,4\n3,1\n,2"))
    assert collect_csv_lines(table.read()) == [",2", "1,5", "2,", "3,1"]
    assert physical_plan(table.read()).count("FileScan") == 1


@pytest.mark.parametrize("first_write", [BatchTable.append, BatchTable.upsert])
def test_upsert_resolution_prunes_unselected_columns(spark, table, first_write):
    schema = f"{VERSION_SCHEMA}, remark string"
    wide_table = BatchTable(spark, table.path, schema, "key", table.resolve)
    first_write(wide_table, "a", make_df(schema, "1,5,old\n2,5,"))
    wide_table.upsert("b", make_df(schema, "1,7,new\n,1,"))
    assert collect_csv_lines(wide_table.read()) == [",1,", "1,7,new", "2,5,"]
    assert collect_csv_lines(wide_table.read("version", "key")) == ["1,", "5,2", "7,1"]
    assert "remark" not in physical_plan(wide_table.read("version", "key"))


def test_new_commits_are_visible_and_concurrent_writes_are_detected(
    spark, table, monkeypatch
):
    other_table = BatchTable(spark, table.path, VERSION_SCHEMA)
    table.append("a", make_df(VERSION_SCHEMA, "1,1"))
    assert collect_csv_lines(other_table.read()) == ["1,1"]

    def commit_concurrently() -> dict:
        other_table.append("b", make_df(VERSION_SCHEMA, "2,1"))
        return {}

    monkeypatch.setattr(table, "notes", commit_concurrently)
    with pytest.raises(RuntimeError, match="Another job"):
        table.append("c", make_df(VERSION_SCHEMA, "3,1"))
    assert collect_csv_lines(table.read()) == ["1,1", "2,1"]


def test_path_traversal_in_batch_name_is_rejected(table):
    with pytest.raises(ValueError, match="batch name"):
        table.append("../other", make_df(VERSION_SCHEMA))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/probe-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        scratch.create_scratch_folder(spark, "probe")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


@pytest.mark.parametrize("ending", ["\r\n", "\n", "\r"])
def test_embedded_newlines_are_preserved_for_any_line_ending(spark, tmp_path, ending):
    records = ["a,b", '"x\r\ny",1', '2,"x\ny\rz"', "3,"]
    (tmp_path / "file.csv").write_bytes((ending.join(records) + ending).encode())
    result_df = fail_on_ragged_lines(read_text_csv(spark, str(tmp_path), ["a", "b"]))
    assert rows(result_df.select("a", "b")) == [
        ("2", "x\ny\rz"),
        ("3", None),
        ("x\r\ny", "1"),
    ]


def test_read_csv_book_raises_on_wrong_field_count(spark, tmp_path):
    write_lines(tmp_path / "dim_customer.csv", ",".join(CUSTOMERS.columns), "1,20")
    with pytest.raises(
        SparkRuntimeException, match="fewer fields than its header: 1,20"
    ):
        read_csv_book(spark, str(tmp_path), [CUSTOMERS])[CUSTOMERS].count()


def test_compaction_limits_active_batches_without_rewriting_large_base(
    spark, table, monkeypatch
):
    monkeypatch.setattr(batch_table, "COMPACT_AFTER_BATCHES", 3)
    table.append(
        "base", spark.range(100, 50_000).selectExpr("int(id) AS key", "0 AS version")
    )
    for n in range(7):
        table.append(f"new-{n}", make_df(VERSION_SCHEMA, [(n, 0)]))
        table.upsert(f"change-{n}", make_df(VERSION_SCHEMA, [(100, n)]))
        table.compact_if_due()
    reopened = BatchTable(spark, table.path, VERSION_SCHEMA, "key", table.resolve)
    active_batches = {Path(file).parent.stem for file in reopened.read().inputFiles()}
    assert "base" in active_batches and len(active_batches) <= 4
    assert collect_csv_lines(reopened.read().filter("key <= 100")) == [
        *(f"{n},0" for n in range(7)),
        "100,6",
    ]


def test_single_partition_export_is_read_as_multiple_partitions(spark, tmp_path):
    source_df = spark.range(600_000, numPartitions=1).withColumn(
        "note", F.lit("two\nlines")
    )
    result_df = export_csv(source_df, str(tmp_path), "table")
    partition_counts_df = (
        result_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert rows(partition_counts_df.select("count")) == [
        (100_000,),
        (250_000,),
        (250_000,),
    ]
    assert result_df.exceptAll(source_df).isEmpty()
