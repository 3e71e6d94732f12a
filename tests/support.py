"""Helpers for building small tables and comparing results."""

import csv
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from textwrap import dedent
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.operators import joins, windows
from loanloom.session import settings
from loanloom.sources.filesystem import Location

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop_after(last_stage: str) -> Callable[[str], None]:
    """Return a progress listener that raises ``SimulatedCrash`` after ``last_stage`` completes."""

    def on_stage_complete(stage: str) -> None:
        if stage == last_stage:
            raise SimulatedCrash

    return on_stage_complete


def crash_on_commit(table_name: str) -> AbstractContextManager:
    """Simulate a crash after the given batch table writes its files but before it commits."""
    original_rename = Location.rename

    def rename_or_crash(marker: Location, target: Location) -> None:
        if f"/{table_name}/commits/" in target.path:
            raise SimulatedCrash
        original_rename(marker, target)

    return patch.object(Location, "rename", rename_or_crash)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths (salted joins and sliced windows) on small tables."""
    with (
        patch.object(windows, "MIN_SLICE_ROWS", 2),
        patch.object(joins, "HOT_KEY_SAMPLE", 0.5),
        settings(spark, NO_BROADCAST),
    ):
        yield


def make_arrow_table(schema: str, values: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with a Spark DDL schema, casting string values to the column types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*values, strict=True)) or [()] * len(arrow_schema)
    string_columns = [
        [None if value is None else str(value) for value in column]
        for column in columns
    ]
    arrays = [
        pa.array(column, pa.string()).cast(field.type)
        for column, field in zip(string_columns, arrow_schema)
    ]
    return pa.table(arrays, schema=arrow_schema)


def make_df(schema: str, values: Iterable[Sequence] | str = ()) -> DataFrame:
    """Build a DataFrame from tuples or CSV lines. Empty CSV fields become null."""
    if isinstance(values, str):
        lines = csv.reader(dedent(values).strip("\n").splitlines())
        values = [[field or None for field in line] for line in lines]
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, values), schema
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return _sort_rows(_to_tuples(df.toArrow()))


def collect_csv_lines(df: DataFrame) -> list[str]:
    """Collect sorted rows as comma-separated strings, with nulls as empty fields."""
    return [
        ",".join("" if value is None else str(value) for value in row)
        for row in rows(df)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan of each query and write in the block. The list is populated on exit."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList().takeRight(100)
        return [recent.apply(n) for n in range(recent.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    plans = []
    yield plans
    for execution in get_recent_executions():
        if execution.executionId() not in previous_ids:
            plans.append(execution.physicalPlanDescription())


@contextmanager
def ledger_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture each ledger file scan run in the block. The list is populated on exit."""
    scans = []
    with executed_plans(spark) as plans:
        yield scans
    for plan in plans:
        scans += re.findall(r"Location: .*/fact_payments\.parquet", plan)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_rows(values: Iterable[tuple]) -> list[tuple]:
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
