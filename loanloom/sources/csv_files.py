"""Read and write CSV with headers, in the RFC 4180 dialect used by spreadsheets and databases."""

import csv
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanloom.session import estimate_size_bytes
from loanloom.sources.filesystem import Location
from loanloom.sources.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Corrupt record column and rejection reason for lines whose field count differs from the header's.
RAGGED_LINE_COLUMN = "_ragged_line"
WRONG_FIELD_COUNT = "wrong_field_count"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NONCHARACTER = "\ufdd0"
HEADER_READ_PARALLELISM = 32

# Limit file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 250_000


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual_columns: Sequence[str], required_columns: Sequence[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    if missing_columns := [
        name for name in required_columns if name not in actual_columns
    ]:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )


class CsvLayout(NamedTuple):
    """The column names and line ending detected from an input file's header."""

    columns: tuple[str, ...]
    line_ending: str = "\n"

    def options(self, multiline: bool) -> dict[str, str | bool]:
        """Return reader options. Setting ``lineSep`` stops Spark normalizing newlines in values."""
        line_sep_options = {"lineSep": self.line_ending} if multiline else {}
        # Disable column pruning, since the field count is only checked if all fields are parsed.
        corrupt_record_options = {
            "columnNameOfCorruptRecord": RAGGED_LINE_COLUMN,
            "columnPruning": False,
        }
        return {
            **CSV_OPTIONS,
            "multiLine": multiline,
            **line_sep_options,
            **corrupt_record_options,
        }

    def schema(self) -> StructType:
        """Return an all-string schema that includes the corrupt record column."""
        names = (*self.columns, RAGGED_LINE_COLUMN)
        return StructType([StructField(name, StringType()) for name in names])


def ragged_line(raw_df: DataFrame) -> Column:
    """Return the raw line if its field count differs from the header's, otherwise null."""
    if RAGGED_LINE_COLUMN not in raw_df.columns:
        return F.lit(None).cast("string")
    # Spark disallows CSV queries that reference only the corrupt record column.
    first_column = F.col("`{}`".format(raw_df.columns[0].replace("`", "``"))).cast(
        "string"
    )
    return F.when(
        F.isnotnull(RAGGED_LINE_COLUMN),
        F.coalesce(F.btrim(RAGGED_LINE_COLUMN, F.lit("\r\n")), first_column),
    )


def fail_on_ragged_lines(raw_df: DataFrame) -> DataFrame:
    """Add an assertion that fails the job on a ragged line, for readers without a quarantine."""
    line = ragged_line(raw_df)
    error_message = F.concat(
        F.lit("A line has more or fewer fields than its header: "), line
    )
    return raw_df.filter(F.isnull(F.assert_true(line.isNull(), error_message)))


def read_text_csv(
    spark: SparkSession,
    path: str,
    required_columns: Sequence[str],
    multiline: bool = True,
    origin_column: str | None = None,
) -> DataFrame:
    """Read raw CSV files as strings, matching columns by each file's header.

    Spark applies one file's header to a whole folder by position. Upstream systems reorder and add
    columns, so files are grouped by header and each layout is read separately. Lines with too many
    or too few fields are kept and flagged; see ``ragged_line``.

    Pass ``multiline=False`` if no value contains a line break, so Spark can split large files.
    ``origin_column`` adds a column with Spark's metadata for each row's source file.
    """
    files_by_layout = group_files_by_header(spark, path) or {
        CsvLayout(tuple(required_columns)): []
    }
    layout_dfs = []
    for layout, files in files_by_layout.items():
        require_columns(layout.columns, required_columns, next(iter(files), path))
        reader = spark.read.options(
            **layout.options(multiline), recursiveFileLookup=True
        )
        source = (
            path
            if len(files_by_layout) == 1
            else [_escape_glob(file) for file in files]
        )
        df = reader.csv(source, schema=layout.schema())
        layout_dfs.append(
            df.withColumn(origin_column, F.col("_metadata")) if origin_column else df
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layout_dfs,
    )


def repartition_large_files(raw_df: DataFrame, path: str) -> DataFrame:
    """Repartition ``raw_df`` if any file under ``path`` exceeds the maximum partition size.

    The result is materialized, or Spark would push filters and their parsing below the shuffle.
    """
    spark = raw_df.sparkSession
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    total_bytes = estimate_size_bytes(files_df)
    if (
        total_bytes <= max_partition_bytes
        or files_df.filter(F.col("length") > max_partition_bytes)
        .select("path")
        .isEmpty()
    ):
        return raw_df
    return materialize(
        raw_df.repartition(math.ceil(total_bytes / max_partition_bytes)), "delivery"
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. A mismatched header or malformed value fails the job."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # With a sentinel as nullValue, an empty field is still null but "" stays an empty string.
    return reader.csv(path, schema, nullValue=NONCHARACTER)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV to a new folder with a row limit per file, and return the data read back."""
    return _write_csv(rows, path, "errorifexists")


def export_csv(rows: DataFrame, output: str, table_name: str) -> DataFrame:
    """Write like ``write_csv``, overwriting only the ``table_name`` subfolder of ``output``."""
    return _write_csv(rows, f"{output}/{table_name}", "overwrite")


def group_files_by_header(spark: SparkSession, path: str) -> dict[CsvLayout, list[str]]:
    """Group the files under ``path`` by layout, reading only their header lines."""
    files = sorted(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    with ThreadPoolExecutor(HEADER_READ_PARALLELISM) as pool:
        header_lines = pool.map(
            lambda file: Location(spark, file).first_line(True), files
        )
    files_by_layout = defaultdict(list)
    for file, line in zip(files, header_lines):
        if line is not None:
            header = line.rstrip("\r\n")
            files_by_layout[
                CsvLayout(_parse_header(header), line[len(header) :] or "\n")
            ].append(file)
    return dict(files_by_layout)


def _write_csv(rows: DataFrame, path: str, mode: str) -> DataFrame:
    rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, mode=mode
    )
    return read_typed_csv(rows.sparkSession, path, rows.schema)


def _parse_header(header: str) -> tuple[str, ...]:
    """Parse a header line, replacing empty and duplicate column names with ``_c<position>``."""
    names = {}
    for position, name in enumerate(
        next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))
    ):
        column_name = name if name and name.lower() not in names else f"_c{position}"
        names[column_name.lower()] = column_name
    return tuple(names.values())


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
