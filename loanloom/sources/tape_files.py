"""Read loan tapes: the wide, one-record-per-loan files in which lenders deliver a loan book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import create_literal_df
from loanloom.schema import NUMBERED_TAPE_COLUMNS, TAPE_COLUMNS
from loanloom.sources.csv_files import (
    ragged_line,
    read_text_csv,
    require_columns,
    repartition_large_files,
)

# Offset between the record numbers of consecutive files, which allows files of up to 1 TiB.
FILE_STRIDE = 2**40
# The low bits of ``monotonically_increasing_id`` hold the row index within a partition.
TASK_ROW_MASK = 2**33 - 1


def read_tape(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    required: Sequence[str] = TAPE_COLUMNS,
) -> DataFrame:
    """Read a raw tape from CSV files, or from a Parquet copy if ``path`` ends in ``.parquet``.

    Missing required columns raise an error listing them before any record is read. Data columns
    remain strings. Records are identified by ``record_no`` and ``source_file``, which are generated
    if the CSV files lack them. Generated numbers are ordered by file name and position, have gaps,
    and are not stable across reads.

    A multiline file is read by a single task and then repartitioned if it is large. With
    ``multiline=False``, the read itself is also split across tasks.
    """
    if path.rstrip("/").endswith(".parquet"):
        tape_df = spark.read.parquet(path)
        require_columns(tape_df.columns, NUMBERED_TAPE_COLUMNS, path)
        return tape_df

    tape_df = read_text_csv(spark, path, required, multiline, origin_column="_origin")
    if "source_file" not in tape_df.columns:
        encoded_name = F.replace("_origin.file_name", F.lit("+"), F.lit("%2B"))
        tape_df = tape_df.withColumn("source_file", F.url_decode(encoded_name))
    if "record_no" not in tape_df.columns:
        tape_df = _assign_record_numbers(tape_df)
    tape_df = cast_record_no(tape_df.drop("_origin"))
    return repartition_large_files(tape_df, path) if multiline else tape_df


def cast_record_no(tape_df: DataFrame) -> DataFrame:
    """Cast ``record_no`` to bigint.

    A missing or invalid value fails the job, except on ragged lines, which are never used.
    """
    error_message = F.concat_ws(
        " ", F.lit("A tape record has no usable record_no in"), "source_file"
    )
    cast_error = F.when(ragged_line(tape_df).isNull(), F.raise_error(error_message))
    return tape_df.withColumn(
        "record_no", F.coalesce(F.col("record_no").try_cast("bigint"), cast_error)
    )


def _assign_record_numbers(tape_df: DataFrame) -> DataFrame:
    """Assign record numbers from file and split offsets, without a shuffle.

    The numbers are unique because a split contains fewer records than bytes.
    """
    file_offsets = [
        {"_file": file.replace(":///", ":/"), "_start": file_index * FILE_STRIDE + 1}
        for file_index, file in enumerate(sorted(tape_df.inputFiles()))
    ]
    file_offsets_df = create_literal_df(
        tape_df.sparkSession, file_offsets, "_file string, _start bigint"
    )
    partition_row_index = F.monotonically_increasing_id().bitwiseAND(TASK_ROW_MASK)
    return (
        tape_df.withColumn(
            "record_no", F.col("_origin.file_block_start") + partition_row_index
        )
        .withColumn("_file", F.replace("_origin.file_path", F.lit(":///"), F.lit(":/")))
        .join(file_offsets_df, "_file", "left")
        .withColumn("record_no", F.col("_start") + F.col("record_no"))
        .drop("_file", "_start")
    )
