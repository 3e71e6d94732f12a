"""Write DataFrames partitioned by a column."""

from pyspark.sql import DataFrame

from loanloom.session import settings

# By default, a task keeps only one file open, so it must first sort by the partition column.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def write_partitions(
    df: DataFrame, path: str, partition_column: str, **options: object
) -> None:
    """Write a new partitioned dataset. Tasks only sort if they hit the concurrent writer limit."""
    with settings(df.sparkSession, CONCURRENT_WRITERS_CONF):
        df.write.save(path, partitionBy=partition_column, **options)
