"""Test that sliced windows and salted joins match native Spark results and avoid partition skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanloom.operators.joins import lookup_join
from loanloom.operators.windows import SlicedWindow, rank_by_amount
from loanloom.session import settings
from tests.support import physical_plan, rows

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Build skewed rows: a third have key 7, a sixth have a null key, and half have a null day."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN pmod(hash(id), 300) END AS key",
        "if(id % 4 < 2, NULL, date_add(DATE '2024-01-01', pmod(hash(id, 1), 40))) AS day",
        "pmod(hash(id, 2), 10) - 3 AS value",
    )


def largest_partition_share(df) -> float:
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        df.sparkSession, no_coalesce_conf | {"spark.sql.shuffle.partitions": "64"}
    ):
        partition_ids = [
            row[-1] for row in rows(df.withColumn("task", F.spark_partition_id()))
        ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("slices", [1, 2, 37, 2**13])
def test_sliced_window_matches_native_window(skewed, slices):
    key_window = Window.partitionBy("key").orderBy("day", "id")
    expected_df = skewed.withColumns(
        {
            "overall": F.row_number().over(Window.orderBy("key", "day", "id")),
            "number": F.row_number().over(key_window),
            "previous": F.lag("value").over(key_window),
            "total": F.sum("value").over(key_window),
        }
    )
    sliced_window = (
        SlicedWindow.over(skewed, ["day", "id"], ["key"], slices)
        .with_overall_row_number("overall")
        .with_row_number("number")
        .with_previous("previous", "value")
        .with_running_total("total", "value")
    )
    assert rows(sliced_window.result()) == rows(expected_df)


def test_sliced_window_spreads_hot_key_across_partitions(skewed):
    window = SlicedWindow.over(skewed, ["day", "id"], ["key"], slices=64)
    assert largest_partition_share(window.with_row_number("number").result()) < 0.1


def test_rank_by_amount_matches_native_rank(skewed):
    amounts_df = skewed.selectExpr(
        "id", "(value * pow(7, id % 20) / 100)::decimal(24,2) AS amount"
    )
    expected_df = amounts_df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("amount")))
    )
    assert rows(rank_by_amount(amounts_df, "id", "amount", "rank")) == rows(expected_df)


def test_rank_by_amount_spreads_skewed_amount_across_partitions(
    spark, skewed, as_if_large
):
    amounts_df = skewed.selectExpr("id", "coalesce(key, 7)::decimal(24,2) AS amount")
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert (
            largest_partition_share(rank_by_amount(amounts_df, "id", "amount", "rank"))
            < 0.1
        )


@pytest.fixture
def dimension(spark):
    """Build a dimension table with a wider join key type than ``skewed`` and some keys missing."""
    return spark.range(250).selectExpr("id AS key", "id * 10 AS detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(skewed, dimension, as_if_large, how):
    assert rows(lookup_join(skewed, dimension, "key", how)) == rows(
        skewed.join(dimension, "key", how)
    )


def test_salted_lookup_spreads_hot_and_null_keys(spark, skewed, dimension, as_if_large):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        salted_df = lookup_join(skewed, dimension, "key", "left")
    assert largest_partition_share(skewed.join(dimension, "key", "left")) > 0.33
    assert largest_partition_share(salted_df) < 0.1
    assert "Broadcast" not in physical_plan(salted_df)


def test_lookup_broadcasts_small_dimension(skewed, dimension):
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(skewed, dimension, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_with_small_input_prefilters_large_dimension_before_shuffle(
    spark, skewed, how
):
    large_dim_df = spark.range(20, 50_000).selectExpr("id AS key", "id * 10 AS detail")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        joined_df = lookup_join(skewed, large_dim_df, "key", how)
        assert re.search("BroadcastHashJoin .* LeftSemi", physical_plan(joined_df))
        assert rows(joined_df) == rows(skewed.join(large_dim_df, "key", how))
