"""Check that skew-handling operators match reference results and distribute hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    upper,
    when,
)

from msgscan.operators import grouping, joins
from tests.support import assert_same_rows, collect_by_key, collect_rows, settings

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")
ROW_COUNT = 6_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have the key "hot" and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    return spark.range(ROW_COUNT).select(
        "id", key.alias("key"), nullif(F.hash("id") % 50, lit(0)).alias("value")
    )


def max_partition_size(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(facts, by):
    preceding_window = (
        Window.partitionBy(*by).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    )
    df = facts.withColumn("peak", col("value"))
    expected = df.withColumns(
        {
            "value_before": coalesce(F.sum("value").over(preceding_window), lit(0)),
            "peak_before": F.max("peak").over(preceding_window),
            "value_total": F.sum("value").over(Window.partitionBy(*by)),
        }
    )
    assert_same_rows(
        collect_rows(
            grouping.with_running_aggregates(df, by, ["id"], ["value"], ["peak"])
        ),
        collect_rows(expected),
    )


def test_running_aggregates_distribute_hot_key_across_partitions(spark, facts):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            max_partition_size(
                grouping.with_running_aggregates(facts, ["key"], ["id"], ["value"])
            )
            < ROW_COUNT / 5
        )


def test_exact_quantiles_match_numpy(facts):
    probabilities = {"lowest": 0.0, "odd": 0.337, "high": 0.999, "highest": 1.0}
    df = facts.withColumn("value", col("value") / 7)
    values = [row["value"] for row in collect_rows(df.filter("key = 'hot'").dropna())]
    actual = collect_by_key(
        grouping.exact_quantiles(df, ["key"], "value", probabilities), "key"
    )["hot"]
    assert [actual[name] for name in probabilities] == pytest.approx(
        np.quantile(values, list(probabilities.values()))
    )


def test_salted_join_matches_left_join_and_distributes_hot_and_null_keys(facts):
    lookup = (
        facts.filter("id < 600").select("key", upper("key").alias("name")).distinct()
    )
    joined = joins.lookup_join(facts, lookup, "key", "id")
    assert_same_rows(
        collect_rows(joined), collect_rows(facts.join(lookup, "key", "left"))
    )
    assert (
        max_partition_size(
            joined.filter(col("name").isNull() | (col("name") != "absent"))
        )
        < ROW_COUNT / 3
    )


def test_fits_broadcast_only_when_measured_size_is_below_threshold(spark):
    wide_df = spark.range(10).select(repeat(lit("x"), 1_000).alias("key"))
    for threshold, expected in {
        "-1": False,
        "8kb": False,
        "1m": True,
        "20000": True,
    }.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert joins.fits_broadcast(wide_df) is expected


def test_salted_join_scales_task_count_with_row_count(facts, monkeypatch):
    monkeypatch.setattr(joins, "_MOST_ROWS_PER_TASK", 150)
    lookup = (
        facts.filter("id < 600").select("key", upper("key").alias("name")).distinct()
    )
    joined = joins.lookup_join(facts, lookup, "key", "id", most_rows=ROW_COUNT)
    assert_same_rows(
        collect_rows(joined), collect_rows(facts.join(lookup, "key", "left"))
    )
    assert max_partition_size(joined) < 3 * 150
