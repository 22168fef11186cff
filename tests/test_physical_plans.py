"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from quotelake.operators import manifests
from quotelake.operators.manifests import filter_by_pairs, pairs_without_file
from quotelake.plans.catalog import get_all_queries


@pytest.fixture
def plan_of(spark, awkward, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def explain(name, transform=lambda df: df):
        transform(get_all_queries()[name](spark, awkward)).explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Exchange (?:hash|range)partitioning\((.*)", plan)


def test_latest_price_change_limits_rows_before_single_shuffle(plan_of):
    plan = plan_of("latest_price_change")
    assert len(find_shuffles(plan)) == 1
    assert re.search(r"WindowGroupLimit .*, 2, Partial", plan)
    assert "volume_24h" not in plan and "inserted_at" not in plan


def test_pair_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of("latest_price_change", lambda df: df.where(col("pair") == "A-B"))
    assert "EqualTo(pair,A-B)" in plan


@pytest.mark.parametrize(
    "name", ["silver_normalize", "gold_record", "gold_constraint_violations"]
)
def test_row_validation_avoids_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not find_shuffles(plan) and "Python" not in plan


@pytest.mark.parametrize("name", ["silver_normalize", "payload_schema_drift"])
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name",
    [
        "price_change_series",
        "late_loads",
        "bad_ticks",
        "change_24h",
        "rolling_24h_stats",
    ],
)
def test_skewed_pair_is_shuffled_by_segment(plan_of, name):
    plan = plan_of(name)
    assert "_segment" in find_shuffles(plan)[0]
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_pair_filter_splits_skewed_partition_when_broadcast_is_disabled(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    pair = (
        when(col("id") % 3 == 0, 0)
        .otherwise(col("id") % 5000)
        .cast("string")
        .alias("pair")
    )
    skewed_df = spark.range(0, 150_000, numPartitions=16).select(
        pair, xxhash64("id").alias("payload")
    )
    filtered_df = filter_by_pairs(
        skewed_df, spark.range(5000).select(col("id").cast("string").alias("pair"))
    )
    sizes = [
        row[1]
        for row in filtered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("payload"))
        .collect()
    ]
    assert sum(sizes) == 150_000 and max(sizes) < 15_000


def partition_sizes(df) -> list[int]:
    return df.rdd.glom().map(len).collect()


@pytest.fixture
def sparse_handovers(spark):
    """Return a manifest of 40 runs with one pair each, and 1,000 tracked pairs. Each table has one partition."""
    pair = col("id").cast("string").alias("pair")
    entry_cols = (
        lit("bronze").alias("stage"),
        col("id").alias("run_id"),
        pair,
        lit("a.json").alias("object_path"),
    )
    return spark.range(40, numPartitions=1).select(*entry_cols), spark.range(
        1000, numPartitions=1
    ).select(pair)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_run_pair_cross_join_is_distributed_across_tasks(
    sparse_handovers, setting, monkeypatch, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    sizes = []

    def record_partition_sizes(entries_df, expected_df, *args):
        sizes.extend(partition_sizes(expected_df))
        return pairs_without_file(entries_df, expected_df, *args)

    monkeypatch.setattr(manifests, "pairs_without_file", record_partition_sizes)
    assert manifests.missing_pairs(*sparse_handovers).count() == 40 * 999
    assert sum(sizes) == 40_000 and max(sizes) < 10_000


def test_missing_pairs_partition_size_is_bounded(sparse_handovers, monkeypatch):
    monkeypatch.setattr(manifests, "ROWS_PER_TASK", 2000)
    sizes = partition_sizes(manifests.missing_pairs(*sparse_handovers))
    assert sum(sizes) == 40 * 999 and max(sizes) < 2500
