"""Test that segmented series match standard window functions regardless of segment boundaries."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, last, lead, lit, when

from quotelake.operators import series as module
from quotelake.operators.percentiles import compute_exact_percentiles
from quotelake.operators.series import (
    HOT_ROWS_SETTING,
    Series,
    max_aggregate,
    min_aggregate,
    nearest,
    total,
)
from tests.builders import collect_sorted_rows, table

ORDER = ("t", "id")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = (
        ["hot"] * 300
        + ["warm"] * 40
        + ["single"]
        + [f"cold{n % 20}" for n in range(60)]
    )
    values = [None] * 12 + list(range(-3, 9))
    data = [
        (key, rng.randrange(25), n, rng.choice(values)) for n, key in enumerate(keys)
    ]
    return table(
        spark, rng.sample(data, len(data)), "key string, t int, id int, v bigint"
    )


@pytest.fixture(
    params=[(1, ("key",)), (24, ("key",)), (200, ("key",)), (60, ())], ids=str
)
def series(request, setting, rows):
    hot_key_threshold, keys = request.param
    setting(HOT_ROWS_SETTING, hot_key_threshold)
    series = Series.of(rows, keys, ORDER)
    assert series.cuts is not None
    return series


@pytest.mark.parametrize(
    "method, frame, closest",
    [
        ("so_far", (Window.unboundedPreceding, 0), last),
        ("before", (Window.unboundedPreceding, -1), last),
        ("after", (1, Window.unboundedFollowing), first),
    ],
)
def test_running_aggregates_match_window_functions(
    series, rows, method, frame, closest
):
    window = Window.partitionBy(*series.keys).orderBy(*ORDER).rowsBetween(*frame)
    expected_cols = [
        agg.over(window)
        for agg in (F.sum("v"), F.max("v"), F.min("v"), closest("v", True))
    ]
    aggregated = getattr(series, method)(
        a=total("v"), b=max_aggregate("v"), c=min_aggregate("v"), d=nearest("v")
    )
    assert collect_sorted_rows(aggregated.rows) == collect_sorted_rows(
        rows.select("*", *expected_cols)
    )


def test_lag_and_lead_span_multiple_short_segments(series, rows):
    window = Window.partitionBy(*series.keys).orderBy(*ORDER)
    column_builders = {
        "a": lambda w: lag("id", 4).over(w),
        "b": lambda w: lead("id", 4).over(w),
    }
    expected_df = rows.select(
        "*", *(build(window) for build in column_builders.values())
    )
    assert collect_sorted_rows(
        series.nearby(4, **column_builders).rows
    ) == collect_sorted_rows(expected_df)


def test_hot_key_with_tied_timestamps_is_split_evenly(spark):
    skewed_df = spark.range(60_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 500).alias("key"),
        lit(0).alias("t"),
        "id",
    )
    segment_sizes_df = (
        Series.of(skewed_df, ("key",), ORDER)
        .segmented.groupBy("key", "_segment")
        .count()
    )
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 12_000
    assert segment_sizes_df.where("key >= 0 and _segment > 0").isEmpty()


def test_segment_count_is_bounded(setting, monkeypatch, rows):
    setting(HOT_ROWS_SETTING, 1)
    monkeypatch.setattr(module, "MAX_CUTS", 20)
    assert (
        1
        < Series.of(rows, (), ORDER).segmented.select("_segment").distinct().count()
        <= 21
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(2**40), 2**40) for _ in range(501)],
        "tied": [rng.choice([-1, 0, 2**20, 2**20 - 1]) for _ in range(200)],
        "single": [7],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    actual_df = compute_exact_percentiles(
        table(spark, data, "key string, v bigint"), "key", "v", **percentiles
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (
            key,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    )
