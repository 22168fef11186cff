"""Polling health metrics: failures, gaps, coverage and latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from quotelake.functions.clock import (
    MINUTE,
    SLOT,
    SLOTS_PER_DAY,
    epoch_day_to_date,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from quotelake.functions.columns import floor_div
from quotelake.operators.manifests import filter_by_pairs
from quotelake.operators.percentiles import compute_exact_percentiles


def find_stale_pairs(
    pairs: DataFrame,
    current: DataFrame,
    quotes: DataFrame,
    objects: DataFrame,
    responses: DataFrame,
    stale_micros: int = 2 * SLOT,
) -> DataFrame:
    """Return tracked pairs whose Gold quote is missing or lags the last load, with upstream row counts."""
    last_load = current.select(F.max("updated_at")).scalar()
    stale_pairs = (
        pairs.select("pair")
        .distinct()
        .join(current.select("pair", "updated_at"), "pair", "left")
        .where(
            isnull("updated_at")
            | (micros_between("updated_at", last_load) > stale_micros)
        )
    )
    response_stats = responses.groupBy("pair").agg(
        count_distinct("response_id").alias("n_responses"),
        max_by("http_status", "response_id").alias("last_status"),
    )
    return (
        stale_pairs.join(
            quotes.groupBy("pair").agg(count("*").alias("n_silver")), "pair", "left"
        )
        .join(objects.groupBy("pair").agg(count("*").alias("n_bronze")), "pair", "left")
        .join(response_stats, "pair", "left")
        .fillna(0, ["n_silver", "n_bronze", "n_responses"])
    )


def failed_runs(responses: DataFrame) -> DataFrame:
    """Return the runs in which every request for a pair failed, with the consecutive failure count."""
    runs = responses.groupBy("run_id", "pair").agg(
        count_distinct("response_id").alias("n_requests"),
        F.max("attempt").alias("max_attempt"),
        max_by("http_status", "response_id").alias("last_status"),
        (count_if(col("http_status") < 400) > 0).alias("succeeded"),
    )
    # Each window partition has only one row per run, regardless of how often the pair is polled.
    run_window = Window.partitionBy("pair").orderBy("run_id")
    last_success = F.max(when(col("succeeded"), col("nth")).otherwise(0)).over(
        run_window
    )
    return (
        runs.withColumn("nth", row_number().over(run_window).cast("bigint"))
        .withColumn("failed_in_a_row", col("nth") - last_success)
        .where(~col("succeeded"))
        .drop("nth", "succeeded")
    )


def filled_slots(history: DataFrame) -> DataFrame:
    """Count rows per pair and non-empty 15-minute slot. Output per pair is bounded only by the time range."""
    slot = period_index("extracted_at", SLOT).alias("slot")
    return history.groupBy("pair", slot).agg(count("*").alias("n_rows"))


def compute_pair_health(
    pairs: DataFrame,
    requests: DataFrame,
    landed: DataFrame,
    history: DataFrame,
    clock: datetime,
    stale_minutes: int = 30,
) -> DataFrame:
    """Report failed runs, missed runs, loaded polls and the age of the latest poll for each tracked pair.

    A run counts as missed if it landed data for other pairs but not for this one.
    """
    failures = failed_runs(requests).select("pair", lit(1).alias("failed_runs"))
    # Count runs per pair and overall in one pass. The grand total has a null pair and is the maximum count.
    runs = landed.groupingSets([["run_id", "pair"], ["run_id"]], "run_id", "pair").agg(
        grouping_id().alias("level")
    )
    landed_counts = (
        runs.groupBy("level", "pair")
        .agg(count("run_id").alias("landed_runs"))
        .drop("level")
    )
    total_runs = landed_counts.select(zeroifnull(F.max("landed_runs"))).scalar()
    poll_stats = history.groupBy("pair").agg(
        count("*").alias("n_points"),
        count_distinct(period_index("extracted_at", SLOT)).alias("filled_slots"),
        floor_div(micros_between(F.max("extracted_at"), lit(clock)), MINUTE).alias(
            "minutes_since_poll"
        ),
    )
    metrics = pairs.select("pair", lit(True).alias("listed"))
    for df in (failures, landed_counts, poll_stats):
        metrics = metrics.unionByName(df, allowMissingColumns=True)
    metric_cols = metrics.drop("pair", "listed").columns
    sums = [
        F.sum(when(isnotnull("pair"), col(name))).alias(name) for name in metric_cols
    ]
    report = (
        metrics.groupBy("pair")
        .agg(F.max("listed").alias("listed"), *sums)
        .where("listed")
    )
    return report.fillna(
        0, ["failed_runs", "landed_runs", "n_points", "filled_slots"]
    ).select(
        "pair",
        "failed_runs",
        (total_runs - col("landed_runs")).alias("missing_runs"),
        *poll_stats.drop("pair").columns,
        coalesce(col("minutes_since_poll") > stale_minutes, lit(True)).alias(
            "is_stale"
        ),
    )


def polling_gaps(history: DataFrame) -> DataFrame:
    """Return each range of empty slots between two filled slots of a pair."""
    first_empty = lag("slot").over(Window.partitionBy("pair").orderBy("slot")) + 1
    return (
        filled_slots(history)
        .withColumn("first_empty", first_empty)
        .where(col("first_empty") < col("slot"))
        .select(
            "pair",
            period_start("first_empty", SLOT).alias("gap_start"),
            period_start("slot", SLOT).alias("gap_end"),
            (col("slot") - col("first_empty")).alias("missed_slots"),
        )
    )


def compute_slot_coverage(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the fraction of slots filled per tracked pair and day, starting from the pair's first row."""
    end_slot = history.select(period_index(F.max("extracted_at"), SLOT)).scalar()
    daily_counts = (
        filled_slots(history)
        .groupBy("pair", floor_div("slot", SLOTS_PER_DAY).alias("filled_day"))
        .agg(
            count("*").alias("n_slots"),
            F.sum("n_rows").alias("n"),
            F.min("slot").alias("slot"),
        )
    )
    day_window = Window.partitionBy("pair").orderBy("filled_day")
    # Each day with data also generates rows for the empty days that follow it.
    last_day = coalesce(col("next_day") - 1, floor_div("end_slot", SLOTS_PER_DAY))
    day_start = col("day") * SLOTS_PER_DAY
    expected_slots = (
        least("end_slot", day_start + SLOTS_PER_DAY - 1)
        - greatest("first_slot", day_start)
        + 1
    )
    is_filled = col("day") == col("filled_day")
    return (
        filter_by_pairs(daily_counts, pairs)
        .withColumn("first_slot", first("slot").over(day_window))
        .withColumn("next_day", lead("filled_day").over(day_window))
        .withColumn("end_slot", end_slot)
        .withColumn("day", explode(sequence("filled_day", last_day)))
        .select(
            "pair",
            epoch_day_to_date("day").alias("quote_date"),
            expected_slots.cast("int").alias("expected_slots"),
            when(is_filled, col("n_slots"))
            .otherwise(0)
            .cast("int")
            .alias("filled_slots"),
            when(is_filled, col("n")).otherwise(0).alias("n_rows"),
        )
        .withColumn("coverage", col("filled_slots") / col("expected_slots"))
    )


def compute_load_latency(history: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of the latency between polling a quote and loading it."""
    latencies = history.select(
        utc_date("extracted_at").alias("quote_date"),
        micros_between("extracted_at", "inserted_at").alias("latency"),
    )
    percentiles = {"p50_micros": 50, "p95_micros": 95, "p99_micros": 99}
    return (
        latencies.groupBy("quote_date")
        .agg(
            count("*").alias("n_rows"),
            F.max("latency").alias("max_micros"),
            count_if(col("latency") > SLOT).alias("n_over_interval"),
        )
        .join(
            compute_exact_percentiles(
                latencies, "quote_date", "latency", **percentiles
            ),
            "quote_date",
        )
        .select("quote_date", "n_rows", *percentiles, "max_micros", "n_over_interval")
    )
