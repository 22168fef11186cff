"""Streaming jobs that replay a stored backlog in micro-batches, restarting after each batch."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.jobs.hourly import HourlyPrices
from quotelake.jobs.run import Lake
from quotelake.plans.defaults import LOAD_CLOCK
from quotelake.runtime import new_folder
from quotelake.sources.gold import Gold
from quotelake.sources.inputs import read_history, read_table
from quotelake.streaming import market, polling
from quotelake.streaming.gold import follow_bronze, follow_silver
from quotelake.streaming.replay import replay


def incremental_bronze_to_gold(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Incrementally load Bronze JSON files through Silver into Gold and return the history."""
    output = output or new_folder(spark, "lake")
    lake = Lake.at(spark, output)
    pairs = read_table(spark, tables, "tracked_pairs")
    job = partial(follow_bronze, pairs=pairs, lake=lake, clock=lambda: clock)
    replay(
        read_table(spark, tables, "bronze_objects"), "object_id", output, job, "json"
    )
    return lake.gold.read("history").select(
        col("load_seq").alias("object_id"),
        "pair",
        "price",
        "volume_24h",
        "extracted_at",
    )


def streaming_gold_state(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = LOAD_CLOCK,
) -> DataFrame:
    """Maintain each pair's current quote and latest price change from a stream of Silver quotes."""
    gold = Gold(spark, output or new_folder(spark, "gold"))
    job = partial(follow_silver, gold=gold, clock=lambda: clock)
    replay(read_table(spark, tables, "silver_quotes"), "load_seq", gold.root, job)
    return gold.overview().drop("updated_at")


def stream_hourly_price_stats(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly price aggregates from a stream of history rows."""
    table = HourlyPrices(spark, output or new_folder(spark, "hourly"))
    job = partial(market.follow_hourly_prices, table=table)
    replay(read_history(spark, tables), "id", table.root, job)
    return table.stats().drop("merge_action")


def stream_distinct_trades(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate a stream of Silver quotes to one row per trade."""
    table = market.Trades(spark, output or new_folder(spark, "trades"))
    job = partial(market.follow_trades, table=table)
    replay(read_table(spark, tables, "silver_quotes"), "load_seq", table.root, job)
    return table.read("trades")


def stream_price_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a load brings a pair's latest price change to 5% or more in either direction."""
    table = market.PriceAlerts(spark, output or new_folder(spark, "alerts"))
    job = partial(market.follow_price_alerts, table=table)
    replay(read_history(spark, tables), "id", table.root, job)
    return table.read("alerts")


def stream_polling_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize each pair's polls, merging sessions when a late-arriving row closes a gap."""
    table = polling.PollingSessions(spark, output or new_folder(spark, "sessions"))
    job = partial(polling.follow_sessions, table=table)
    replay(read_history(spark, tables), "id", table.root, job)
    return table.read("sessions")


def stream_fetch_error_rates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Track the ticker endpoint's error rate and latency over a one-hour sliding window."""
    table = polling.ErrorRates(spark, output or new_folder(spark, "error-rates"))
    job = partial(polling.follow_error_rates, table=table)
    replay(
        read_table(spark, tables, "ticker_responses"), "response_id", table.root, job
    )
    return table.rates()
