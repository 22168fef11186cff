"""Queries for the dashboard's tables, charts and cards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotelake.functions.columns import TIME_ORDER
from quotelake.jobs.dashboard import Dashboard
from quotelake.operators import dashboard as views
from quotelake.operators.gold import compute_latest_changes, get_latest_two_per_pair
from quotelake.operators.manifests import filter_by_pairs
from quotelake.operators.snapshots import build_daily_snapshots
from quotelake.plans.defaults import DASHBOARD_CLOCK
from quotelake.runtime import new_folder
from quotelake.sources.inputs import (
    read_changes,
    read_current,
    read_history,
    read_table,
)


def latest_price_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percent change between the latest two history rows of each pair."""
    return compute_latest_changes(read_history(spark, tables))


def change_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Return the percent change for each pair's card, using the stored change table if it exists."""
    return views.change_cards(read_changes(spark, tables))


def last_two_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest two history rows per pair; ``recency`` is 1 for the most recent."""
    return get_latest_two_per_pair(
        views.select_price_points(read_history(spark, tables))
    )


def newest_price(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest history row per pair, which differs from the current quote after a late-arriving load."""
    return last_two_prices(spark, tables).where(col("recency") == 1).drop("recency")


def previous_price(spark: SparkSession, tables: str) -> DataFrame:
    """Return the second-latest history row per pair, omitting pairs with only one row."""
    return last_two_prices(spark, tables).where(col("recency") == 2).drop("recency")


def current_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's current price, bid and ask, sorted by pair."""
    return views.current_prices(read_current(spark, tables))


def price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the price history of the tracked pairs, sorted by pair and time."""
    price_points = views.select_price_points(read_history(spark, tables))
    return filter_by_pairs(
        price_points, read_table(spark, tables, "tracked_pairs")
    ).orderBy("pair", *TIME_ORDER)


def chart_downsample(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each pair's prices for a 200-pixel-wide chart, preserving peaks."""
    return views.downsample(read_history(spark, tables))


def price_change_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the percent change between consecutive observations over the full history."""
    return views.change_series(read_history(spark, tables))


def volatility_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's ten largest price moves between consecutive observations."""
    return views.get_largest_moves(read_history(spark, tables))


def volume_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Rank pairs by 24-hour trading volume."""
    return views.rank_by_volume(read_current(spark, tables))


def pair_freshness(
    spark: SparkSession, tables: str, clock: datetime = DASHBOARD_CLOCK
) -> DataFrame:
    """Return the minutes since each pair's last update, to help detect silent failures."""
    return views.freshness(read_current(spark, tables), clock)


def gold_daily_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return end-of-day snapshots of each pair's price and change card."""
    return build_daily_snapshots(read_history(spark, tables))


def dashboard_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clock: datetime = DASHBOARD_CLOCK,
) -> DataFrame:
    """Write all six dashboard datasets from a single Gold snapshot and return the per-pair overview."""
    dashboard = Dashboard(spark, output or new_folder(spark, "dashboard"))
    dashboard.refresh(read_current(spark, tables), read_history(spark, tables), clock)
    return dashboard.overview()
