"""Dashboard views over the Gold tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    inline,
    lit,
    row_number,
    struct,
)

from quotelake.functions.clock import MINUTE, micros_between
from quotelake.functions.columns import TIME_ORDER, first_by_order, floor_div
from quotelake.functions.numbers import pct_change
from quotelake.operators.ranks import with_rank
from quotelake.operators.series import Series, nearest


def current_prices(current: DataFrame) -> DataFrame:
    return current.select("pair", "price", "bid", "ask", "exchange_time").orderBy(
        "pair"
    )


def select_price_points(history: DataFrame) -> DataFrame:
    return history.select("id", "pair", "extracted_at", "price")


def filter_positive_prices(history: DataFrame) -> DataFrame:
    """Keep points with a positive price; the ticker reports a missing price as 0."""
    return select_price_points(history).where(col("price") > 0)


def change_series(history: DataFrame) -> DataFrame:
    """Return each point with its previous price, regardless of the time gap, and the percent change."""
    series = Series.of(select_price_points(history)).before(
        previous_price=nearest("price")
    )
    return series.rows.withColumn("pct_change", pct_change("price", "previous_price"))


def change_cards(changes: DataFrame) -> DataFrame:
    """Recompute each pair's latest change from its prices, to include changes that overflow Gold's column."""
    return changes.select(
        "pair", pct_change("current_price", "previous_price").alias("pct_change")
    )


def get_latest_points(points: DataFrame, *periods: Column) -> DataFrame:
    """Return the latest point per pair, or per pair and period if ``periods`` are given."""
    latest = F.max(struct(*TIME_ORDER, "price")).alias("last")
    return points.groupBy("pair", *periods).agg(latest).select("pair", "last.*")


def get_largest_moves(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each pair's largest changes between consecutive positive prices, earliest first on ties."""
    abs_change = F.abs("pct_change")
    # Doubles compare much faster than wide decimals, so the decimal is only used as a tiebreaker.
    rank_window = Window.partitionBy("pair").orderBy(
        abs_change.cast("double").desc(), abs_change.desc(), *TIME_ORDER
    )
    changes = change_series(filter_positive_prices(history))
    return (
        changes.withColumn("peak_rank", row_number().over(rank_window))
        .where((col("peak_rank") <= top_n) & (abs_change > 0))
        .select("pair", "peak_rank", *changes.drop("pair").columns)
    )


def rank_by_volume(current: DataFrame) -> DataFrame:
    """Rank pairs by 24-hour volume. Equal volumes share a rank; null volumes are unranked."""
    return with_rank(current.select("pair", "volume_24h"), "volume_24h", "volume_rank")


def freshness(current: DataFrame, clock: datetime) -> DataFrame:
    """Return the whole minutes elapsed since each pair's last update, as of ``clock``."""
    minutes = floor_div(micros_between("updated_at", lit(clock)), MINUTE)
    return current.select("pair", "updated_at", minutes.alias("minutes_since_update"))


def downsample(history: DataFrame, width: int = 200) -> DataFrame:
    """Keep the first, last, lowest and highest point of each pixel column of a pair's chart.

    The resulting line renders the same pixels as the full series (M4, Jugel et al. 2014).
    """
    points = select_price_points(history)
    time_ranges = points.groupBy("pair").agg(
        F.min("extracted_at").alias("first_at"), F.max("extracted_at").alias("last_at")
    )
    offset = micros_between("first_at", "extracted_at").cast("decimal(19,0)")
    pixel = call_function(
        "div", offset * width, micros_between("first_at", "last_at") + 1
    )
    point = struct(*TIME_ORDER, "price")
    m4_points = array(
        F.min(point),
        F.max(point),
        first_by_order(point, ("price", *TIME_ORDER)),
        first_by_order(point, (-col("price"), *TIME_ORDER)),
    )
    return (
        Series.of(points)
        .join(time_ranges)
        .groupBy("pair", pixel.cast("int").alias("pixel"))
        .agg(m4_points.alias("kept"))
        .select("pair", "pixel", inline(array_distinct("kept")))
        .select("id", "pair", "pixel", "extracted_at", "price")
    )
