"""Point-in-time snapshots of Gold, reconstructed from load timestamps in the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from quotelake.functions.clock import DAY, epoch_day_to_date, period_index
from quotelake.functions.columns import TIME_ORDER
from quotelake.functions.numbers import pct_change
from quotelake.operators.series import Series, max_aggregate


def build_daily_snapshots(history: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of each pair's current price and change card from the rows loaded by then.

    A row can only be among a pair's latest two at the end of any day if it is among the latest
    two loaded on its own day, so the running windows process at most three rows per pair and day.
    """
    df = history.withColumn("day", period_index("inserted_at", DAY))
    price_point = struct(*TIME_ORDER, "price")
    recency_window = Window.partitionBy("pair", "day").orderBy(*map(desc, TIME_ORDER))
    daily_latest_two = (
        df.withColumn("recency", row_number().over(recency_window))
        .where(col("recency") <= 2)
        .groupBy("pair", "day")
        .agg(
            F.max(price_point).alias("day_first"),
            F.max(when(col("recency") == 2, price_point)).alias("day_second"),
        )
    )
    daily_loads = df.groupBy("pair", "day").agg(
        count("*").alias("n"),
        F.max("id").alias("id"),
        max_by("price", "id").alias("price"),
    )
    day_window = Window.partitionBy("pair").orderBy("day")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    last_load_day = history.select(period_index(F.max("inserted_at"), DAY)).scalar()
    return (
        daily_latest_two.join(daily_loads, ["pair", "day"])
        .withColumn("newest_before", F.max("day_first").over(preceding_window))
        .withColumn(
            "runner_up",
            greatest("day_second", _pick_older("newest_before", "day_first")),
        )
        .select(
            "pair",
            "day",
            lead("day").over(day_window).alias("next_day"),
            F.sum("n").over(day_window).alias("n_known"),
            max_by("price", "id").over(day_window).alias("price"),
            F.max("day_first").over(day_window)["price"].alias("current_price"),
            F.max("runner_up").over(day_window)["price"].alias("previous_price"),
        )
        .withColumn("last_day", coalesce(col("next_day") - 1, last_load_day))
        .withColumn("shown_on", explode(sequence("day", "last_day")))
        .select(
            "pair",
            epoch_day_to_date("shown_on").alias("snapshot_date"),
            "n_known",
            "price",
            "current_price",
            "previous_price",
            pct_change("current_price", "previous_price").alias("pct_change"),
        )
    )


def compute_changes_per_load(history: DataFrame) -> DataFrame:
    """Compute the change card as of each row that was one of its pair's latest two when loaded."""
    price_points = history.select(
        "id", "pair", struct(*TIME_ORDER, "price").alias("point")
    )
    return (
        Series.of(price_points, order=("id",))
        .before(newest_before=max_aggregate("point"))
        .so_far(second=max_aggregate(_pick_older("newest_before", "point")))
        .rows.where(col("point") >= col("second"))
        .select(
            "id",
            "pair",
            greatest("newest_before", "point")["price"].alias("current_price"),
            col("second.price").alias("previous_price"),
        )
        .withColumn("pct_change", pct_change("current_price", "previous_price"))
    )


def _pick_older(latest_col: str, incoming_col: str):
    """Return the older of the incoming row and the latest prior row, or null if there is no prior row.

    The running maximum of this value is the second-latest row.
    """
    return when(isnotnull(latest_col), least(latest_col, incoming_col))
