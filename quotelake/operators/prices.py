"""Per-pair time series analytics for prices, volumes and trades."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from quotelake.functions.clock import (
    DAY,
    HOUR,
    SLOT,
    SLOTS_PER_DAY,
    epoch_day_to_date,
    hour_start,
    start_of_day,
    parse_iso,
    period_index,
    period_start,
    utc_date,
)
from quotelake.functions.columns import (
    TIME_ORDER,
    prevent_filter_pushdown,
    first_by_order,
    latest,
    explode_named_values,
)
from quotelake.functions.numbers import pct_change
from quotelake.operators.dashboard import filter_positive_prices
from quotelake.operators.series import (
    Series,
    max_aggregate,
    min_aggregate,
    nearest,
    total,
)
from quotelake.runtime import materialize
from quotelake.schemas import PRICE_TYPE


def build_candles(history: DataFrame) -> DataFrame:
    """Build hourly OHLC candles and roll them up into daily and weekly candles."""
    tick = struct(*TIME_ORDER, "price", "volume_24h")
    hourly_candles = (
        history.where(col("price") > 0)
        .groupBy(hour_start("extracted_at").alias("hour"), "pair")
        .agg(
            F.min(tick).alias("first"),
            F.max(tick).alias("last"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            count("*").alias("n_rows"),
        )
    )
    date = utc_date("hour")
    period_starts = {
        "hour": col("hour"),
        "day": start_of_day(date),
        "week": start_of_day(trunc(date, "week")),
    }
    return (
        hourly_candles.select(
            "*", explode_named_values(period_starts).alias("resolution", "period_start")
        )
        .groupBy("pair", "resolution", "period_start")
        .agg(
            F.min("first")["price"].alias("open_price"),
            F.max("high").alias("high_price"),
            F.min("low").alias("low_price"),
            F.max("last")["price"].alias("close_price"),
            F.sum("n_rows").alias("n_rows"),
            F.max("last")["volume_24h"].alias("volume_24h"),
        )
    )


def build_price_grid(
    history: DataFrame, max_age_slots: int = SLOTS_PER_DAY
) -> DataFrame:
    """Resample each pair's prices to 15-minute slots, forward-filling up to ``max_age_slots`` of each gap."""
    next_filled_slot = lead("slot").over(Window.partitionBy("pair").orderBy("slot"))
    gap_slots = coalesce(next_filled_slot - col("slot") - 1, lit(0))
    return (
        filter_positive_prices(history)
        .groupBy(period_index("extracted_at", SLOT).alias("slot"), "pair")
        .agg(F.max(struct(*TIME_ORDER, "price")).alias("last"))
        .withColumn("carried", least(gap_slots, lit(max_age_slots)).cast("int"))
        .withColumn("age_slots", explode(sequence(lit(0), "carried")))
        .select(
            "pair",
            period_start(col("slot") + col("age_slots"), SLOT).alias("slot_start"),
            "last.price",
            col("last.id").alias("source_id"),
            "age_slots",
        )
    )


def compute_rolling_stats(history: DataFrame, window_micros: int = DAY) -> DataFrame:
    """Compute the count, mean, low and high over the trailing ``window_micros`` at each point.

    A sliding frame would scan a day of rows for every row. Instead, time is split into blocks of
    the window length, so each window is a prefix of its own block plus a suffix of the previous
    one. Each point is replicated into the next block at the same offset. One forward pass and
    one backward pass then compute all windows in linear time.
    """
    head_role, tail_role, query_role = range(
        3
    )  # Query rows sort last, after all ties at the same offset
    role = col("role")
    events = (
        filter_positive_prices(history)
        .withColumn("role", explode(lit([head_role, tail_role, query_role])))
        .withColumn(
            "block",
            period_index("extracted_at", window_micros)
            + (role == tail_role).cast("int"),
        )
        .withColumn("offset", pmod(unix_micros("extracted_at"), lit(window_micros)))
        .drop("extracted_at")
    )

    def build_aggregates(prefix: str, target_role: int) -> dict:
        price = when(role == target_role, col("price"))
        return {
            f"{prefix}_n": total((role == target_role).cast("int")),
            f"{prefix}_sum": total(price.cast("double")),
            f"{prefix}_low": min_aggregate(price),
            f"{prefix}_high": max_aggregate(price),
        }

    def sum_partials(metric: str):
        return col(f"head_{metric}") + coalesce(f"tail_{metric}", lit(0))

    return (
        Series.of(events, keys=("pair", "block"), order=("offset", "role", "id"))
        .before(**build_aggregates("head", head_role))
        .where(role != head_role)
        .after(**build_aggregates("tail", tail_role))
        .rows.where(role == query_role)
        .select(
            "id",
            "pair",
            timestamp_micros(col("block") * window_micros + col("offset")).alias(
                "extracted_at"
            ),
            sum_partials("n").alias("n_rows"),
            (sum_partials("sum") / sum_partials("n")).alias("avg_price"),
            least("head_low", "tail_low").alias("low_price"),
            greatest("head_high", "tail_high").alias("high_price"),
        )
    )


def compute_lookback_change(
    history: DataFrame, lookback_micros: int = DAY
) -> DataFrame:
    """Compute each point's percentage change from the price as of ``lookback_micros`` earlier.

    This as-of join needs a single sort: each point is duplicated ``lookback_micros`` later, where
    it serves as a reference row for points at or after that time.
    """
    is_query = col("asks")
    events = (
        filter_positive_prices(history)
        .withColumn("asks", explode(lit([False, True])))
        .withColumn(
            "at",
            unix_micros("extracted_at") + when(is_query, 0).otherwise(lookback_micros),
        )
    )
    return (
        Series.of(events, order=("at", "asks", "id"))
        .before(
            reference_at=nearest(when(~is_query, col("extracted_at"))),
            reference_price=nearest(when(~is_query, col("price"))),
        )
        .rows.where(is_query)
        .drop("asks", "at")
        .withColumn("pct_change", pct_change("price", "reference_price"))
    )


def find_top_movers(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by open-to-close percentage change."""
    change = col("pct_change")
    rank_window = Window.partitionBy("quote_date", "direction").orderBy(
        F.abs(change).desc(), "pair"
    )
    daily_changes = (
        filter_positive_prices(history)
        .groupBy(utc_date("extracted_at").alias("quote_date"), "pair")
        .agg(
            first_by_order("price").alias("open_price"),
            latest("price").alias("close_price"),
        )
        .withColumn("pct_change", pct_change("close_price", "open_price"))
        .where(change != 0)
    )
    # Each task shuffles only its local top rows per day, so no task receives all of a day's pairs.
    return (
        daily_changes.withColumn(
            "direction", when(change > 0, "gainer").otherwise("loser")
        )
        .withColumn("mover_rank", row_number().over(rank_window))
        .where(col("mover_rank") <= top_n)
        .select(
            "quote_date",
            "direction",
            "mover_rank",
            *daily_changes.drop("quote_date").columns,
        )
    )


def max_drawdown(history: DataFrame) -> DataFrame:
    """Compute each pair's maximum drawdown and the time the price recovered to the preceding peak."""
    price_series = Series.of(filter_positive_prices(history))
    drawdown = pct_change("price", "peak").cast("decimal(10,4)").alias("drawdown")
    troughs = (
        price_series.so_far(peak=max_aggregate("price"))
        .rows.groupBy("pair")
        .agg(F.min(struct(drawdown, *TIME_ORDER, "price", "peak")).alias("trough"))
        .select(
            "pair",
            col("trough.drawdown").alias("drawdown_pct"),
            col("trough.peak").alias("peak_price"),
            col("trough.price").alias("trough_price"),
            col("trough.extracted_at").alias("trough_at"),
            col("trough.id").alias("trough_id"),
        )
    )
    time = col("extracted_at")
    trough_time = col("trough_at")
    is_after_trough = (time > trough_time) | (
        (time == trough_time) & (col("id") > col("trough_id"))
    )
    return (
        price_series.join(troughs)
        .where(col("price") >= col("peak_price"))
        .groupBy(*troughs.columns)
        .agg(
            F.min(when(col("price") == col("peak_price"), time)).alias("peak_at"),
            F.min(when(is_after_trough, time)).alias("recovered_at"),
        )
        .select(
            "pair",
            "drawdown_pct",
            "peak_price",
            "peak_at",
            "trough_price",
            "trough_at",
            "recovered_at",
        )
    )


def find_crossovers(
    history: DataFrame, short_periods: int = 6, long_periods: int = 24
) -> DataFrame:
    """Return the hours in which the short moving average of hourly closes crosses the long one."""
    hour_window = Window.partitionBy("pair").orderBy("hour")
    short_sum = col("short_sum")
    long_sum = col("long_sum")
    direction = when(short_sum * long_periods > long_sum * short_periods, "up").when(
        short_sum * long_periods < long_sum * short_periods, "down"
    )
    previous_direction = last("direction", ignorenulls=True).over(
        hour_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = col("running_sum")
    return (
        filter_positive_prices(history)
        .groupBy(period_index("extracted_at", HOUR).alias("hour"), "pair")
        .agg(latest("price").alias("close_price"))
        .withColumn("n_closes", row_number().over(hour_window))
        .withColumn("running_sum", F.sum("close_price").over(hour_window))
        .withColumn(
            "short_sum",
            running_sum - lag(running_sum, short_periods, 0).over(hour_window),
        )
        .withColumn(
            "long_sum",
            running_sum - lag(running_sum, long_periods, 0).over(hour_window),
        )
        .where(col("n_closes") >= long_periods)
        .withColumn("direction", direction)
        .withColumn("side_before", previous_direction)
        .where(col("direction") != col("side_before"))
        .select(
            "pair",
            period_start("hour", HOUR).alias("hour_start"),
            "direction",
            "close_price",
            (short_sum.cast("double") / short_periods).alias("short_avg"),
            (long_sum.cast("double") / long_periods).alias("long_avg"),
        )
    )


def volume_surges(
    history: DataFrame, lookback_days: int = 7, surge_factor: int = 2
) -> DataFrame:
    """Flag surges by comparing each day's closing 24-hour volume with the mean of the preceding calendar days."""
    lookback_window = (
        Window.partitionBy("pair").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    volume = col("volume_24h")
    n_prior = col("n_prior_days")
    prior_sum = col("prior_sum")
    prior_avg = try_divide(prior_sum.cast("double"), n_prior)
    return (
        history.where(volume > 0)
        .groupBy("pair", period_index("extracted_at", DAY).alias("day"))
        .agg(latest(volume).alias("volume_24h"))
        .withColumn("n_prior_days", count(volume).over(lookback_window).cast("int"))
        .withColumn("prior_sum", F.sum(volume).over(lookback_window))
        .select(
            "pair",
            epoch_day_to_date("day").alias("quote_date"),
            volume,
            n_prior,
            prior_avg.alias("prior_avg"),
            (volume / prior_avg).alias("volume_ratio"),
            ((n_prior > 0) & (volume * n_prior >= prior_sum * surge_factor)).alias(
                "is_surge"
            ),
        )
    )


def compute_trade_activity(quotes: DataFrame) -> DataFrame:
    """Count trades per pair and hour from increases in the trade ID over its high-water mark."""
    trade_id = col("trade_id")
    high_water_mark = col("mark")
    polls = (
        quotes.where(trade_id >= 0)
        .select(
            "pair",
            "load_seq",
            trade_id,
            prevent_filter_pushdown(parse_iso("extracted_at")).alias("at"),
        )
        .where(isnotnull("at"))
    )
    return (
        Series.of(polls, order=("at", "load_seq"))
        .before(mark=max_aggregate(trade_id))
        .rows.groupBy("pair", hour_start("at").alias("hour_start"))
        .agg(
            count("*").alias("n_polls"),
            F.sum(
                when(trade_id > high_water_mark, trade_id - high_water_mark).otherwise(
                    0
                )
            ).alias("n_trades"),
            count_if(trade_id == high_water_mark).alias("n_idle"),
            count_if(trade_id < high_water_mark).alias("n_backwards"),
        )
    )


def peg_breaks(history: DataFrame, tolerance: Decimal = Decimal("0.005")) -> DataFrame:
    """Find depeg episodes, in which a pair that mostly trades at 1 deviates by more than ``tolerance``."""
    deviation = F.abs(col("price") - 1)
    at_parity = col("price").between(1 - tolerance, 1 + tolerance)
    points = filter_positive_prices(history)
    parity_scores = points.groupBy("pair").agg(
        F.sum(when(at_parity, 1).otherwise(-1)).alias("majority")
    )
    pegged_pairs = parity_scores.where(col("majority") > 0)
    # Rows in the same episode share the next row at parity, so it serves as the grouping key.
    return (
        Series.of(
            materialize(points.join(materialize(pegged_pairs), "pair", "left_semi"))
        )
        .after(recovery=min_aggregate(when(at_parity, struct(*TIME_ORDER))))
        .rows.where(~at_parity)
        .groupBy("pair", "recovery")
        .agg(
            first_by_order("id").alias("first_id"),
            F.min("extracted_at").alias("started_at"),
            count("*").alias("n_rows"),
            F.max(deviation).cast(PRICE_TYPE).alias("max_deviation"),
        )
        .withColumn("recovered_at", col("recovery.extracted_at"))
        .select(
            "first_id", "pair", "started_at", "recovered_at", "n_rows", "max_deviation"
        )
    )
