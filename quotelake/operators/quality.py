"""Data-quality checks on each layer's content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    get,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    map_contains_key,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from quotelake.functions.clock import HOUR, SLOT, hour_start, micros_between, parse_iso
from quotelake.functions.columns import TIME_ORDER, any_of, prevent_filter_pushdown
from quotelake.functions.numbers import AMOUNT_LIMIT, spread_bps
from quotelake.operators.dashboard import filter_positive_prices, select_price_points
from quotelake.operators.gold import MAX_PAIR_LENGTH, with_timestamps
from quotelake.operators.percentiles import compute_exact_percentiles
from quotelake.operators.series import Series, max_aggregate, nearest
from quotelake.operators.silver import (
    NUMERIC_COLUMNS,
    NUMERIC_FIELD_MAP,
    parse_payloads,
)
from quotelake.runtime import materialize


def count_rule_violations(objects: DataFrame) -> DataFrame:
    """Count the Bronze objects that violate each downstream validation rule, per pair."""
    is_json_object = col("members").isNotNull()
    timestamp_cols = ("exchange_time", "extracted_at")
    content_rules = {
        "defaulted_number": any_of(
            ~map_contains_key("members", key) for key in NUMERIC_FIELD_MAP
        ),
        "bad_number": any_of(isnull(name) for name in NUMERIC_COLUMNS),
        "out_of_range": any_of(F.abs(name) >= AMOUNT_LIMIT for name in NUMERIC_COLUMNS),
        "missing_extracted_at": isnull("extracted_at"),
        "bad_time": any_of(
            isnotnull(name) & parse_iso(name).isNull() for name in timestamp_cols
        ),
    }
    rules = {
        "pair_too_long": length("pair") > MAX_PAIR_LENGTH,
        "not_json_object": ~is_json_object,
        **{
            name: is_json_object & is_violated
            for name, is_violated in content_rules.items()
        },
    }
    return (
        parse_payloads(objects)
        .groupBy("pair")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(rules[name]).alias(name) for name in rules),
        )
        .unpivot(["pair", "n_rows"], list(rules), "rule_name", "n_failed")
        .select("pair", "rule_name", "n_failed", "n_rows")
    )


def audit_constraints(
    df: DataFrame, key: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return one row of violation counts for the table constraints that Parquet cannot enforce."""
    counts_by_key = df.groupBy(key).agg(
        count("*").alias("n_rows"),
        (count("*") - 1).alias("n_repeated_keys"),
        count_if(any_of(map(isnull, [key, *required_cols]))).alias("n_with_null"),
        count_if(length("pair") > MAX_PAIR_LENGTH).alias("n_pair_too_long"),
    )
    count_cols = counts_by_key.drop(key).columns
    return counts_by_key.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )


def audit_consistency(current: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each current quote with the history, distinguishing drift from late-arriving data."""
    tick = struct("extracted_at", "id", "price", "volume_24h")
    expected = history.groupBy("pair").agg(
        max_by(tick, "id").alias("last_loaded"), F.max(tick).alias("newest")
    )
    matches_last_load = (col("price") == col("last_loaded.price")) & equal_null(
        "volume_24h", "last_loaded.volume_24h"
    )
    finding = (
        when(isnull("newest"), "no_history")
        .when(isnull("price"), "no_current")
        .when(~matches_last_load, "drifted")
        .when(col("last_loaded.extracted_at") < col("newest.extracted_at"), "late_load")
        .otherwise("ok")
    )
    return current.join(expected, "pair", "full").select(
        "pair",
        col("price").alias("stored_price"),
        col("last_loaded.price").alias("last_loaded_price"),
        col("newest.price").alias("newest_price"),
        finding.alias("finding"),
    )


def late_loads(history: DataFrame) -> DataFrame:
    """Return late-arriving rows: those loaded after a newer observation of the same pair."""
    in_load_order = Series.of(select_price_points(history), order=("id",))
    return (
        in_load_order.before(newest_before=max_aggregate("extracted_at"))
        .rows.withColumn(
            "behind_micros", micros_between("extracted_at", "newest_before")
        )
        .where(col("behind_micros") > 0)
    )


def find_frozen_periods(history: DataFrame, min_micros: int = HOUR) -> DataFrame:
    """Find periods of consecutive polls with unchanged price and volume lasting at least ``min_micros``."""
    values = struct("price", "volume_24h")
    is_unchanged = col("values_before").eqNullSafe(values)
    polls = (
        Series.of(history.select("id", "pair", "extracted_at", "price", "volume_24h"))
        .before(values_before=nearest(values))
        .so_far(first=nearest(when(~is_unchanged, struct(*TIME_ORDER))))
        .rows
    )
    # Only unchanged rows go through the final shuffle; each references the first row of its period.
    return (
        polls.where(is_unchanged)
        .groupBy(
            col("first.id").alias("first_id"),
            col("first.extracted_at").alias("frozen_from"),
            "pair",
            "price",
            "volume_24h",
        )
        .agg(F.max("extracted_at").alias("frozen_to"), (count("*") + 1).alias("n_rows"))
        .where(micros_between("frozen_from", "frozen_to") >= min_micros)
        .select(
            "first_id",
            "pair",
            "frozen_from",
            "frozen_to",
            "n_rows",
            "price",
            "volume_24h",
        )
    )


def bad_ticks(
    history: DataFrame, window_radius: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Find prices that are non-positive or differ from their neighbours' median by more than a factor of 1.5."""
    offsets = [
        offset for offset in range(-window_radius, window_radius + 1) if offset != 0
    ]

    def get_neighbour_prices(window):
        return array(*(lead("price", offset).over(window) for offset in offsets))

    price = col("price")
    median = col("local_median")

    def is_outlier(low, high):
        return (price * 2 > low * 3) | (price * 3 < high * 2)

    # A spike must be far from the lowest or highest neighbour; pre-filter on that to skip the sort for most rows.
    spikes = (
        Series.of(filter_positive_prices(history))
        .nearby(window_radius, around=get_neighbour_prices)
        .rows.where(is_outlier(array_min("around"), array_max("around")))
        .withColumn("around", sort_array(array_compact("around")))
        .withColumn("local_median", get("around", shiftright(size("around") - 1, 1)))
        .where((size("around") >= min_neighbours) & is_outlier(median, median))
        .drop("around")
        .withColumn("reason", lit("spike"))
    )
    non_positive = (
        select_price_points(history)
        .where(price <= 0)
        .withColumn("reason", lit("not_positive"))
    )
    return spikes.unionByName(non_positive, allowMissingColumns=True)


def clock_lag(quotes: DataFrame, stale_micros: int = SLOT) -> DataFrame:
    """Compute per-pair statistics on the lag between the last trade time and the poll time."""
    lag = col("lag")
    lags = with_timestamps(quotes).select(
        "pair", micros_between("traded_at", "polled_at").alias("lag")
    )
    lags = materialize(lags)
    summary = lags.groupBy("pair").agg(
        count(lag).alias("n_timed"),
        count_if(lag.isNull()).alias("n_untimed"),
        count_if(lag < 0).alias("n_ahead"),
        count_if(lag > stale_micros).alias("n_stale"),
        F.max(lag).alias("max_lag_micros"),
    )
    medians = compute_exact_percentiles(lags, "pair", "lag", median_lag_micros=50)
    summary_cols = summary.drop("max_lag_micros").columns
    return summary.join(medians, "pair", "left").select(
        *summary_cols, "median_lag_micros", "max_lag_micros"
    )


def compute_hourly_spreads(quotes: DataFrame) -> DataFrame:
    """Compute the bid-ask spread in basis points and the number of crossed quotes per pair and hour."""
    bid, ask = col("bid"), col("ask")
    spread = when(bid <= ask, spread_bps(bid, ask))
    return (
        quotes.where(
            (bid > 0) & (bid < AMOUNT_LIMIT) & (ask > 0) & (ask < AMOUNT_LIMIT)
        )
        .withColumn("polled_at", prevent_filter_pushdown(parse_iso("extracted_at")))
        .where(isnotnull("polled_at"))
        .groupBy("pair", hour_start("polled_at").alias("hour_start"))
        .agg(
            count("*").alias("n_quotes"),
            count_if(bid > ask).alias("n_crossed"),
            avg(spread).alias("avg_spread_bps"),
            F.max(spread).alias("max_spread_bps"),
        )
    )
