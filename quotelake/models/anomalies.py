"""Per-pair anomaly scoring for incoming Silver quotes.

Each quote is described by five metrics. A pair's profile stores the median and the 10th and 90th
percentiles of each, which are robust to outliers. Profiles of pairs with little data are shrunk
toward the market-wide profile. A metric's score is a robust z-score: its distance from the median in
standard deviations, estimated from the percentile on the same side.

Profiles form a table that can be persisted and reused for later batches. Price and volume are compared
with a baseline, the last normal level, so a fault stays flagged while it lasts. The tolerance grows with
the square root of the elapsed time, so a real level shift is eventually accepted. Rolling volume has a
lasting step change after every large trade, so its new level is accepted as soon as it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    arrays_zip,
    asinh,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    percentile_approx,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from quotelake.functions.clock import SECOND, SLOT, micros_between, period_index
from quotelake.functions.columns import any_of, named_struct
from quotelake.functions.numbers import AMOUNT_LIMIT, spread_bps
from quotelake.operators.gold import with_timestamps
from quotelake.operators.returns import slot_window
from quotelake.runtime import materialize

# Minimum standard deviation per metric, so that the first tick of an otherwise constant pair
# is not flagged as an anomaly.
MIN_SCALES = {
    "price_move": 5e-4,
    "volume_move": 1e-2,
    "spread": 0.25,
    "clock_lag": 0.5,
    "off_mid": 1e-2,
}
SIGMAS_TO_90TH_PERCENTILE = 1.2816
MARKET_WEIGHT = 20  # weight of the market-wide prior, in equivalent rows of a pair

_LEVEL_COLUMNS = {"price_move": "log_price", "volume_move": "log_volume"}


def fit_profiles(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one row per pair, with the count ``n`` and the three percentiles ``at`` of each metric.

    Price and volume moves are fitted on ``history`` alone. It has no bids, asks or trade times, so
    the other metrics are fitted on Silver ``quotes``.
    """
    elapsed_slots = col("slot") - lag("slot").over(slot_window())
    moves = {
        m: (col(level) - _trailing_median(level)) / sqrt(elapsed_slots)
        for m, level in _LEVEL_COLUMNS.items()
    }
    historical_moves = _compute_slot_medians(_prepare_history(history)).withColumns(
        moves
    )
    return (
        historical_moves.unionByName(
            _with_quote_metrics(quotes), allowMissingColumns=True
        )
        .groupBy("pair")
        .agg(
            *(
                named_struct(
                    n=count(m), at=percentile_approx(m, [0.1, 0.5, 0.9], 500)
                ).alias(m)
                for m in MIN_SCALES
            )
        )
    )


def score_quotes(
    quotes: DataFrame, history: DataFrame, profiles: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Score a batch of Silver quotes. ``history`` only needs to cover a few slots before the batch.

    ``anomaly_score`` is the maximum absolute score, or 0 if no metric can be computed, and ``reason``
    names that metric. A quote with an unparseable poll time, or an amount that is not positive and
    in range, is an anomaly regardless of its score; rank by ``is_unusable`` first.
    """
    incoming = materialize(_with_quote_metrics(quotes))
    blended_profiles = _blend_profiles(quotes.select("pair").distinct(), profiles)
    levels = _compute_slot_medians(
        incoming.unionByName(_prepare_history(history), allowMissingColumns=True)
    )
    baselines = materialize(_compute_baselines(levels, blended_profiles, threshold))
    scores = {
        f"{metric}_score": _robust_z_score(col(metric), metric) for metric in MIN_SCALES
    }
    max_score = greatest(
        *(
            named_struct(score=F.abs(f"{metric}_score"), measure=lit(metric))
            for metric in MIN_SCALES
        )
    )
    reason = when(col("is_unusable"), "unusable").when(
        col("worst.score") >= threshold, col("worst.measure")
    )
    join_condition = (col("pair") == col("of_pair")) & col("slot").eqNullSafe(
        col("of_slot")
    )
    return (
        incoming.join(
            baselines.withColumnsRenamed({"pair": "of_pair", "slot": "of_slot"}),
            join_condition,
            "left",
        )
        .withColumns(
            {
                m: _move(col(level), col("slot"), col(f"{m}_from"))
                for m, level in _LEVEL_COLUMNS.items()
            }
        )
        .withColumns(scores)
        .withColumns(
            {
                "worst": max_score,
                "is_unusable": any_of(
                    map(isnull, ["slot", *_LEVEL_COLUMNS.values(), "spread"])
                ),
            }
        )
        .select(
            "load_seq",
            "pair",
            *scores,
            zeroifnull("worst.score").alias("anomaly_score"),
            "is_unusable",
            reason.isNotNull().alias("is_anomaly"),
            reason.alias("reason"),
        )
    )


def _valid_amount_or_null(col_name: str) -> Column:
    amount = col(col_name).cast("double")
    return when((amount > 0) & (amount < AMOUNT_LIMIT), amount)


def _log_columns() -> list[Column]:
    return [
        log(_valid_amount_or_null("price")).alias("log_price"),
        log(_valid_amount_or_null("volume_24h")).alias("log_volume"),
    ]


def _prepare_history(history: DataFrame) -> DataFrame:
    slot = period_index("extracted_at", SLOT).alias("slot")
    return history.select("pair", slot, *_log_columns(), lit(True).alias("is_stored"))


def _with_quote_metrics(quotes: DataFrame) -> DataFrame:
    """Compute each quote's log price, log volume and row-level metrics."""
    return with_timestamps(quotes).select(
        "load_seq",
        "pair",
        period_index("polled_at", SLOT).alias("slot"),
        *_log_columns(),
        lit(False).alias("is_stored"),
        asinh(
            spread_bps(_valid_amount_or_null("bid"), _valid_amount_or_null("ask"))
        ).alias("spread"),
        asinh(micros_between("traded_at", "polled_at") / SECOND).alias("clock_lag"),
        log(
            2
            * _valid_amount_or_null("price")
            / (_valid_amount_or_null("bid") + _valid_amount_or_null("ask"))
        ).alias("off_mid"),
    )


def _compute_slot_medians(df: DataFrame) -> DataFrame:
    """Compute median levels per pair and slot, separately for historical and incoming rows."""
    medians = (
        percentile_approx(level, 0.5, 100).alias(level)
        for level in _LEVEL_COLUMNS.values()
    )
    return df.groupBy("pair", "slot", "is_stored").agg(*medians)


def _trailing_median(level: str) -> Column:
    """Return the median of the previous three slots, so a normal quote after an outlier does not look anomalous."""
    return _median_of_three(
        *(lag(level, offset).over(slot_window()) for offset in (1, 2, 3))
    )


def _median_of_three(a: Column, b: Column, c: Column) -> Column:
    return greatest(least(a, b), least(greatest(a, b), c))


def _compute_baselines(
    levels: DataFrame, blended_profiles: DataFrame, threshold: float
) -> DataFrame:
    """For each incoming slot, return the pair's blended profile and the baseline (level, slot) of each move.

    A run of incoming slots is seeded with the median of the three preceding historical slots or, for a
    new pair, of its own first three. A run's length is bounded by the time range it covers.
    """
    pair_window = Window.partitionBy("pair").orderBy("slot", "is_stored")
    initial_baselines = {}
    for metric, level in _LEVEL_COLUMNS.items():
        recent_levels = (
            lag(level, offset).over(slot_window("is_stored")) for offset in range(3)
        )
        initial_baselines[metric] = when(
            col("is_stored"),
            named_struct(level=_median_of_three(*recent_levels), slot="slot"),
        )
    incoming_slot = when(~col("is_stored"), struct("slot", *_LEVEL_COLUMNS.values()))
    runs = (
        levels.withColumns(
            initial_baselines | {"run": count_if("is_stored").over(pair_window)}
        )
        .groupBy("pair", "run")
        .agg(
            sort_array(collect_list(incoming_slot)).alias("slots"),
            *(F.max(m).alias(m) for m in _LEVEL_COLUMNS),
        )
        .join(blended_profiles, "pair")
    )
    baseline_arrays = {
        f"{metric}_from": _running_baselines(metric, threshold)
        for metric in _LEVEL_COLUMNS
    }
    exploded = runs.withColumns(baseline_arrays).select(
        "pair", "norms", inline(arrays_zip("slots", *baseline_arrays))
    )
    return exploded.select("pair", "slots.slot", "norms", *baseline_arrays)


def _running_baselines(metric: str, threshold: float) -> Column:
    """Return the baseline of each slot in a run. A slot becomes the next baseline only if it is considered normal."""
    level = _LEVEL_COLUMNS[metric]

    def append_baseline(acc: Column, slot: Column) -> Column:
        def is_within_threshold(baseline: Column) -> Column:
            return (
                F.abs(
                    _robust_z_score(_move(slot[level], slot["slot"], baseline), metric)
                )
                < threshold
            )

        last_baseline = element_at(acc, -1)
        prev_slot = get("slots", size(acc) - 2)
        is_normal = isnotnull(slot[level] + slot["slot"]) & coalesce(
            is_within_threshold(last_baseline), lit(True)
        )
        if metric == "volume_move":
            is_normal |= is_within_threshold(
                named_struct(level=prev_slot[level], slot=prev_slot["slot"])
            )
        return array_append(
            acc,
            when(
                is_normal, named_struct(level=slot[level], slot=slot["slot"])
            ).otherwise(last_baseline),
        )

    fallback = named_struct(
        level=_median_of_three(*(get("slots", n)[level] for n in range(3))),
        slot=array_min("slots.slot") - 2,
    )
    return F.slice(
        aggregate("slots", array(coalesce(metric, fallback)), append_baseline),
        1,
        size("slots"),
    )


def _move(level: Column, slot: Column, baseline: Column) -> Column:
    return (level - baseline["level"]) / sqrt(slot - baseline["slot"])


def _blend_profiles(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Shrink each pair's percentiles toward the median across pairs, which no heavily quoted pair can dominate."""
    market_medians = {
        m: array(*(percentile_approx(col(f"{m}.at")[k], 0.5) for k in range(3)))
        for m in MIN_SCALES
    }

    def blend_percentiles(metric: str) -> Column:
        n_samples = zeroifnull(f"{metric}.n")
        observed = coalesce(f"{metric}.at", f"market.{metric}")
        prior = col(f"market.{metric}")
        return zip_with(
            observed,
            prior,
            lambda a, b: b + n_samples / (n_samples + MARKET_WEIGHT) * (a - b),
        )

    joined = pairs.join(profiles, "pair", "left").withColumn(
        "market", profiles.select(named_struct(**market_medians)).scalar()
    )
    return joined.select(
        "pair",
        named_struct(**{m: blend_percentiles(m) for m in MIN_SCALES}).alias("norms"),
    )


def _robust_z_score(value: Column, metric: str) -> Column:
    p10, median, p90 = (col(f"norms.{metric}")[index] for index in range(3))
    half_width = when(value < median, median - p10).otherwise(p90 - median)
    return (value - median) / greatest(
        half_width / SIGMAS_TO_90TH_PERCENTILE, lit(MIN_SCALES[metric])
    )
