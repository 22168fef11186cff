"""Approximate aggregations using mergeable sketches, where exact results would require a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
)

from quotelake.functions.clock import utc_date
from quotelake.functions.columns import explode_named_values
from quotelake.operators.dashboard import change_series, filter_positive_prices


def estimate_change_quantiles(
    history: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of the absolute percent change per pair and overall (null ``pair``)."""
    price = col("price")
    previous_price = col("previous_price")
    abs_pct_change = F.abs(
        (price - previous_price).cast("double") / previous_price.cast("double") * 100
    )
    estimates = percentile_approx(
        "size", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        change_series(filter_positive_prices(history))
        .where(previous_price.isNotNull())
        .select("pair", abs_pct_change.alias("size"))
        .rollup("pair")
        .agg(count("*").alias("n_changes"), estimates.alias("estimates"))
        .withColumn(
            "by_percentile", map_from_arrays(lit(list(percentiles)), "estimates")
        )
        .select("*", explode("by_percentile").alias("percentile", "abs_change"))
        .select("pair", "percentile", "n_changes", "abs_change")
    )


def build_daily_sketches(history: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build daily HyperLogLog sketches of pairs and observations; 14 bits gives about 0.8% relative error."""
    return history.groupBy(utc_date("extracted_at").alias("quote_date")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("pair"), precision_bits).alias("pairs"),
        hll_sketch_agg(xxhash64("pair", "extracted_at"), precision_bits).alias(
            "observations"
        ),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct pairs and observations per day, per week and overall."""
    date = col("quote_date")
    period_starts = {
        "day": date,
        "week": trunc(date, "week"),
        "all": lit(None).cast("date"),
    }
    return (
        sketches.select(
            "*", explode_named_values(period_starts).alias("resolution", "period_start")
        )
        .groupBy("resolution", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("pairs")).alias("approx_pairs"),
            hll_sketch_estimate(hll_union_agg("observations")).alias(
                "approx_observations"
            ),
        )
    )
