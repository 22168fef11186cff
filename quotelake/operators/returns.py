"""Log returns over 15-minute slots and the risk metrics derived from them.

Resampling the history to one price per pair and slot makes pairs with different polling rates
comparable. It also removes data skew: each pair has at most 96 slots per day, so the size of a
per-pair window partition is bounded by the date range rather than by the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    exp,
    lag,
    last,
    lit,
    log,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quotelake.functions.clock import SLOT, slot_to_date, period_index, period_start
from quotelake.functions.columns import first_by_order, floor_div
from quotelake.functions.naming import is_currency_pair, quote_currency
from quotelake.operators.dashboard import filter_positive_prices
from quotelake.runtime import materialize

# An absolute 15-minute log return above this threshold is treated as a bad tick.
MAX_RETURN = 0.3


def slot_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy("pair", *extra_keys).orderBy("slot")


def get_slot_prices(history: DataFrame) -> DataFrame:
    """Return the first positive price per pair and slot as (pair, slot, price)."""
    slot = period_index("extracted_at", SLOT).alias("slot")
    return (
        filter_positive_prices(history)
        .groupBy(slot, "pair")
        .agg(first_by_order("price").alias("price"))
    )


def compute_slot_returns(
    history: DataFrame, max_return: float = MAX_RETURN
) -> DataFrame:
    """Compute the ``log_return`` and price ``move`` for each slot whose preceding slot has a price."""
    log_return = log(col("level") / lag("level").over(slot_window()))
    is_consecutive = lag("slot").over(slot_window()) == col("slot") - 1
    return (
        get_slot_prices(history)
        .withColumn("level", col("price").cast("double"))
        .select(
            "pair",
            "slot",
            when(is_consecutive, log_return).alias("log_return"),
            (col("price") - lag("price").over(slot_window())).alias("move"),
        )
        .where(F.abs("log_return") <= max_return)
    )


def collect_return_series(returns: DataFrame, min_returns: int) -> DataFrame:
    """Collect time-ordered ``slots`` and ``returns`` arrays for each pair with at least ``min_returns`` returns."""
    sorted_returns = sort_array(collect_list(struct("slot", "log_return")))
    return (
        returns.groupBy("pair")
        .agg(sorted_returns.alias("steps"))
        .where(size("steps") >= min_returns)
        .select(
            "pair",
            col("steps.slot").alias("slots"),
            col("steps.log_return").alias("returns"),
        )
    )


def daily_volatility(returns: DataFrame) -> DataFrame:
    """Compute realized volatility (square root of the sum of squared returns) per pair and day."""
    log_return = col("log_return")
    return returns.groupBy("pair", slot_to_date("slot").alias("quote_date")).agg(
        count("*").cast("int").alias("n_returns"),
        sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
        F.max(F.abs(log_return)).alias("max_abs_return"),
    )


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility from ``variance = decay * previous variance + (1 - decay) * return ** 2``.

    The recurrence unrolls to ``decay ** i`` times a running sum of terms divided by
    ``decay ** j``, which a window function can compute. Rows are split into blocks and the
    exponents reset in each block to avoid overflow. Weights decay by a factor of e ** -600 per
    block, so only the previous block contributes, and its final value is carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_length = max(int(600 / -math.log(decay)), 1)
    position = col("position")
    offset = col("position") % block_length
    term = col("log_return") ** 2 * when(position == 0, 1.0).otherwise(1 - decay)
    block_variance = F.pow(decay, offset) * F.sum(term / F.pow(decay, offset)).over(
        slot_window("block")
    )
    preceding_window = slot_window().rowsBetween(Window.unboundedPreceding, -1)
    block_end_variance = when(offset == block_length - 1, col("in_block"))
    carried_variance = coalesce(
        last(block_end_variance, ignorenulls=True).over(preceding_window), lit(0.0)
    )
    return (
        returns.withColumn("position", row_number().over(slot_window()) - 1)
        .withColumn("block", floor_div(position, block_length))
        .withColumn("in_block", block_variance)
        .select(
            "pair",
            period_start("slot", SLOT).alias("slot_start"),
            "log_return",
            sqrt(col("in_block") + F.pow(decay, offset + 1) * carried_variance).alias(
                "volatility"
            ),
        )
    )


def compute_beta(returns: DataFrame, benchmark: str, min_slots: int = 24) -> DataFrame:
    """Compute each pair's beta and correlation against the benchmark pair over their common slots."""
    pair_return = col("log_return")
    benchmark_return = col("lead")
    # Materialize the benchmark returns so Spark knows they are small enough to broadcast.
    benchmark_df = materialize(
        returns.where(col("pair") == benchmark).select(
            "slot", pair_return.alias("lead")
        )
    )
    benchmark_varies = F.min(benchmark_return) < F.max(benchmark_return)
    pair_varies = F.min(pair_return) < F.max(pair_return)
    covariance = covar_pop(pair_return, benchmark_return)
    beta = when(
        pair_varies, try_divide(covariance, var_pop(benchmark_return))
    ).otherwise(0.0)
    correlation = try_divide(
        covariance, sqrt(var_pop(pair_return) * var_pop(benchmark_return))
    )
    return (
        returns.join(benchmark_df, "slot")
        .groupBy("pair")
        .agg(
            count("*").alias("n_slots"),
            when(benchmark_varies, beta).alias("beta"),
            when(benchmark_varies & pair_varies, correlation).alias("correlation"),
        )
        .where(col("n_slots") >= min_slots)
    )


def market_index(returns: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute an equal-weighted index per quote currency, with counts of advancing and declining pairs."""
    cumulative_window = Window.partitionBy("quote_currency").orderBy("slot")
    return (
        returns.where(is_currency_pair())
        .groupBy(quote_currency().alias("quote_currency"), "slot")
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("move") > 0).alias("n_up"),
            count_if(col("move") < 0).alias("n_down"),
            avg("log_return").alias("mean_return"),
        )
        .select(
            "quote_currency",
            period_start("slot", SLOT).alias("slot_start"),
            "n_pairs",
            "n_up",
            "n_down",
            (base_level * exp(F.sum("mean_return").over(cumulative_window))).alias(
                "index_level"
            ),
        )
    )
