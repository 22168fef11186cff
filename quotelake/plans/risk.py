"""Risk metrics: volatility, correlation and approximate price change statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from quotelake.models.bands import compute_sigma_clipped_bands
from quotelake.operators import returns, sketches
from quotelake.plans.defaults import BENCHMARK_PAIR
from quotelake.runtime import materialize
from quotelake.sources.inputs import read_history


def daily_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's daily realized volatility from 15-minute returns."""
    return returns.daily_volatility(_read_slot_returns(spark, tables))


def ewma_volatility(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exponentially weighted moving average (EWMA) volatility per pair and slot."""
    return returns.compute_ewma_volatility(_read_slot_returns(spark, tables))


def clipped_return_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's return range after iteratively sigma-clipping outliers until none remain."""
    return compute_sigma_clipped_bands(
        returns.compute_slot_returns(read_history(spark, tables), math.inf)
    )


def benchmark_beta(
    spark: SparkSession, tables: str, benchmark: str = BENCHMARK_PAIR
) -> DataFrame:
    """Compute each pair's beta and correlation against the benchmark pair."""
    return returns.compute_beta(_read_slot_returns(spark, tables), benchmark)


def market_index(spark: SparkSession, tables: str) -> DataFrame:
    """Compute an equal-weighted price index for each quote currency."""
    return returns.market_index(_read_slot_returns(spark, tables))


def approx_change_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of price change magnitude, per pair and overall."""
    return sketches.estimate_change_quantiles(read_history(spark, tables))


def approx_distinct_observations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Materialize daily sketches and use them to estimate distinct pair and observation counts."""
    daily_sketches = materialize(
        sketches.build_daily_sketches(read_history(spark, tables)), output
    )
    return sketches.estimate_distinct_counts(daily_sketches)


def _read_slot_returns(spark: SparkSession, tables: str) -> DataFrame:
    return returns.compute_slot_returns(read_history(spark, tables))
