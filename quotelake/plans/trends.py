"""Trends in each pair's prices, volumes and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import prices
from quotelake.sources.inputs import read_history, read_table


def price_candles(spark: SparkSession, tables: str) -> DataFrame:
    """Build hourly, daily and weekly OHLC candles for each pair."""
    return prices.build_candles(read_history(spark, tables))


def regular_price_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Resample each pair's prices to 15-minute slots, forward-filling for up to a day."""
    return prices.build_price_grid(read_history(spark, tables))


def rolling_24h_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's trailing 24-hour mean, low and high at every observation."""
    return prices.compute_rolling_stats(read_history(spark, tables))


def change_24h(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each observation with its pair's price as of 24 hours earlier."""
    return prices.compute_lookback_change(read_history(spark, tables))


def daily_top_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return prices.find_top_movers(read_history(spark, tables))


def max_drawdown(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's maximum drawdown and when the price recovered."""
    return prices.max_drawdown(read_history(spark, tables))


def moving_average_crossovers(spark: SparkSession, tables: str) -> DataFrame:
    """Find crossovers between the 6- and 24-period moving averages of each pair's hourly closes."""
    return prices.find_crossovers(read_history(spark, tables))


def volume_surges(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each pair's daily volume with its prior 7-day average, flagging ratios of 2 or more."""
    return prices.volume_surges(read_history(spark, tables))


def hourly_trade_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count trades per pair and hour from increments in the ticker's trade ID."""
    return prices.compute_trade_activity(read_table(spark, tables, "silver_quotes"))


def peg_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find depeg episodes in which a pair pegged 1:1 traded away from parity."""
    return prices.peg_breaks(read_history(spark, tables))
