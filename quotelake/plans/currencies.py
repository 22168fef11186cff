"""Cross-pair queries: currency conversions, markets and price discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, size, transform

from quotelake.operators import currencies, network
from quotelake.operators.arbitrage import find_arbitrage_cycles
from quotelake.plans.defaults import BRIDGE_COIN, LOCAL_CURRENCY, MAIN_COIN
from quotelake.sources.inputs import read_current, read_history


def local_currency_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Convert prices to the local currency using the exchange rates as of each extraction time."""
    history = read_history(spark, tables)
    return currencies.convert_to_local_prices(
        history, MAIN_COIN, BRIDGE_COIN, LOCAL_CURRENCY
    )


def turnover_by_currency(
    spark: SparkSession, tables: str, target: str = MAIN_COIN
) -> DataFrame:
    """Compute each base currency's 24-hour turnover in the target currency and its market share."""
    return currencies.turnover(read_current(spark, tables), target)


def cross_rate_deviation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each directly quoted price with the cross rate implied by two other pairs, per day."""
    return currencies.cross_rate_deviation(read_history(spark, tables))


def conversion_routes(
    spark: SparkSession, tables: str, target: str = MAIN_COIN
) -> DataFrame:
    """Compute each currency's conversion rate to the target along the shortest path of quoted pairs."""
    return network.find_conversion_routes(read_current(spark, tables), target)


def currency_markets(spark: SparkSession, tables: str) -> DataFrame:
    """Find each day's connected components of mutually convertible currencies."""
    return network.find_daily_markets(read_history(spark, tables))


def arbitrage_cycles(spark: SparkSession, tables: str, fee: float = 0.0) -> DataFrame:
    """Find conversion cycles that are profitable at current quotes."""
    start_currency = col("legs")[0]["source"]
    trades = transform("legs", lambda leg: concat_ws(" ", leg.side, leg.pair))
    return find_arbitrage_cycles(read_current(spark, tables), fee).select(
        start_currency.alias("start_currency"),
        concat_ws(" > ", start_currency, "legs.target").alias("route"),
        array_join(trades, ", ").alias("trades"),
        size("legs").alias("n_legs"),
        (col("gain") * 100).alias("gain_pct"),
    )
