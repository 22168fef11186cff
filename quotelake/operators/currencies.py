"""Currency conversions: local prices, turnover and cross rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from quotelake.functions.clock import HOUR, slot_to_date, micros_between, period_index
from quotelake.functions.naming import base_currency, is_currency_pair, quote_currency
from quotelake.operators.dashboard import filter_positive_prices
from quotelake.operators.returns import get_slot_prices
from quotelake.operators.series import Series, nearest
from quotelake.runtime import materialize
from quotelake.schemas import PRICE_TYPE


def with_currencies(df: DataFrame) -> DataFrame:
    """Filter to BASE-QUOTE pairs and add the ``base`` and ``quote`` columns."""
    currencies = {"base": base_currency(), "quote": quote_currency()}
    return df.where(is_currency_pair()).withColumns(currencies)


def convert_to_local_prices(
    history: DataFrame, coin: str, bridge: str, local: str, max_age: int = HOUR
) -> DataFrame:
    """Convert prices quoted in ``coin`` or ``bridge`` to the ``local`` currency.

    The rates are the latest coin-bridge and bridge-local prices that are at most ``max_age``
    microseconds old. This as-of join sorts rates and prices together within time buckets of that
    length; each rate is replicated to the next bucket, where it may still be valid. Neither side
    is broadcast, and there is no join fan-out regardless of how dense the rates are.
    """
    rate_pairs = {"peg_rate": f"{coin}-{bridge}", "local_rate": f"{bridge}-{local}"}
    pair = col("pair")
    needs_rate = col("asks")
    period = period_index("extracted_at", max_age)
    quoted_in_bridge = pair.endswith(f"-{bridge}")
    points = filter_positive_prices(history)
    rates = points.where(pair.isin(*rate_pairs.values())).select(
        "*",
        lit(False).alias("asks"),
        explode(array(period, period + 1)).alias("period"),
    )
    prices = points.where(pair.endswith(f"-{coin}") | quoted_in_bridge).select(
        "*", lit(True).alias("asks"), period.alias("period")
    )
    rate_lookups = {
        name: nearest(
            when(
                ~needs_rate & (pair == rate_pairs[name]),
                struct("extracted_at", "price"),
            )
        )
        for name in rate_pairs
    }

    def get_valid_rate(name: str):
        age = micros_between(f"{name}.extracted_at", "extracted_at")
        return when(age <= max_age, col(f"{name}.price"))

    peg_rate = when(quoted_in_bridge, lit(1).cast(PRICE_TYPE)).otherwise(
        get_valid_rate("peg_rate")
    )
    local_price = col("price").cast("double") * col("peg_rate") * col("local_rate")
    return (
        Series.of(
            prices.unionByName(rates),
            keys=("period",),
            order=("extracted_at", "asks", "id"),
        )
        .before(**rate_lookups)
        .rows.where(needs_rate)
        .withColumns({"peg_rate": peg_rate, "local_rate": get_valid_rate("local_rate")})
        .select(
            "id", "pair", "extracted_at", *rate_pairs, local_price.alias("local_price")
        )
    )


def turnover(current: DataFrame, target: str) -> DataFrame:
    """Compute each base currency's 24-hour turnover in the target currency, and its market share."""
    price = col("price").cast("double")
    quotes = with_currencies(current.where(col("price") > 0))
    direct_rates = quotes.where(col("quote") == target).select(
        col("base").alias("quote"), price.alias("direct")
    )
    inverse_rates = quotes.where(col("base") == target).select(
        "quote", (1 / price).alias("inverse")
    )
    rate = when(col("quote") == target, 1.0).otherwise(coalesce("direct", "inverse"))
    pair_turnover = when(col("volume_24h") >= 0, col("volume_24h") * price * rate)
    # The join key is skewed: most pairs share a few quote currencies. Both sides of these joins
    # are plain shuffles, which lets adaptive query execution split the skewed partitions.
    turnover_by_base = (
        quotes.join(
            materialize(direct_rates.join(inverse_rates, "quote", "full")),
            "quote",
            "left",
        )
        .groupBy(col("base").alias("base_currency"))
        .agg(
            count("*").alias("n_pairs"),
            count(pair_turnover).alias("n_valued"),
            F.sum(pair_turnover).alias("turnover"),
        )
    )
    total_turnover = turnover_by_base.select(F.sum("turnover")).scalar()
    return turnover_by_base.withColumn(
        "market_share", try_divide("turnover", total_turnover)
    )


def find_triangles(edges: DataFrame) -> DataFrame:
    """Find triples of distinct currencies (a, b, c) with edges a-b, b-c and a-c.

    Enumerating every two-edge path would produce in-degree times out-degree rows for a hub. Instead,
    each edge a-c looks up ``b`` from whichever endpoint has fewer candidates.
    """

    def alias_edges(src: str, dst: str) -> DataFrame:
        without_self_loops = edges.where(col("base") != col("quote"))
        return without_self_loops.select(
            col("base").alias(src), col("quote").alias(dst)
        )

    endpoints = alias_edges("a", "c").select(
        posexplode(array("a", "c")).alias("side", "currency")
    )
    degrees = materialize(
        endpoints.groupBy("currency").agg(
            count_if(col("side") == 0).alias("n_out"),
            count_if(col("side") == 1).alias("n_in"),
        )
    )
    direct_edges = (
        alias_edges("a", "c")
        .join(degrees.select(col("currency").alias("a"), "n_out"), "a")
        .join(degrees.select(col("currency").alias("c"), "n_in"), "c")
    )
    from_base = col("n_out") <= col("n_in")
    forward = (
        direct_edges.where(from_base)
        .join(alias_edges("a", "b"), "a")
        .join(alias_edges("b", "c"), ["b", "c"])
    )
    backward = (
        direct_edges.where(~from_base)
        .join(alias_edges("b", "c"), "c")
        .join(alias_edges("a", "b"), ["a", "b"])
    )
    return forward.unionByName(backward).select("a", "b", "c")


def cross_rate_deviation(history: DataFrame) -> DataFrame:
    """Summarize the ratio of the implied cross rate to the direct price, per triangle and day."""
    edges = materialize(with_currencies(history.select("pair").distinct()))
    prices = get_slot_prices(history)

    def format_pair(base: str, quote: str):
        return concat_ws("-", base, quote)

    def get_leg_prices(name: str) -> DataFrame:
        price = col("price").cast("double").alias(f"{name}_price")
        return prices.select(col("pair").alias(name), "slot", price)

    legs = {
        "ab": format_pair("a", "b"),
        "bc": format_pair("b", "c"),
        "ac": format_pair("a", "c"),
    }
    ratio = col("ab_price") * col("bc_price") / col("ac_price")
    return (
        materialize(find_triangles(edges).withColumns(legs))
        .join(get_leg_prices("ab"), "ab")
        .join(get_leg_prices("ac"), ["ac", "slot"])
        .join(get_leg_prices("bc"), ["bc", "slot"])
        .groupBy(
            col("a").alias("base_currency"),
            col("b").alias("via_currency"),
            col("c").alias("quote_currency"),
            slot_to_date("slot").alias("quote_date"),
        )
        .agg(
            count("*").cast("int").alias("n_slots"),
            avg(ratio).alias("avg_ratio"),
            F.min(ratio).alias("min_ratio"),
            F.max(ratio).alias("max_ratio"),
        )
    )
