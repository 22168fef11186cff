"""Conversion routes and markets in the currency graph, whose edges are the quoted pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, min_by, struct

from quotelake.functions.clock import utc_date
from quotelake.functions.columns import named_struct
from quotelake.operators.currencies import with_currencies
from quotelake.operators.graph import (
    connected_components,
    split_core_and_trees,
    walk_to_root,
)
from quotelake.runtime import materialize


def find_conversion_routes(current: DataFrame, target: str) -> DataFrame:
    """Compute each currency's conversion rate to ``target`` along its shortest path.

    Ties between paths go to the neighbour that sorts first. If two pairs link the same currencies,
    the one quoted in that neighbour is used. Most currencies belong to trees attached to the graph's
    core, where paths are unique, so only the core is searched.
    """
    edges = materialize(_build_conversion_edges(current))
    currencies = edges.select(col("node").alias("currency")).distinct()
    core, tree_edges = split_core_and_trees(edges, target)
    routes = _find_core_routes(core, currencies, target)
    return currencies.join(
        routes.unionByName(_extend_routes(walk_to_root(tree_edges), routes)),
        "currency",
        "left",
    )


def find_daily_markets(history: DataFrame) -> DataFrame:
    """Group each day's currencies into markets, the connected components of that day's graph."""
    daily_pairs = history.where(col("price") > 0).select(
        "pair", utc_date("extracted_at").alias("day")
    )
    edges = with_currencies(daily_pairs.distinct()).select(
        named_struct(quote_date="day", currency="base").alias("a"),
        named_struct(quote_date="day", currency="quote").alias("b"),
    )
    members = materialize(connected_components(edges).select("node.*", "label"))
    markets = members.groupBy("label").agg(
        F.min("currency").alias("market_name"), count("*").alias("n_currencies")
    )
    return members.join(materialize(markets), "label").drop("label")


def _find_core_routes(
    paths: DataFrame, currencies: DataFrame, target: str
) -> DataFrame:
    """Propagate shortest routes from the target, advancing to the next branch nodes in each iteration."""
    routes = currencies.where(col("currency") == target).select(
        "currency",
        lit(0).alias("hops"),
        lit(None).cast("string").alias("next_currency"),
        lit(False).alias("is_spread"),
        lit(1.0).alias("rate"),
    )
    # Prefer a new candidate for the same route, since its downstream rate has changed.
    best_route = F.min(struct("hops", "next_currency", "is_spread", "rate")).alias(
        "best"
    )
    while not (frontier := routes.where(~col("is_spread"))).isEmpty():
        candidates = routes.withColumn("is_spread", lit(True)).unionByName(
            _extend_routes(paths, frontier)
        )
        routes = materialize(
            candidates.groupBy("currency").agg(best_route).select("currency", "best.*")
        )
    return routes.drop("is_spread")


def _extend_routes(paths: DataFrame, routes: DataFrame) -> DataFrame:
    """Build a route from each path's start node by appending the known route from its end node."""
    end_routes = routes.withColumnRenamed("currency", "end").drop("next_currency")
    route_totals = {
        "hops": col("hops") + col("length"),
        "rate": col("worth") * col("rate"),
    }
    renamed_paths = paths.withColumnsRenamed(
        {"node": "currency", "next": "next_currency"}
    )
    return (
        renamed_paths.join(end_routes, "end")
        .withColumns(route_totals)
        .select(*routes.columns)
    )


def _build_conversion_edges(current: DataFrame) -> DataFrame:
    """Build directed edges with the conversion rate from each currency to each of its neighbours."""
    price = col("price").cast("double")
    directed_edges = array(
        named_struct(node="base", next="quote", inverse=lit(False), worth=price),
        named_struct(node="quote", next="base", inverse=lit(True), worth=1 / price),
    )
    return (
        with_currencies(current.where(col("price") > 0))
        .select(inline(directed_edges))
        .groupBy("node", "next")
        .agg(min_by("worth", "inverse").alias("worth"))
    )
