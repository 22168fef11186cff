"""Detect arbitrage cycles in the currency graph.

All profitable cycles of two or three trades are enumerated. There can be exponentially many longer
ones, so those are found by a Bellman-Ford search that tracks the best path to each currency. An edge
that closes a cycle on its own path is reported instead of relaxed. At convergence, all other trades
are consistent with a single set of currency values. Every profitable cycle, of any length, therefore
shares a conversion with a reported one, and an empty result proves that there is no arbitrage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    element_at,
    expm1,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from quotelake.functions.columns import prevent_filter_pushdown, named_struct
from quotelake.operators.currencies import find_triangles, with_currencies
from quotelake.operators.graph import (
    to_bidirectional_edges,
    split_core_and_trees,
    break_cycles,
)
from quotelake.runtime import materialize


def find_arbitrage_cycles(
    current: DataFrame, fee: float = 0.0, min_gain: float = 1e-9
) -> DataFrame:
    """Find profitable simple cycles (no repeated currency) of any length.

    A trade sells a pair's base at the bid or buys it at the ask, and pays the proportional ``fee``. Each
    row has a cycle's ``legs``, starting at the currency that sorts first, and its ``gain`` (0.01 is 1%).
    """
    trades = materialize(_select_best_trades(current, fee))
    core, _ = split_core_and_trees(
        to_bidirectional_edges(trades, "source", "target")
        .distinct()
        .withColumn("worth", lit(1.0))
    )
    candidates = [
        _find_two_leg_cycles(trades),
        _find_three_leg_cycles(trades, core),
        *_search_cycles(_contract_chains(trades, core), min_gain),
    ]
    sources = col("legs.source")
    n_legs = size("legs")
    start = array_position(sources, array_min(sources)).cast("int")
    gain = expm1(aggregate("legs", lit(0.0), lambda acc, leg: acc + log(leg.rate)))
    return (
        reduce(DataFrame.union, candidates)
        .where(size(array_distinct(sources)) == n_legs)
        .select(F.slice(concat("legs", "legs"), start, n_legs).alias("legs"))
        .distinct()
        .withColumn("gain", prevent_filter_pushdown(gain))
        .where(col("gain") > min_gain)
    )


def _select_best_trades(current: DataFrame, fee: float) -> DataFrame:
    """Select the trade with the best rate for each conversion from ``source`` to ``target``."""
    bid = col("bid").cast("double")
    ask = col("ask").cast("double")
    sides = array(
        named_struct(source="base", target="quote", rate=bid, side=lit("sell")),
        named_struct(
            source="quote", target="base", rate=try_divide(lit(1), ask), side=lit("buy")
        ),
    )
    return (
        with_currencies(current)
        .select("pair", inline(sides))
        .where((col("rate") > 0) & (col("source") != col("target")))
        .groupBy("source", "target")
        .agg(
            F.max(
                named_struct(rate=col("rate") * (1 - fee), side="side", pair="pair")
            ).alias("best")
        )
        .select("source", "target", "best.*")
    )


def _find_two_leg_cycles(trades: DataFrame) -> DataFrame:
    """Find all two-trade cycles."""
    legs = collect_list(struct(*trades.columns)).alias("legs")
    edges = trades.groupBy(sort_array(array("source", "target"))).agg(legs)
    return edges.where(size("legs") == 2).select("legs")


def _find_three_leg_cycles(trades: DataFrame, core: DataFrame) -> DataFrame:
    """Find all three-trade cycles: every currency triangle, in each tradable direction."""
    edges = (
        core.where(col("node") < col("next"))
        .select("node", "next")
        .toDF("base", "quote")
    )
    both_directions = array(
        named_struct(a="a", b="b", c="c"), named_struct(a="a", b="c", c="b")
    )
    cycles = find_triangles(edges).select(inline(both_directions))
    for src, dst in ("ab", "bc", "ca"):
        leg = trades.select("source", "target", struct("*")).toDF(src, dst, src + dst)
        cycles = cycles.join(leg, [src, dst])
    return cycles.select(array("ab", "bc", "ca").alias("legs"))


def _search_cycles(edges: DataFrame, min_gain: float) -> Iterator[DataFrame]:
    """Yield the cycles detected in each Bellman-Ford iteration."""
    edges = materialize(edges)
    empty_legs = array().cast(edges.schema["trades"].dataType)
    paths = edges.select(col("source").alias("currency")).distinct()
    paths = paths.withColumns(
        {"worth": lit(0.0), "legs": empty_legs, "is_new": lit(True)}
    )
    while not paths.where("is_new").isEmpty():
        relaxed = materialize(_extend_paths(paths, edges, min_gain))
        paths = relaxed.where(isnull("closed_by"))
        yield relaxed.where(isnotnull("closed_by")).select("legs")


def _contract_chains(trades: DataFrame, core: DataFrame) -> DataFrame:
    """Contract the ``trades`` along each core chain that starts at a branching currency into one edge.

    A cycle of three or more trades must traverse such a chain in full or not at all.
    """
    walks = break_cycles(core).withColumnsRenamed({"node": "source", "next": "target"})
    sorted_trades = sort_array(
        collect_list(named_struct(to_go="length", trade=struct(*trades.columns))), False
    )
    chain_length = F.max(when(col("n_neighbours") > 2, col("length")))
    return (
        trades.join(walks, ["source", "target"])
        .groupBy("before_end", "end")
        .agg(
            sorted_trades["trade"].alias("trades"),
            F.sum(log("rate")).alias("log_rate"),
            chain_length.alias("whole_length"),
        )
        .where(size("trades") == col("whole_length"))
        .select(
            element_at("trades", 1)["source"].alias("source"),
            element_at("trades", -1)["target"].alias("target"),
            "trades",
            "log_rate",
        )
    )


def _extend_paths(paths: DataFrame, edges: DataFrame, min_gain: float) -> DataFrame:
    """Extend each new path along every outgoing edge and keep the best path per currency.

    An edge that closes a cycle produces an extra row containing only the cycle, marked by ``closed_by``.
    """
    cycle_start = array_position(col("legs.source"), col("target")).cast("int")
    extended = (
        paths.where("is_new")
        .join(edges, col("currency") == col("source"))
        .withColumn("legs", concat("legs", "trades"))
        .select(
            col("target").alias("currency"),
            (col("worth") + col("log_rate")).alias("worth"),
            F.slice("legs", greatest(cycle_start, lit(1)), size("legs")).alias("legs"),
            "is_new",
            when(cycle_start > 0, element_at("trades", -1)["source"]).alias(
                "closed_by"
            ),
        )
    )
    # Favor the existing path so that floating-point noise does not count as an improvement.
    score = col("worth") + when(col("is_new"), 0.0).otherwise(min_gain)
    return (
        extended.unionByName(
            paths.withColumn("is_new", lit(False)), allowMissingColumns=True
        )
        .groupBy("currency", "closed_by")
        .agg(F.max(struct(score, "worth", "legs", "is_new")).alias("best"))
        .select("currency", "closed_by", "best.worth", "best.legs", "best.is_new")
    )
