"""Graph algorithms whose iteration count is logarithmic in the size of the graph.

Every iteration is materialized to a table. This truncates lineage, tolerates executor loss and gives
Spark accurate size statistics for the next join. Spark then broadcasts a side only when it is small,
and otherwise splits the high-degree hub nodes as skewed join keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    xxhash64,
)

from quotelake.functions.columns import named_struct
from quotelake.runtime import materialize


def to_bidirectional_edges(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Expand each edge into two directed edges (node, next), one in each direction."""
    return edges.select(
        inline(array(named_struct(node=a, next=b), named_struct(node=b, next=a)))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of the undirected edges (a, b).

    In each iteration every node points to its neighbour with the smallest hash, and nodes whose
    pointers lead to the same node are contracted into one. A star collapses in one iteration, and a
    chain shrinks by a constant factor.
    """
    label_mappings = []
    edges = materialize(edges)
    while not label_mappings or not edges.isEmpty():
        priority = named_struct(
            lot=xxhash64("next", lit(len(label_mappings))), node="next"
        )
        pointers = materialize(
            to_bidirectional_edges(edges)
            .groupBy("node")
            .agg(F.min(priority).alias("first"))
        )
        second_hops = pointers.select(
            col("node").alias("via"), col("first").alias("second")
        )
        labels = materialize(
            pointers.withColumn("via", col("first.node"))
            .join(second_hops, "via")
            .select("node", least("first", "second")["node"].alias("label"))
        )
        contracted = _relabel(_relabel(edges, labels, "a"), labels, "b")
        edges = materialize(contracted.where(col("a") != col("b")).distinct())
        label_mappings.append(labels)
    components = reduce(
        lambda acc, mapping: _relabel(mapping, acc, "label"), reversed(label_mappings)
    )
    return components.select("node", "label")


def walk_to_next_branch(edges: DataFrame, *terminals: str) -> DataFrame:
    """Extend each edge (node, next, worth) through degree-2 nodes to the ``end`` of its chain.

    Walks also stop at ``terminals``. Every edge must appear once in each direction. A walk's
    ``worth`` is the product of its edge weights. Each self-join doubles the walks' ``length``
    (pointer jumping), so a chain of a million edges takes twenty iterations. A walk on a cycle
    with no branch never terminates and is marked ``endless``.
    """
    edges = materialize(edges)
    degrees = materialize(edges.groupBy("node").agg(count("*").alias("n_neighbours")))
    walks = edges.join(degrees, "node").withColumns(
        {"length": lit(1), "before_end": col("node"), "end": col("next")}
    )
    is_chain_node = (col("n_neighbours") == 2) & ~col("node").isin(*terminals)
    join_condition = (col("on.node") == col("end")) & (
        col("on.next") != col("before_end")
    )
    n_extended = None
    while True:
        extensions = walks.where(is_chain_node).select(struct("*").alias("on"))
        joined = walks.join(extensions, join_condition, "left")
        walks = materialize(
            _extend_walks(
                joined.withColumn("before_end", coalesce("on.before_end", "before_end"))
            )
        )
        prev_n_extended = n_extended
        n_extended = walks.where("has_grown").count()
        # If no walk terminated in this iteration, the remaining ones never will.
        if n_extended in (0, prev_n_extended):
            return walks.withColumnRenamed("has_grown", "endless")


def break_cycles(walks: DataFrame) -> DataFrame:
    """Terminate each cycle's ``endless`` walks at one of its nodes, setting their ``worth`` to null.

    A self-loop is added to that node so that it counts as a branch.
    """
    cycle_edges = walks.where("endless").select("node", "next")
    if cycle_edges.isEmpty():
        return walks
    self_loops = (
        connected_components(cycle_edges.toDF("a", "b"))
        .select("label")
        .distinct()
        .select("label", "label")
    )
    terminated = walk_to_next_branch(
        cycle_edges.union(self_loops).withColumn("worth", lit(None).cast("double"))
    )
    return walks.where("NOT endless").unionByName(terminated)


def split_core_and_trees(
    edges: DataFrame, *terminals: str
) -> tuple[DataFrame, DataFrame]:
    """Split edges (node, next, worth) into core walks (see ``walk_to_next_branch``) and tree edges.

    The core contains the edges on or between cycles and ``terminals``. A tree node keeps only its edge
    towards the core; a component without a core has no path to one. Every edge must appear once in each
    direction. Each iteration prunes entire leaf chains, which at least halves the number of leaves.
    """
    core = edges.where(col("node") != col("next"))
    tree_edges = [edges.limit(0)]
    while True:
        walks = walk_to_next_branch(core, *terminals)
        leaves = (
            walks.where((col("n_neighbours") == 1) & ~col("node").isin(*terminals))
            .select("node")
            .toDF("end")
        )
        if leaves.isEmpty():
            return walks, reduce(DataFrame.unionByName, tree_edges)
        to_leaf = walks.join(leaves, "end", "left_semi").select(
            "node", "next", lit(True).alias("leads_out")
        )
        from_leaf = to_leaf.toDF("next", "node", "leads_back")
        flagged = materialize(
            core.join(to_leaf, ["node", "next"], "left").join(
                from_leaf, ["node", "next"], "left"
            )
        )
        tree_edges.append(
            flagged.where("leads_out IS NULL AND leads_back").select(*edges.columns)
        )
        core = flagged.where("leads_out IS NULL AND leads_back IS NULL").select(
            *edges.columns
        )


def walk_to_root(tree_edges: DataFrame) -> DataFrame:
    """Follow each node's single parent edge (node, next, worth) to the root ``end`` by pointer jumping."""
    walks = materialize(
        tree_edges.withColumns(
            {"length": lit(1), "end": col("next"), "has_grown": lit(True)}
        )
    )
    while not walks.where("has_grown").isEmpty():
        extensions = walks.select(struct("*").alias("on"))
        walks = materialize(
            _extend_walks(walks.join(extensions, col("on.node") == col("end"), "left"))
        )
    return walks.drop("has_grown")


def _extend_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk with the walk in its ``on`` column, if not null."""
    updated_cols = {
        "worth": col("worth") * coalesce("on.worth", lit(1.0)),
        "length": col("length") + coalesce("on.length", lit(0)),
        "end": coalesce("on.end", "end"),
        "has_grown": isnotnull("on"),
    }
    return walks.withColumns(updated_cols).drop("on")


def _relabel(df: DataFrame, labels: DataFrame, col_name: str) -> DataFrame:
    mapping = labels.select(col("node").alias(col_name), col("label").alias("new"))
    return (
        df.join(mapping, col_name, "left")
        .withColumn(col_name, coalesce("new", col_name))
        .drop("new")
    )
