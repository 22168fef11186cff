"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Documents with identical shingle sets are deduplicated into one set.
2. Signatures (see ``shingles``) assign sets to cells (candidate buckets), so that any two similar sets
   share at least one. Most sets are not assigned to any cell, and their shingles are never shuffled.
3. Each cell is partitioned into blocks of bounded size. A task builds a block's inverted index and
   searches it with DivideSkip (see ``divide_skip``), which alone determines which sets are linked.

Texts are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer words than the
shingle size has one shingle; a text without words has none and never matches. Shingles are compared
by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from quotelake.functions.columns import ColumnOrName, column, named_struct
from quotelake.llm.divide_skip import find_similar_pairs
from quotelake.llm.shingles import (
    SETS_SCHEMA,
    SKETCHES_SCHEMA,
    SimilarityConfig,
    set_batches,
    sketch_batches,
)
from quotelake.llm.text import select_id_and_text, indices, null_to_empty
from quotelake.llm.workspace import Store, workspace
from quotelake.operators.graph import connected_components
from quotelake.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_SIMILARITY = SimilarityConfig()
BLOCK_SHINGLES = 1_000_000

# Per-set overhead added to the shingle count when sizing blocks. It also bounds the number of sets per block.
_SET_WEIGHT = 250


class SimilarSets(NamedTuple):
    """Join result: ``members`` (doc_id, n_shingles, set_key) and ``links`` (a, b) between set keys with a < b."""

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the members with ``n_links``, the number of other similar rows, including exact duplicates.

        Duplicates are counted per set, so their pairs are never enumerated. A row without words has no links.
        """
        set_counts_df = (
            self.members.where(col("n_shingles") > 0).groupBy("set_key").count()
        )
        bidirectional_links = array(
            named_struct(own="a", set_key="b"), named_struct(own="b", set_key="a")
        )
        matches_df = (
            self.links.select(inline(bidirectional_links))
            .join(set_counts_df, "set_key")
            .select("own", "count")
        )
        duplicates_df = set_counts_df.withColumn("count", col("count") - 1)
        totals_df = materialize(
            duplicates_df.union(matches_df)
            .groupBy("set_key")
            .agg(F.sum("count").alias("n_links"))
        )
        joined_df = self.members.join(totals_df, "set_key", "left")
        return joined_df.select(
            *self.members.columns, zeroifnull("n_links").alias("n_links")
        )


def find_similar_sets(
    docs_df: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> SimilarSets:
    """Return all links between distinct shingle sets, along with each document's set.

    The number of links grows quadratically with the size of a near-duplicate group. Use
    ``find_similar_groups`` to avoid this cost when only the groups are needed.
    """
    with workspace(docs_df.sparkSession, "jaccard") as store:
        similarity_join = _SimilarityJoin(
            docs_df, similarity, block_shingles, store, every_link=True
        )
        candidates_df = similarity_join.cells.withColumns(
            {"label": col("set_key"), "is_stray": lit(True)}
        )
        links_df = (
            similarity_join.across_blocks(candidates_df)
            .where(col("a") < col("b"))
            .distinct()
        )
        members_df = similarity_join.sketches.select("doc_id", "n_shingles", "set_key")
        return SimilarSets(materialize(members_df), materialize(links_df))


def find_similar_groups(
    docs_df: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and component_size (in rows) for each row.

    ``component_id`` is the smallest doc_id in the row's connected component, including its own. Null ids
    sort last. ``block_shingles`` limits how much a task indexes at once and does not affect the result.
    """
    components_df = _assign_components(docs_df, similarity, block_shingles)
    return components_df.select(
        "doc_id",
        "n_shingles",
        col("head.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each group, with all columns. Repeated rows are deduplicated."""
    canonical_df = _assign_components(docs_df, similarity, block_shingles).where(
        col("row_hash") == col("head.row_hash")
    )
    join_key = named_struct(row_hash=_row_hash(), doc_id=col("doc_id").cast("long"))
    keyed_df = docs_df.select(join_key.alias("key"), struct("*").alias("row"))
    matched_df = keyed_df.join(
        canonical_df.select(struct("row_hash", "doc_id").alias("key")),
        "key",
        "left_semi",
    )
    return matched_df.dropDuplicates(["key"]).select("row.*")


def _assign_components(
    docs_df: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each row's sketch with the canonical row (``head``) and size of its connected component."""
    with workspace(docs_df.sparkSession, "jaccard") as store:
        similarity_join = _SimilarityJoin(
            docs_df, similarity, block_shingles, store, every_link=False
        )
        sort_key = named_struct(
            is_null=isnull("doc_id"), doc_id="doc_id", row_hash="row_hash"
        )
        labelled_df = store(
            _with_labels(
                similarity_join.sketches.drop("bands"), similarity_join.components()
            )
        )
        non_blank_df = labelled_df.where(col("n_shingles") > 0)
        canonical_df = non_blank_df.groupBy("label").agg(
            F.min(sort_key).alias("head"), F.count("*").alias("component_size")
        )
        blank_df = labelled_df.where(col("n_shingles") == 0)
        blank_df = blank_df.withColumns({"head": sort_key, "component_size": lit(1)})
        return materialize(
            non_blank_df.join(store(canonical_df), "label")
            .unionByName(blank_df)
            .drop("label", "set_key")
        )


class _SimilarityJoin:
    """Intermediate tables for one join: per-row ``sketches``, the ``cells`` and the ``sets`` assigned to them."""

    def __init__(
        self,
        docs_df: DataFrame,
        similarity: SimilarityConfig,
        block_shingles: int,
        store: Store,
        every_link: bool,
    ):
        self.similarity = similarity
        self.block_shingles = block_shingles
        self.store = store
        self.link_block = _make_block_matcher(similarity, every_link)
        texts_df = select_id_and_text(docs_df, _row_hash().alias("row_hash"))
        self.sketches = store(
            texts_df.mapInArrow(partial(sketch_batches, similarity), SKETCHES_SCHEMA)
        )
        self.cells = store(_assign_cells(self.sketches, store))
        candidates_df = texts_df.join(self.cells, "row_hash", "left_semi").select(
            "text"
        )
        self.sets = store(
            candidates_df.mapInArrow(
                partial(set_batches, similarity), SETS_SCHEMA
            ).dropDuplicates(["set_key"])
        )

    def components(self) -> DataFrame:
        """Return the connected component ``label`` of each linked set (``node``).

        An oversized cell is first partitioned into blocks twice, with independent hashes, which connects
        most of a near-duplicate group in linear time. Only the sets left outside the cell's largest
        component (``is_stray``) are then queried against all of its blocks, so no link is missed.
        """
        min_shingles = F.min("n_shingles").alias("smallest")
        cell_stats_df = self.store(
            self.cells.groupBy("cell").agg(
                self._n_blocks().alias("n_blocks"), min_shingles
            )
        )
        assignments_df = self.cells.join(cell_stats_df, "cell").withColumn(
            "row", _explode_range(least("n_blocks", lit(2)))
        )
        assignments_df = assignments_df.withColumns(
            {"column": _assign_block("n_blocks", "row"), "label": col("set_key")}
        )
        links_df = self.store(
            self._links(
                _with_role_flags(assignments_df, is_query=True, is_indexed=True)
            )
        )
        labels_df = self.store(connected_components(links_df))
        oversized_cells_df = cell_stats_df.where(col("n_blocks") > 1)
        if oversized_cells_df.isEmpty():
            return labels_df
        members_df = self.store(
            _with_labels(
                self._linkable(self.cells.join(oversized_cells_df, "cell")), labels_df
            )
        )
        counts_df = members_df.groupBy("cell", "label").count()
        largest_df = counts_df.groupBy("cell").agg(
            F.max(struct("count", "label"))["label"].alias("largest")
        )
        members_df = members_df.join(self.store(largest_df), "cell")
        cross_block_links_df = self.across_blocks(
            members_df.withColumn("is_stray", col("label") != col("largest"))
        )
        return connected_components(links_df.union(cross_block_links_df))

    def across_blocks(self, members_df: DataFrame) -> DataFrame:
        """Find links by querying each block of ``is_stray`` sets against every block in the same cell."""
        block_counts_df = members_df.groupBy("cell").agg(
            self._n_blocks(col("is_stray")).alias("n_rows"),
            self._n_blocks().alias("n_columns"),
        )
        members_df = members_df.join(self.store(block_counts_df), "cell")
        queries_df = members_df.where("is_stray").withColumn(
            "row", _assign_block("n_rows")
        )
        queries_df = _with_role_flags(
            queries_df.withColumn("column", _explode_range("n_columns")), is_query=True
        )
        indexed_df = members_df.withColumn("column", _assign_block("n_columns"))
        indexed_df = _with_role_flags(
            indexed_df.withColumn("row", _explode_range("n_rows")), is_indexed=True
        )
        return self._links(queries_df.unionByName(indexed_df))

    def _linkable(self, members_df: DataFrame) -> DataFrame:
        """Prune sets that share too few shingles with all others combined to meet the similarity threshold.

        In a large near-duplicate group these are the heavily edited sets, which would otherwise all
        require a cross-block search.
        """
        shingles_df = self.sets.join(members_df, "set_key", "left_semi").select(
            "set_key", explode("shingles").alias("shingle")
        )
        shingle_counts_df = shingles_df.groupBy("shingle").agg(
            F.count("*").alias("n_holders"), first("set_key").alias("set_key")
        )
        unshared_df = (
            shingle_counts_df.where(col("n_holders") == 1)
            .groupBy("set_key")
            .agg(F.count("*").alias("n_own"))
        )
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        max_overlap = col("n_shingles") - zeroifnull("n_own")
        can_match = (
            max_overlap * (numerator + denominator)
            >= (col("n_shingles") + greatest("smallest", max_overlap)) * numerator
        )
        return (
            members_df.join(unshared_df, "set_key", "left")
            .where(can_match)
            .select(*self.cells.columns)
        )

    def _links(self, assignments_df: DataFrame) -> DataFrame:
        blocks = assignments_df.join(self.sets, "set_key").groupBy(
            "cell", "row", "column"
        )
        return blocks.applyInArrow(self.link_block, "a binary, b binary")

    def _n_blocks(self, condition: Column | bool = True) -> Column:
        weight = when(lit(condition), col("n_shingles") + _SET_WEIGHT)
        return least(ceil(F.sum(weight) / self.block_shingles), F.count(weight))


def _assign_cells(sketches_df: DataFrame, store: Store) -> DataFrame:
    """Return (cell, set_key, n_shingles, row_hash) rows such that any two similar sets share a cell.

    A signature's cell id is the minimum hash of the sets that have it, so near-duplicates fall into few
    cells. Similar sets share ``n_shared`` signatures, so each can drop its ``n_shared`` - 1 most frequent
    (prefix filtering). Sets are keyed by a 64-bit hash here; a collision only adds an extra set to a cell.
    """
    sketches_df = sketches_df.withColumn("set_hash", xxhash64("set_key"))
    signatures_df = sketches_df.select("set_hash", inline("bands")).withColumn(
        "signature", explode("signatures")
    )
    signature_stats_df = signatures_df.groupBy("signature").agg(
        F.min("set_hash").alias("cell"),
        F.max("set_hash").alias("last"),
        F.count("*").alias("n_holders"),
    )
    shared_signatures_df = store(
        signature_stats_df.where(col("cell") != col("last")).drop("last")
    )
    cells_by_frequency = sort_array(
        collect_set(struct("n_holders", "signature", "cell"))
    )["cell"]
    bands = signatures_df.join(shared_signatures_df, "signature").groupBy(
        "set_hash", "size_class", "n_shared"
    )
    prefix_length = greatest(size("cells") - col("n_shared") + 1, lit(0))
    assignments_df = bands.agg(cells_by_frequency.alias("cells")).select(
        "set_hash",
        explode(array_distinct(F.slice("cells", 1, prefix_length))).alias("cell"),
    )
    sets_df = sketches_df.groupBy("set_hash", "set_key", "n_shingles").agg(
        F.min("row_hash").alias("row_hash")
    )
    return assignments_df.distinct().join(sets_df, "set_hash").drop("set_hash")


def _make_block_matcher(similarity: SimilarityConfig, every_link: bool):
    def match_block(block: pa.Table) -> pa.Table:
        sets = [shingles.values.to_numpy() for shingles in block["shingles"]]
        groups = block["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        is_query = block["is_query"].to_numpy()
        is_indexed = block["is_indexed"].to_numpy()
        pairs = find_similar_pairs(
            sets, is_query, is_indexed, groups, similarity, every_link
        )
        a, b = np.array(list(pairs), np.int64).reshape(-1, 2).T
        return pa.table({"a": block["set_key"].take(a), "b": block["set_key"].take(b)})

    return match_block


def _row_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), null_to_empty())


def _with_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    joined_df = df.join(
        labels_df.withColumnRenamed("node", "set_key"), "set_key", "left"
    )
    return joined_df.withColumn("label", coalesce("label", "set_key"))


def _assign_block(n_blocks_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("set_key", "cell", *salt_cols), col(n_blocks_col))


def _explode_range(count: ColumnOrName) -> Column:
    return explode(indices(column(count)))


def _with_role_flags(
    assignments_df: DataFrame, is_query: bool = False, is_indexed: bool = False
) -> DataFrame:
    role_flags = lit(is_query).alias("is_query"), lit(is_indexed).alias("is_indexed")
    return assignments_df.select(
        "cell", "row", "column", "set_key", "label", *role_flags
    )
