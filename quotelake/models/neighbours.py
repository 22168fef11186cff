"""Approximate nearest-neighbour search over trading pairs, by cosine similarity of their returns.

A brute-force comparison is quadratic. Random-hyperplane locality-sensitive hashing (LSH; Charikar 2002)
puts similar pairs in the same bucket of at least one of several hash tables, with a known
probability. Within a bucket, candidates are prefiltered using 64-byte sketches and grouped into connected
components (the ``cell`` column). The same candidates usually form the same component in every table, so a
full series is shuffled only to its few distinct components, and not at all if it has no candidates. Exact
similarities are computed as fixed-size matrix products within a task, which keeps only a running top-k per
member, so neither a list of candidate matches nor the full similarity matrix is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from quotelake.operators.returns import collect_return_series
from quotelake.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

MEMBERS_PER_PRODUCT = 512
SLOTS_PER_PRODUCT = 4096
MIN_BUCKET_BITS = 4
SKETCH_BITS = 512
# Two series pass the prefilter unless their sketch distance exceeds the threshold by this many standard errors.
SCREEN_MARGIN = 4


def find_comoving_pairs(
    returns: DataFrame,
    top_k: int = 5,
    min_similarity: float = 0.7,
    min_returns: int = 24,
    miss_rate: float = 0.02,
    bucket_size: int = 512,
) -> DataFrame:
    """Return up to ``top_k`` neighbours per pair, with the exact cosine similarity of their returns.

    A match at exactly ``min_similarity`` is missed with probability ``miss_rate``, and a closer
    match less often. Missing returns are treated as 0.
    """
    nonzero_series = collect_return_series(returns, min_returns).where(
        exists("returns", lambda value: value != 0)
    )
    series = materialize(
        nonzero_series.withColumn("content", xxhash64("slots", "returns"))
    )
    representatives, duplicate_matches = _split_duplicate_series(series, top_k)
    bits, tables = _choose_lsh_params(
        representatives.count(), bucket_size, min_similarity, miss_rate
    )
    hashed = materialize(
        _with_lsh_buckets(
            series.join(representatives, "pair", "left_semi"), bits, tables
        )
    )

    def cluster_tile(members: pd.DataFrame) -> pd.DataFrame:
        return _cluster_candidates(members, min_similarity)

    def find_tile_matches(members: pa.Table) -> pa.Table:
        return _find_top_matches(members, top_k, min_similarity)

    buckets = hashed.select("pair", "sketch", explode("buckets").alias("bucket"))
    bucket_tiles = _assign_tiles(buckets, "bucket", 2 * bucket_size).groupBy(
        "bucket", "tile"
    )
    components = materialize(
        bucket_tiles.applyInPandas(cluster_tile, "pair string, cell string").distinct()
    )
    rank_window = Window.partitionBy("pair").orderBy(desc("similarity"), "neighbour")
    return (
        _assign_tiles(components, "cell", 4 * bucket_size)
        .join(series, "pair")
        .groupBy("cell", "tile")
        .applyInArrow(
            find_tile_matches, "pair string, neighbour string, similarity double"
        )
        .groupBy("pair", "neighbour")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_k)
        .drop("rank")
        .unionByName(duplicate_matches)
    )


def _split_duplicate_series(
    series: DataFrame, top_k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the representative pairs to search, and the final matches for the remaining duplicates.

    Pairs with identical returns are interchangeable as neighbours, so only a few representatives are
    searched. Those are also the best possible neighbours for the remaining duplicates.
    """
    duplicate_rank = (
        row_number().over(Window.partitionBy("content").orderBy("pair")).alias("twin")
    )
    representatives = materialize(
        series.select("pair", "content", duplicate_rank).where(col("twin") <= top_k + 1)
    )
    neighbours = representatives.where(col("twin") <= top_k).withColumnRenamed(
        "pair", "neighbour"
    )
    matches = series.join(representatives, "pair", "left_anti").join(
        neighbours, "content"
    )
    return representatives, matches.select(
        "pair", "neighbour", lit(1.0).alias("similarity")
    )


def _choose_lsh_params(
    n_pairs: int, bucket_size: int, similarity: float, miss_rate: float
) -> tuple[int, int]:
    """Return the hyperplanes per table for the target bucket size, and the number of tables for ``miss_rate``."""
    bits = max((n_pairs // bucket_size).bit_length(), MIN_BUCKET_BITS)
    table_miss_rate = 1 - (1 - math.acos(similarity) / math.pi) ** bits
    return bits, (
        math.ceil(math.log(miss_rate) / math.log(table_miss_rate))
        if table_miss_rate > 0
        else 1
    )


def _with_lsh_buckets(series: DataFrame, bits: int, tables: int) -> DataFrame:
    """Compute each pair's ``sketch`` and bucket per table. Hyperplane coordinates are seeded by slot number."""
    n_planes = SKETCH_BITS + tables * bits
    table_offsets = np.arange(tables) << bits
    bit_values = 1 << np.arange(bits)

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_slots = _distinct_slots(batch)
            generators = map(np.random.default_rng, batch_slots.astype(np.uint64))
            planes = np.stack(
                [
                    generator.standard_normal(n_planes, np.float32)
                    for generator in generators
                ]
            )
            sketches, buckets = [], []
            for series_slots, values in _series_views(batch):
                sign_bits = values @ planes[batch_slots.searchsorted(series_slots)] > 0
                sketches.append(np.packbits(sign_bits[:SKETCH_BITS]).tobytes())
                buckets.append(
                    table_offsets
                    | sign_bits[SKETCH_BITS:].reshape(tables, bits) @ bit_values
                )
            yield pa.record_batch(
                {"pair": batch["pair"], "sketch": sketches, "buckets": buckets}
            )

    input_df = series.select("pair", "slots", "returns")
    return input_df.mapInArrow(
        hash_batches, "pair string, sketch binary, buckets array<bigint>"
    )


def _distinct_slots(members: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.sort(pc.unique(pc.list_flatten(members["slots"])).to_numpy())


def _series_views(
    members: pa.RecordBatch | pa.Table,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return zero-copy NumPy views of each member's slots and returns."""
    return [
        (slots.values.to_numpy(), returns.values.to_numpy())
        for slots, returns in zip(members["slots"], members["returns"])
    ]


def _assign_tiles(members: DataFrame, group_col: str, shard_size: int) -> DataFrame:
    """Split oversized groups into shards, and assign each combination of two shards a tile (one task's work)."""
    shard_counts = members.groupBy(group_col).agg(
        ceil(count("*") / shard_size).alias("n_shares")
    )
    shard_id = pmod(xxhash64("pair"), col("n_shares"))
    return (
        members.join(materialize(shard_counts), group_col)
        .withColumn("other", explode(sequence(lit(0), col("n_shares") - 1)))
        .select(*members.columns, sort_array(array(shard_id, "other")).alias("tile"))
    )


def _cluster_candidates(members: pd.DataFrame, min_similarity: float) -> pd.DataFrame:
    """Find connected components of members with similar sketches; ``cell`` is the component's minimum pair name."""
    members = members.sort_values("pair")
    sign_bits = np.unpackbits(
        np.frombuffer(b"".join(members["sketch"]), np.uint8)
    ).reshape(-1, SKETCH_BITS)
    signs = sign_bits.astype(np.float32) * 2 - 1
    angle = math.acos(min_similarity) / math.pi
    max_angle = angle + SCREEN_MARGIN * math.sqrt(angle * (1 - angle) / SKETCH_BITS)
    is_close = signs @ signs.T >= (1 - 2 * max_angle) * SKETCH_BITS
    labels = np.arange(len(members), dtype=np.int32)
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            labels[np.where(is_close, labels, len(labels)).min(axis=1)],
            labels,
        )
    names = members["pair"].to_numpy()
    has_candidate = is_close.sum(axis=1) > 1
    return pd.DataFrame(
        {"pair": names[has_candidate], "cell": names[labels[has_candidate]]}
    )


def _find_top_matches(members: pa.Table, top_k: int, min_similarity: float) -> pa.Table:
    """Return up to ``top_k`` nearest neighbours for each member of a tile."""
    top_scores = np.full((len(members), top_k), -np.inf)
    top_indices = np.zeros((len(members), top_k), np.int64)
    for rows, columns, cosines in _cosine_blocks(members):
        scores = np.hstack([cosines, top_scores[rows]])
        candidates = np.hstack(
            [np.broadcast_to(columns, cosines.shape), top_indices[rows]]
        )
        order = np.argsort(-scores, axis=1)[:, :top_k]
        top_scores[rows], top_indices[rows] = np.take_along_axis(
            scores, order, axis=1
        ), np.take_along_axis(candidates, order, axis=1)
    member_idx, rank = np.nonzero(top_scores >= min_similarity)
    names = members["pair"]
    neighbour_idx = top_indices[member_idx, rank]
    similarity = np.minimum(top_scores[member_idx, rank], 1.0)
    return pa.table(
        {
            "pair": names.take(member_idx),
            "neighbour": names.take(neighbour_idx),
            "similarity": similarity,
        }
    )


def _cosine_blocks(
    members: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairwise cosine similarities between members as (rows, columns, cosines) blocks.

    Both members and slots are processed in chunks to bound memory usage.
    """
    series = _series_views(members)
    slot_chunks = _split_into_chunks(_distinct_slots(members), SLOTS_PER_PRODUCT)
    for rows, columns in combinations_with_replacement(
        _split_into_chunks(np.arange(len(series)), MEMBERS_PER_PRODUCT), 2
    ):
        cosines = np.zeros((len(rows), len(columns)))
        for slots in slot_chunks:
            left = _unit_vectors([series[row] for row in rows], slots)
            right = (
                left
                if rows is columns
                else _unit_vectors([series[column] for column in columns], slots)
            )
            cosines += left @ right.T
        if rows is columns:
            np.fill_diagonal(cosines, -np.inf)
        else:
            yield columns, rows, cosines.T
        yield rows, columns, cosines


def _split_into_chunks(values: np.ndarray, length: int) -> list[np.ndarray]:
    return [values[start : start + length] for start in range(0, len(values), length)]


def _unit_vectors(
    series: list[tuple[np.ndarray, np.ndarray]], slots: np.ndarray
) -> np.ndarray:
    """Return one dense row per series for a chunk of slots, normalized by the L2 norm of the full series."""
    block = np.zeros((len(series), len(slots)))
    for row, (series_slots, values) in zip(block, series):
        chunk = slice(
            series_slots.searchsorted(slots[0]),
            series_slots.searchsorted(slots[-1], "right"),
        )
        row[slots.searchsorted(series_slots[chunk])] = values[chunk] / np.linalg.norm(
            values
        )
    return block
