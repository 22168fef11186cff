"""Mix sources by target weight into shuffled shards of equal size.

1. Compute a target word count per source. Sample whole documents in random order, epoch by epoch,
   choosing the final document to get as close to the target as possible.
2. Split each source's draws into blocks of about ``block_words``. The block count is the source's quota.
3. Distribute the quotas across shards with a splitting tree (see ``splitting_tree``). Each shard gets
   a disjoint range of each source's permuted blocks.
4. Shuffle the documents within each shard.

All randomness comes from hashing the seed and the data, so results do not depend on input partitioning.
The input must have a ``source`` column, and null is treated as a separate source. Documents without
words are never sampled. Duplicate rows are treated as separate documents.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from quotelake.functions.columns import floor_div, named_struct
from quotelake.llm.ordering import with_preceding_sum
from quotelake.llm.splitting_tree import split_quotas
from quotelake.llm.text import create_literal_df, digest, indices, words
from quotelake.llm.workspace import Store, workspace
from quotelake.runtime import materialize

# Limit the number of sources because one row per source is collected and broadcast.
MAX_SOURCES = 100_000

_SOURCES_SCHEMA = "source string, target double, source_number long, source_size long, full_epochs long, remainder long"
_PERMUTATIONS_SCHEMA = "source_number long, quota long, stride long, shift long"


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a source mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, it is cycled
    over the sources in code point order, nulls last. A budget of ``volume`` times the corpus word count
    is allocated by weight. Each source is capped at ``max_epochs`` times its own word count, and any
    excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 4096
    shard_blocks: int = 512
    seed: int = 0

    def weights_of(self, sources: Sequence[str | None]) -> list[Fraction]:
        if isinstance(self.weights, Mapping):
            return [Fraction(self.weights.get(source, 0)) for source in sources]
        return [Fraction(weight) for _, weight in zip(sources, cycle(self.weights))]


class MixPlan(NamedTuple):
    """A sampling and sharding plan, without document text.

    ``documents`` has one (document, row_key, doc_id, source, size, source_size, target) row per input row.
    ``draws`` has one (document, row_key, size, epoch, shard, position) row each time a document is sampled.
    """

    documents: DataFrame
    draws: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Sample documents and assign them to shards based on their word counts."""
    word_count = F.size(words()).cast("long").alias("size")
    doc_sizes = docs.select(
        _row_key().alias("row_key"), "doc_id", col("source").cast("string"), word_count
    )
    with workspace(docs.sparkSession, "mixing") as store:
        doc_sizes = store(doc_sizes.withColumn("copy", monotonically_increasing_id()))
        source_targets = broadcast(
            _compute_source_targets(doc_sizes, config).withColumnRenamed(
                "source", "name"
            )
        )
        joined = doc_sizes.join(
            source_targets, col("source").eqNullSafe(col("name"))
        ).drop("name")
        documents = materialize(
            _assign_epoch_offsets(
                joined.withColumn("lot", xxhash64(lit(config.seed), "row_key")), store
            )
        )
        draws = materialize(
            _assign_shards(
                _generate_draws(documents, config.block_words), config, store
            )
        )
    return MixPlan(
        documents.select(
            "document", "row_key", "doc_id", "source", "size", "source_size", "target"
        ),
        draws,
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampled rows with all input columns, their ``shard`` and their ``position`` within it.

    The result is partitioned by shard and sorted within partitions, ready to be written.
    """
    distinct_docs = docs.select(
        _row_key().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    sampled = distinct_docs.join(plan_mix(docs, config).draws, "row_key")
    ordered = sampled.repartition("shard").sortWithinPartitions("shard", "position")
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("position", col("position"))
    )
    return ordered.select(row.alias("row")).select("row.*")


def allocate_with_caps(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to entries with spare capacity."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    allocations = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        allocations[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - allocations[i]
        remaining_weight = remaining_weight - weights[i]
    return allocations


def _row_key() -> Column:
    return digest(
        to_json(struct("*"), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"})
    )


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count and split it into ``full_epochs`` and a ``remainder`` in words."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .orderBy(asc_nulls_last("source"))
    )
    sizes = dict(totals.take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    caps = [config.max_epochs * size for size in sizes.values()]
    targets = allocate_with_caps(
        Fraction(config.volume) * sum(sizes.values()),
        config.weights_of(list(sizes)),
        caps,
    )
    rows = [
        (
            source,
            float(target),
            source_number,
            size,
            *divmod(round(target), max(size, 1)),
        )
        for source_number, ((source, size), target) in enumerate(
            zip(sizes.items(), targets)
        )
    ]
    return create_literal_df(doc_sizes.sparkSession, rows, _SOURCES_SCHEMA)


def _assign_epoch_offsets(df: DataFrame, store: Store) -> DataFrame:
    """Add each row's ``offset`` in a full epoch and, if selected, its ``last_offset`` in the partial epoch.

    The partial epoch includes documents in order while they fit the remainder, then the one closest in size
    to the remaining gap, if that reduces the error. ``document`` distinguishes duplicate rows that have words.
    """
    df = with_preceding_sum(
        df, "source_number", ["lot", "row_key", "copy"], "size", "offset", store
    )
    df = store(df.withColumn("fits", col("offset") + col("size") <= col("remainder")))
    filled_sizes = (
        df.where("NOT fits")
        .groupBy("source_number")
        .agg(F.min("offset").alias("filled"))
    )
    gap = col("remainder") - col("filled")
    abs_error = F.abs(col("size") - gap)
    candidates = (
        df.where("NOT fits")
        .join(broadcast(filled_sizes), "source_number")
        .where(abs_error < gap)
    )
    best_offset = F.min(named_struct(miss=abs_error, offset="offset"))["offset"].alias(
        "nearest"
    )
    df = df.join(
        broadcast(candidates.groupBy("source_number", "filled").agg(best_offset)),
        "source_number",
        "left",
    )
    last_offset = when(col("fits"), col("offset")).when(
        col("offset") == col("nearest"), col("filled")
    )
    return df.withColumns(
        {"last_offset": last_offset, "document": struct("row_key", "offset")}
    )


def _generate_draws(documents: DataFrame, block_words: int) -> DataFrame:
    """Return one row per sampled document and epoch, with the source block in which the document starts."""
    n_draws = col("full_epochs") + isnotnull("last_offset").cast("int")
    draws = documents.where(col("size") > 0).withColumn(
        "epoch", explode(indices(n_draws))
    )
    offset = when(col("epoch") < col("full_epochs"), col("offset")).otherwise(
        col("last_offset")
    )
    block = floor_div(col("epoch") * col("source_size") + offset, block_words)
    return draws.select(
        "document", "row_key", "size", "epoch", "source_number", block.alias("block")
    )


def _assign_shards(draws: DataFrame, config: MixConfig, store: Store) -> DataFrame:
    """Assign each block to a shard and each draw to a random position within its shard."""
    block_counts = dict(
        draws.groupBy("source_number").agg(F.max("block") + 1).collect()
    )
    quotas = [block_counts.get(i, 0) for i in range(max(block_counts, default=-1) + 1)]
    n_shards = max(math.ceil(sum(quotas) / config.shard_blocks), 1)
    ranges = split_quotas(draws.sparkSession, quotas, n_shards, config.seed, store)
    permutations = [
        (i, n, *_get_permutation_params(n, f"{config.seed}/{i}"))
        for i, n in block_counts.items()
    ]
    slots = ranges.join(
        broadcast(
            create_literal_df(draws.sparkSession, permutations, _PERMUTATIONS_SCHEMA)
        ),
        "source_number",
    )
    slots = slots.withColumn(
        "slot", explode(sequence("first", col("first") + col("count") - 1))
    )
    block = (
        (col("slot").cast("decimal(19,0)") * col("stride") + col("shift"))
        % col("quota")
    ).cast("long")
    sharded = draws.join(
        slots.select("source_number", block.alias("block"), "shard"),
        ["source_number", "block"],
    )
    sort_key = xxhash64(lit(config.seed), "document", "epoch")
    shard_window = Window.partitionBy("shard").orderBy(sort_key, "document", "epoch")
    return sharded.withColumn("position", row_number().over(shard_window) - 1).drop(
        "source_number", "block"
    )


def _get_permutation_params(size: int, seed: str) -> tuple[int, int]:
    """Return a stride coprime to ``size`` and a shift, defining an affine permutation of 0 .. size - 1."""
    rng, stride = random.Random(seed), 0
    while math.gcd(stride, size) != 1:
        stride = rng.randrange(size)
    return stride, rng.randrange(size)
