"""Exact substring deduplication with suffix arrays.

A window is ``min_bytes`` consecutive bytes of one document's UTF-8 text. A byte is repeated if it lies in
a window that also occurs elsewhere in the corpus, including in the same document. Every occurrence
counts, including the first, so a duplicate row at least one window long is marked in full.

Comparing all pairs of shards would be quadratic, so Spark first co-locates candidate matches. Passages
whose anchor (see ``anchors``) occurs only once cannot contain a repeat. The rest are partitioned by
anchor into groups called families, and each task searches complete families with suffix arrays (see
``suffix_array``), comparing the actual bytes. A family too large for one task is repartitioned using
longer anchors.

If ``min_words`` is set, that many consecutive whole words also form a window, regardless of byte length.
Words are delimited by ASCII whitespace. Word n-grams shorter than ``min_bytes`` are compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    first,
    length,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quotelake.functions.columns import floor_div, let
from quotelake.llm.anchors import (
    PASSAGES_SCHEMA,
    WINDOWS_PER_CHUNK,
    CHUNKS_SCHEMA,
    concat_bytes,
    passage_batches,
    piece_batches,
)
from quotelake.llm.arrays import slice_batches, offsets, find_run_starts
from quotelake.llm.suffix_array import MAX_SHARD_BYTES, find_repeated_windows
from quotelake.llm.text import digest, null_to_empty
from quotelake.llm.workspace import Store, workspace
from quotelake.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how the work is partitioned. They do not affect the result.

    ``shard_bytes`` is the amount of text per suffix array, and a task merges at most ``family_bytes`` of one
    family. An anchor with more than ``popular_copies`` passages gets its own family.
    """

    shard_bytes: int = 1 << 16
    family_bytes: int = 16 << 20
    popular_copies: int = 256


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal ranges [start, end) of repeated bytes, in ascending order."""
    spans = find_repeats(docs, min_bytes, sharding, min_words)
    joined = docs.select(text_key(), struct("*").alias("row")).join(
        spans, "key", "left"
    )
    row = col("row").withField("repeated_spans", coalesce("spans", array()))
    return joined.select(row.alias("row")).select("row.*")


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """Return the ``key`` (see ``text_key``) and ``spans`` of each distinct text that has repeated bytes."""
    if not 2 <= min_bytes <= MAX_SHARD_BYTES - WINDOWS_PER_CHUNK - sharding.shard_bytes:
        raise ValueError(
            "a window needs two bytes, and must fit a suffix array beside a whole shard"
        )
    if min_words is not None and min_words < 1:
        raise ValueError("a window needs a word")
    data = null_to_empty().cast("binary")
    texts = docs.select(
        text_key(), data.alias("data"), lit(1).cast("long").alias("copies")
    )
    anchor_lengths = sorted(
        {max(min_bytes // 4, 1), min_bytes - min_bytes // 8, min_bytes}
    )
    with workspace(docs.sparkSession, "repeats") as store:
        spans = _find_long_repeats(
            texts.where(length("data") >= min_bytes),
            min_bytes,
            anchor_lengths,
            sharding,
            store,
        )
        if min_words:
            spans = spans.unionByName(
                _find_short_repeats(texts, min_bytes, min_words, store)
            )
        return materialize(_merge_spans(spans))


def text_key() -> Column:
    """Return the ``key`` column used to join a row to the repeated spans of its ``text``."""
    return digest(null_to_empty().cast("binary")).alias("key")


def drop_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingConfig = ShardingConfig(),
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated spans from ``text`` and drop rows that have no words left as a result.

    Characters partially covered by a span are also removed. Rows without repeats are unchanged.
    """
    df = with_repeated_spans(
        docs.select("text", struct("*").alias("original")),
        min_bytes,
        sharding,
        min_words,
    )
    has_no_repeats = size("repeated_spans") == 0
    remaining_text = remaining_bytes(
        col("text"), col("repeated_spans"), whole_characters=True
    ).cast("string")
    df = df.withColumn(
        "text", when(has_no_repeats, col("text")).otherwise(remaining_text)
    )
    df = df.where(has_no_repeats | col("text").rlike(r"\S"))
    return df.select(
        col("original").withField("text", col("text")).alias("row")
    ).select("row.*")


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of ``text`` that lie outside ``spans``."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        if whole_characters:
            starts = transform(
                starts, lambda start: _align_to_utf8_boundary(data, start, 1)
            )
            ends = transform(ends, lambda end: _align_to_utf8_boundary(data, end, -1))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    return let(null_to_empty(text).cast("binary"), concat_gaps)


def _align_to_utf8_boundary(data: Column, position: Column, step: int) -> Column:
    """Return the nearest position in the direction of ``step`` that is not a UTF-8 continuation byte."""

    def skip_continuation_byte(fallback: Column, distance: int) -> Column:
        byte = data.substr(position + distance * step + 1, lit(1))
        return when(byte.between(lit(b"\x80"), lit(b"\xbf")), fallback).otherwise(
            position + distance * step
        )

    return reduce(skip_continuation_byte, (2, 1, 0), position + 3 * step)


def _find_long_repeats(
    texts: DataFrame,
    window_bytes: int,
    anchor_lengths: Sequence[int],
    sharding: ShardingConfig,
    store: Store,
) -> DataFrame:
    """Return possibly overlapping spans (key, start, end) of repeated bytes in ``texts`` (key, data, copies)."""
    anchor_bytes, *remaining_lengths = anchor_lengths
    candidates = _extract_candidate_chunks(
        texts, window_bytes, anchor_bytes, sharding.popular_copies, store
    )
    occurrences = store(candidates.withColumn("piece", digest("data")))
    chunks = store(
        occurrences.groupBy(col("piece").alias("key"), "family").agg(
            first("data").alias("data"), F.sum("copies").alias("copies")
        )
    )
    family_sizes = chunks.groupBy("family").agg(F.sum(length("data")).alias("size"))
    oversized_families = store(family_sizes.where(col("size") > sharding.family_bytes))
    if not remaining_lengths or oversized_families.isEmpty():
        spans = _search_chunks(chunks, window_bytes, sharding)
    else:
        skewed_chunks = chunks.join(oversized_families, "family", "left_semi").select(
            "key", "data", "copies"
        )
        spans = _search_chunks(
            chunks.join(oversized_families, "family", "left_anti"),
            window_bytes,
            sharding,
        )
        spans = spans.unionByName(
            _find_long_repeats(
                skewed_chunks, window_bytes, remaining_lengths, sharding, store
            )
        )
    joined = occurrences.select("key", "offset", "piece").join(
        store(spans).withColumnRenamed("key", "piece"), "piece"
    )
    return joined.select(
        "key",
        *((col(bound) + col("offset")).alias(bound) for bound in ("start", "end")),
    )


def _find_short_repeats(
    texts: DataFrame, window_bytes: int, n_words: int, store: Store
) -> DataFrame:
    """Return spans (key, start, end) of repeated ``n_words``-word n-grams shorter than ``window_bytes``."""

    def extract_short_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "data", _SLICE_BYTES):
            text = b" ".join([b"", *batch["data"].to_pylist(), b""])
            bounds = (
                offsets(pc.binary_length(batch["data"]).to_numpy().astype(np.int64) + 1)
                + 1
            )
            data = np.frombuffer(text, np.uint8)
            is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
            starts, ends = (np.flatnonzero(np.diff(is_space)) + 1).reshape(-1, 2).T
            ends = ends[n_words - 1 :]
            short_indices = np.flatnonzero(ends - starts[: len(ends)] < window_bytes)
            for i in range(0, len(short_indices), WINDOWS_PER_CHUNK):
                span_starts, span_ends = (
                    positions[short_indices[i : i + WINDOWS_PER_CHUNK]]
                    for positions in (starts, ends)
                )
                rows = bounds.searchsorted(span_starts, "right") - 1
                spans = {
                    "key": batch["key"].take(rows),
                    "start": span_starts - bounds[rows],
                    "end": span_ends - bounds[rows],
                }
                spans["run"] = [
                    text[start:end] for start, end in zip(span_starts, span_ends)
                ]
                yield pa.record_batch(spans).filter(span_ends < bounds[rows + 1])

    ngrams = texts.mapInArrow(
        extract_short_ngrams, "key binary, start long, end long, run binary"
    )
    ngrams = store(ngrams.withColumn("run", digest("run")))
    # Spark only splits a skewed n-gram across tasks if both sides of the join are plain tables.
    repeated = store(
        ngrams.groupBy("run").count().where(col("count") > 1).select("run")
    )
    return ngrams.join(repeated, "run", "left_semi").drop("run").distinct()


def _extract_candidate_chunks(
    texts: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    hot_key_threshold: int,
    store: Store,
) -> DataFrame:
    """Extract the passages whose anchor occurs more than once, tagged with the anchor's family.

    The family ID is derived from the location of the anchor's first passage. Adjacent passages of a
    near-duplicate therefore share a family and are shuffled as a single chunk, without overlaps.
    """
    passages = store(
        texts.mapInArrow(
            partial(passage_batches, window_bytes, anchor_bytes), PASSAGES_SCHEMA
        )
    )
    location_id = shiftright(xxhash64("key"), 1) + floor_div("first", WINDOWS_PER_CHUNK)
    anchors = passages.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.min(location_id).alias("home")
    )
    family = when(col("n") > hot_key_threshold, col("anchor")).otherwise(col("home"))
    shared_anchors = store(
        anchors.where(col("n") > 1).select("anchor", family.alias("family"))
    )
    sorted_passages = sort_array(collect_set(struct("first", "end", "family")))
    candidates = store(
        passages.join(shared_anchors, "anchor")
        .groupBy("key")
        .agg(sorted_passages.alias("passages"))
    )
    distinct_texts = texts.groupBy("key").agg(
        first("data").alias("data"), F.sum("copies").alias("copies")
    )
    sources = distinct_texts.join(candidates, "key").select(
        "key", "data", "copies", "passages"
    )
    return sources.mapInArrow(partial(piece_batches, window_bytes), CHUNKS_SCHEMA)


def _search_chunks(
    chunks: DataFrame, window_bytes: int, sharding: ShardingConfig
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _rebatch_by_family(
            slice_batches(batches, "data", 16 * sharding.shard_bytes)
        ):
            text, sizes = concat_bytes(group["data"])
            copies = group["copies"].to_numpy()
            families = group["family"].to_numpy()
            is_repeated = find_repeated_windows(
                text, sizes, copies, families, window_bytes, sharding.shard_bytes
            )
            starts, ends = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            bounds = offsets(sizes)
            rows = bounds.searchsorted(starts, "right") - 1
            spans = {
                "start": starts - bounds[rows],
                "end": ends + window_bytes - 1 - bounds[rows],
            }
            yield from pa.table({"key": group["key"].take(rows)} | spans).to_batches()

    partitioned = chunks.repartition("family").sortWithinPartitions("family")
    return partitioned.mapInArrow(search_partition, "key binary, start long, end long")


def _rebatch_by_family(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by family so that no family is split across output tables."""
    buffer, buffered_family = [], None
    for batch in batches:
        families = batch["family"].to_numpy()
        if buffer and families[-1] != buffered_family:
            last_family_start = find_run_starts(families)[-1]
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_family_start)])
            buffer, batch = [], batch.slice(last_family_start)
        buffer.append(batch)
        buffered_family = families[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans and collect them into a sorted array."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("is_apart", col("start") > prev_max_end)
    grouped = flagged.withColumn("run", count_if("is_apart").over(window_spec)).groupBy(
        "key", "run"
    )
    merged = grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
