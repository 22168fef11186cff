"""Score texts with a distributed n-gram model that is trained on the corpus and need not fit on one machine.

The texts are tokenized once into blocks. For each n-gram order, a block sends its distinct n-grams
and their training counts to shards that are range-partitioned by key. Each shard aggregates them and
responds with the corpus-wide counts. From the responses, a block builds the part of the backoff
automaton reachable from its texts (see ``automaton``) and traverses it once. Nothing is pruned or
broadcast, and a frequent n-gram is sent to its shard only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from quotelake.llm.arrays import slice_batches, tokenize_words, offsets, find_run_starts
from quotelake.llm.automaton import END, NgramAutomaton, ngram_keys
from quotelake.llm.text import select_id_and_text
from quotelake.llm.workspace import workspace
from quotelake.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, tokens binary, vocabulary binary, "
    "n_tokens long, n_training long"
)
_REQUESTS_SCHEMA = "block long, shard long, key_steps binary, counts binary"
_RESPONSES_SCHEMA = "block long, shard long, counts binary, n_seen long"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Words are never empty, so the hash of the empty string can be reserved for the end-of-text token.
_EOS_HASH = xxhash.xxh3_64_intdigest(b"")


def score_documents(
    docs_df: DataFrame,
    is_training: Column | bool = True,
    order: int = 3,
    prior: float = 50.0,
    block_bytes: int = 4 << 20,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score every row.

    Texts are split on ASCII whitespace, with ASCII letters lowercased and an end-of-text token appended,
    so an empty text has one token. The result has doc_id, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (unigram log10 probability), score (full-model log10 probability) and
    perplexity. Without training rows, all tokens are out of vocabulary and both scores are 0.

    A larger ``prior`` gives less weight to long contexts. ``block_bytes`` and ``shard_tokens`` limit
    per-task memory and do not affect the result.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    texts_df = select_id_and_text(
        docs_df, coalesce(lit(is_training), lit(False)).alias("is_training")
    )
    with workspace(docs_df.sparkSession, "language-model") as store:
        blocks_df = texts_df.mapInArrow(partial(_tokenize, block_bytes), _BLOCKS_SCHEMA)
        blocks_df = store(blocks_df.withColumn("block", monotonically_increasing_id()))
        n_training = _sum_column(blocks_df, "n_training")
        n_shards = math.ceil(_sum_column(blocks_df, "n_tokens") / shard_tokens)
        response_dfs = [
            store(_count_corpus_ngrams(blocks_df, n, n_shards))
            for n in range(1, order + 1)
        ]
        unigram_total = n_training + 0.5 * (_sum_column(response_dfs[0], "n_seen") + 1)
        cogrouped = blocks_df.groupBy("block").cogroup(
            reduce(DataFrame.union, response_dfs).groupBy("block")
        )
        scores_df = materialize(
            cogrouped.applyInArrow(
                lambda block, responses: _score(block, responses, unigram_total, prior),
                _SCORES_SCHEMA,
            )
        )
    train_tokens = lit(n_training).cast("long").alias("train_tokens")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores_df.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score", perplexity
    )


def _sum_column(df: DataFrame, col_name: str) -> int:
    return df.agg(F.sum(col_name)).first()[0] or 0


def _count_corpus_ngrams(blocks_df: DataFrame, n: int, n_shards: int) -> DataFrame:
    """For each block and shard, return the corpus-wide training counts of the block's n-grams in key order."""
    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, n, n_shards), _REQUESTS_SCHEMA
    )
    return (
        requests_df.groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _RESPONSES_SCHEMA)
        .withColumn("n", lit(n))
    )


def _tokenize(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", block_bytes):
        n_words, word_ids, vocabulary = tokenize_words(batch["text"])
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        tokens = np.insert(word_ids + 1, offsets(n_words)[1:], END)
        yield pa.record_batch(
            {
                "doc_ids": pa.array(
                    [batch["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "is_training": [is_training],
                "tokens": [_pack_ints(tokens)],
                "vocabulary": [np.insert(vocabulary, END, _EOS_HASH).tobytes()],
                "n_tokens": [len(tokens)],
                "n_training": [int((n_words[is_training] + 1).sum())],
            }
        )


def _build_count_requests(
    n: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        tokens, vocabulary, lengths = _deserialize_block(block)
        end_positions, keys = next(islice(ngram_keys(tokens, vocabulary), n - 1, None))
        if not len(keys):
            continue
        is_training = np.repeat(block["is_training"][0].as_py(), lengths)[end_positions]
        flagged_keys = np.sort(keys << np.uint64(1) | is_training)
        key_starts = find_run_starts(flagged_keys >> np.uint64(1))
        keys, counts = flagged_keys[key_starts] >> np.uint64(1), np.add.reduceat(
            flagged_keys & np.uint64(1), key_starts
        )
        shards = (keys // np.uint64(2**63 // n_shards + 1)).astype(np.int64)
        shard_starts = find_run_starts(shards)
        shard_slices = [
            slice(*bounds) for bounds in pairwise([*shard_starts, len(keys)])
        ]
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(shard_slices)),
                "shard": shards[shard_starts],
                "key_steps": [
                    _pack_ints(np.diff(keys[shard_slice], prepend=np.uint64(0)))
                    for shard_slice in shard_slices
                ],
                "counts": [
                    _pack_ints(counts[shard_slice]) for shard_slice in shard_slices
                ],
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's n-gram counts. The first response also reports how many of its n-grams occur in training."""
    keys = [
        np.cumsum(_unpack_ints(deltas)) for deltas in requests["key_steps"].to_pylist()
    ]
    ngram_ids = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(ngram_ids, _unpack_column(requests["counts"])).astype(np.int64)
    bounds = pairwise(offsets([len(request_keys) for request_keys in keys]))
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": [
                _pack_ints(totals[ngram_ids[start:end]]) for start, end in bounds
            ],
            "n_seen": [np.count_nonzero(totals)] + [0] * (len(keys) - 1),
        }
    )


def _score(
    block: pa.Table, responses: pa.Table, unigram_total: float, prior: float
) -> pa.Table:
    tokens, vocabulary, lengths = _deserialize_block(block)
    responses = responses.sort_by([("n", "ascending"), ("shard", "ascending")])
    order_bounds = pairwise(
        [*find_run_starts(responses["n"].to_numpy()), len(responses)]
    )
    counts = [
        _unpack_column(responses["counts"][start:end]) for start, end in order_bounds
    ]
    log_probs = NgramAutomaton.build(
        tokens, vocabulary, counts, unigram_total, prior
    ).traverse(tokens)
    unigram_counts = counts[0][
        np.unique(vocabulary >> np.uint64(1), return_inverse=True)[1]
    ]
    doc_starts = offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[tokens], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10((unigram_counts + 0.5) / unigram_total)[tokens], doc_starts
            ),
            "score": np.add.reduceat(log_probs, doc_starts),
        }
    )


def _deserialize_block(
    block: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's tokens, its vocabulary and the token count of each text."""
    tokens = _unpack_ints(block["tokens"][0].as_py())
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)
    return tokens, vocabulary, np.diff(np.flatnonzero(tokens == END), prepend=-1)


def _pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, least significant first, omitting unused high bytes."""
    width = max(-(-int(values.max()).bit_length() // 8), 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def _unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack_ints(packed) for packed in column.to_pylist()])
