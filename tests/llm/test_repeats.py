import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.queries import repeated_substrings
from quotelake.llm.repeats import ShardingConfig, drop_repeats, with_repeated_spans
from quotelake.llm.suffix_array import (
    build_lcp_array,
    find_repeated_windows,
    build_suffix_array,
)
from tests.llm.corpora import (
    edited,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
    write_tables,
)

byte_values = st.sampled_from([0, 1, 255])


def brute_force_repeats(rows, window):
    """Yield each row's document ID, bytes, repeated-byte mask and repeated spans."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(data[i : i + window]) for i in range(len(data) - window + 1)]
        for data in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), data, doc_hashes in zip(rows, texts, window_hashes):
        repeat_mask = np.zeros(len(data), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            repeat_mask[start : start + window] = True
        boundaries = np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
        yield doc_id, np.frombuffer(data, np.uint8), repeat_mask, tuple(
            map(tuple, boundaries.reshape(-1, 2).tolist())
        )


@settings(deadline=None)
@given(
    st.lists(byte_values, min_size=1, max_size=60),
    st.integers(1, 6),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_brute_force(values, repeats, limit):
    data = bytes(values) * repeats
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    expected = [
        min(len(os.path.commonprefix([data[a:], data[b:]])), limit)
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(
        np.frombuffer(data, np.uint8), suffix_array, limit
    ).tolist() == [0, *expected]


@pytest.mark.parametrize(
    "n_pieces, window, shard_bytes", [(12, 4, 1), (40, 6, 100), (3000, 10, 30_000)]
)
def test_shard_merge_finds_cross_shard_repeats(n_pieces, window, shard_bytes):
    rng = np.random.default_rng(0)
    sizes = rng.integers(window, 40, n_pieces)
    text = rng.choice(np.array([0, 32, 255], np.uint8), sizes.sum())
    starts = [
        start
        for end, size in zip(sizes.cumsum(), sizes)
        for start in range(end - size, end - window + 1)
    ]
    counts = Counter(text[start : start + window].tobytes() for start in starts)
    repeat_mask = find_repeated_windows(
        text, sizes, np.ones_like(sizes), np.zeros_like(sizes), window, shard_bytes
    )
    assert np.flatnonzero(repeat_mask).tolist() == [
        start for start in starts if counts[text[start : start + window].tobytes()] > 1
    ]


@pytest.mark.parametrize(
    "window, sharding",
    [
        (400, ShardingConfig()),
        (40, ShardingConfig(300, 1500, 4)),
        (9, ShardingConfig(2000)),
    ],
)
def test_spans_match_brute_force_regardless_of_sharding(spark, window, sharding):
    rng = random.Random(2)
    base_text = random_text(rng, 2000)
    passage = random_text(rng, 90)
    boundary_text = random_text(rng, 200)
    texts = [edited(rng, base_text, rng.randrange(30)) for _ in range(8)]
    texts += [
        f"{random_text(rng, rng.randrange(80))} {passage} {random_text(rng, rng.randrange(80))}"
        for _ in range(60)
    ]
    texts += [
        f"<{boundary_text[:window]}>",
        f"[{boundary_text[:window]}]",
        f"<{boundary_text[-window + 1 :]}>",
        f"[{boundary_text[-window + 1 :]}]",
    ]
    texts += [
        "a" * window,
        "b" * (window + 1),
        "c" * 70_000,
        "dé" * window,
        random_text(rng, 100) * 2,
    ]
    window_text = random_text(rng, 200)[:window]
    texts += [window_text, window_text[: window // 2], window_text[window // 2 :]]
    rows = list(enumerate(texts)) + edge_case_rows()
    docs_df = table(spark, rows)
    result_df = with_repeated_spans(docs_df, window, sharding)
    assert result_df.columns == [*docs_df.columns, "repeated_spans"]
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.repeated_spans)))
        for row in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, spans) for doc_id, _, _, spans in brute_force_repeats(rows, window)
    )


def test_drop_repeats_respects_utf8_boundaries_and_preserves_clean_rows(spark):
    # The characters before the shared text have the same last UTF-8 byte, and those after it the same first byte.
    rows = [
        (1, "one é shared text é!"),
        (2, "two ũ shared text è?"),
        (3, " shared text \n"),
        (4, None),
        (5, " "),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_repeats(docs_df, min_bytes=10)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, "one !"),
        (2, "two ?"),
        (4, None),
        (5, " "),
    ]


def test_empty_input_returns_no_spans(spark):
    assert with_repeated_spans(table(spark, [])).collect() == []


def brute_force_report(rows):
    """Yield per-row deduplication results at 400 bytes, plus byte and span counts for 51-word or 250-byte repeats."""
    ngrams = []
    for data in ((text or "").encode() for _, text in rows):
        word_spans = [word.span() for word in re.finditer(rb"\S+", data)]
        ngrams.append(
            [
                (hash(data[start:end]), start, end)
                for (start, _), (_, end) in zip(word_spans, word_spans[50:])
            ]
        )
    counts = Counter(
        ngram_hash for doc_ngrams in ngrams for ngram_hash, _, _ in doc_ngrams
    )
    for doc_ngrams, (doc_id, data, removed_mask, spans), (_, _, passage_mask, _) in zip(
        ngrams, brute_force_repeats(rows, 400), brute_force_repeats(rows, 250)
    ):
        for ngram_hash, start, end in doc_ngrams:
            if counts[ngram_hash] > 1:
                passage_mask[start:end] = True
        passage_stats = (
            passage_mask.sum(),
            np.diff(passage_mask, prepend=False, append=False).sum() // 2,
        )
        yield doc_id, len(data), removed_mask.sum(), len(spans), hashlib.sha256(
            data[~removed_mask]
        ).hexdigest(), *passage_stats


def test_repeated_substrings_matches_brute_force(spark, sample_tables):
    expected = set(brute_force_report(read_sample_rows(sample_tables)))
    assert {
        tuple(row) for row in repeated_substrings(spark, sample_tables).collect()
    } == expected


def test_repeated_substrings_reports_passages_below_removal_threshold(spark, tmp_path):
    rng = random.Random(3)
    long_passage = random_text(rng, 55)
    passage_51_words = random_text(rng, 51, vocabulary=10)
    passage_50_words = random_text(rng, 50, vocabulary=10)
    passages = [
        long_passage,
        long_passage,
        passage_51_words,
        passage_51_words,
        passage_50_words,
        passage_50_words,
    ]
    rows = [
        (doc_id, f"{doc_id} {passage} {doc_id}")
        for doc_id, passage in enumerate(passages)
    ] + edge_case_rows()
    actual = repeated_substrings(
        spark, write_tables(tmp_path, documents=table(spark, rows))
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(brute_force_report(rows))
    stats_by_id = {
        row.doc_id: (row.n_removed, row.n_passage_bytes, row.n_passages)
        for row in actual
    }
    expected = (
        [(0, len(long_passage) + 2, 1)] * 2
        + [(0, len(passage_51_words), 1)] * 2
        + [(0, 0, 0)] * 2
    )
    assert [stats_by_id[doc_id] for doc_id in range(6)] == expected
