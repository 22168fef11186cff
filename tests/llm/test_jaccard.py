import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.llm.divide_skip import InvertedIndex, merge_skip
from quotelake.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_sets,
)
from quotelake.llm.queries import jaccard_components
from quotelake.llm.shingles import SimilarityConfig, compute_signature_bands
from tests.llm.corpora import (
    edited,
    tokenize_lowercase,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
)


def brute_force_clusters(rows, config):
    """Return the links between distinct shingle sets and a Counter of (doc_id, n_shingles, component_id)."""
    n, (numerator, denominator) = (
        config.shingle_words,
        config.threshold.as_integer_ratio(),
    )
    tokenized_docs = [tokenize_lowercase(text) for _, text in rows]
    shingle_sets = [
        frozenset(
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        )
        for words in tokenized_docs
    ]
    sorted_sets = sorted(set(shingle_sets) - {frozenset()}, key=len)
    candidates = (
        (a, b)
        for a, b in combinations(sorted_sets, 2)
        if denominator * len(a) >= numerator * len(b)
    )
    links = [
        (a, b)
        for a, b in candidates
        if (numerator + denominator) * len(a & b) >= numerator * (len(a) + len(b))
    ]
    components = {shingles: {shingles} for shingles in sorted_sets}
    for a, b in links:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))

    def get_component_id(shingles):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, shingle_sets)
            if other in components[shingles] and doc_id is not None
        ]
        return min(ids, default=None)

    return links, Counter(
        (doc_id, len(shingles), get_component_id(shingles) if shingles else doc_id)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def near_duplicate_rows():
    """Return near duplicates above and below the threshold, a chain of edits, and texts sharing a passage."""
    rng = random.Random(1)
    base = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 126)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2) + " more")
    texts = [edited(rng, base, rng.randrange(6)) for _ in range(90)] + chain
    texts += [f"{random_text(rng, rng.randrange(12))} {passage}" for _ in range(40)]
    texts += [random_text(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(80)]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), max_size=9),
    st.integers(1, 6),
    st.sets(st.integers(0, 25)),
)
def test_merge_skip_returns_exactly_the_eligible_ids_meeting_min_count(
    posting_lists, min_count, excluded_ids
):
    def next_eligible_id(start_id):
        return next(
            (set_id for set_id in range(start_id, 26) if set_id not in excluded_ids),
            math.inf,
        )

    counts = Counter(set_id for ids in posting_lists for set_id in ids - excluded_ids)
    actual = list(
        merge_skip([sorted(ids) for ids in posting_lists], min_count, next_eligible_id)
    )
    assert actual == sorted(
        (set_id, count) for set_id, count in counts.items() if count >= min_count
    )


@pytest.mark.parametrize("times", [1, 20, 38, 45])
def test_divide_skip_returns_exact_overlap_counts(times):
    membership = np.random.default_rng(0).random((200, 80)) < np.linspace(
        0.02, 0.98, 80
    )
    ids, tokens = np.nonzero(membership)
    actual = dict(
        InvertedIndex(tokens, ids, 81).divide_skip(
            np.arange(81), times, lambda start_id: start_id
        )
    )
    assert actual == {
        set_id: count
        for set_id, count in enumerate(membership.sum(axis=1))
        if count >= times
    }


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 600),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1]),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_sets_at_threshold_share_required_signatures(
    overlap, threshold, split_ratio, seed
):
    config = SimilarityConfig(threshold=threshold)
    union = np.random.default_rng(seed).integers(
        0, 2**64, config.largest_partner(overlap), np.uint64
    )
    n_exclusive = round(split_ratio * (len(union) - overlap))
    small, large = sorted(
        [union[: n_exclusive + overlap], union[n_exclusive:]], key=len
    )
    size_class, min_shared, signatures = compute_signature_bands(small, config)[-1]
    large_signatures = {
        band[0]: band[2] for band in compute_signature_bands(large, config)
    }
    assert len(np.intersect1d(signatures, large_signatures[size_class])) >= min_shared


@pytest.mark.parametrize("block_shingles", [3_000, 1_000_000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rows = near_duplicate_rows()
    groups = find_similar_groups(table(spark, rows), block_shingles=block_shingles)
    assert (
        Counter(row[:3] for row in groups.collect())
        == brute_force_clusters(rows, SimilarityConfig())[1]
    )


def test_links_between_sets_are_returned_exactly_once(spark):
    rows = near_duplicate_rows()
    members, links = find_similar_sets(table(spark, rows), block_shingles=6_000)
    sizes = {bytes(row.set_key): row.n_shingles for row in members.collect()}
    actual = Counter(
        tuple(sorted(sizes[bytes(key)] for key in link)) for link in links.collect()
    )
    assert actual == Counter(
        (len(a), len(b)) for a, b in brute_force_clusters(rows, SimilarityConfig())[0]
    )


def test_link_counts_include_duplicates_but_not_transitive_matches(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "D c b a"),
        (3, "a b c d e"),
        (4, "a b c d e f"),
        (None, "z"),
    ]
    counts_df = find_similar_sets(
        table(spark, rows + [(5, None), (6, "")]), SimilarityConfig(1, 0.8)
    ).link_counts()
    expected = [(1, 3), (1, 3), (2, 3), (3, 4), (4, 1), (None, 0), (5, 0), (6, 0)]
    assert Counter(counts_df.select("doc_id", "n_links").collect()) == Counter(expected)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_full_row(spark):
    rows = [
        (7, "a b c d e"),
        (3, "A b c d"),
        (5, "p q r s t u"),
        (6, "p q r s"),
        (8, None),
        (9, ""),
    ]
    docs = table(spark, rows + [(5, "p q r s t u"), (None, "z"), (None, "q p r s")])
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig(1, 0.8))
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows[1:] + [(None, "z")]
    )


def test_empty_table_has_no_groups(spark):
    assert find_similar_groups(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_tables):
    expected = brute_force_clusters(
        read_sample_rows(sample_tables), SimilarityConfig(3, Fraction(9, 10))
    )[1]
    assert (
        Counter(row[:3] for row in jaccard_components(spark, sample_tables).collect())
        == expected
    )
