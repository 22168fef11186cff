import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quotelake.llm.language_model import score_documents
from quotelake.llm.queries import language_model_scores
from tests.llm.corpora import (
    tokenize_lowercase,
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
)

BOUNDARY = b""


class ReferenceModel:
    """Reference n-gram model that implements the recursive smoothing formula directly."""

    def __init__(self, texts, order, prior):
        self.order, self.prior = order, prior
        suffixes = (
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.counts = Counter(suffixes)
        self.histories = Counter()
        for ngram, count in self.counts.items():
            self.histories[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def grams(self, text):
        tokens = [BOUNDARY, *tokenize_lowercase(text), BOUNDARY]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                history_count + 0.5 * (len(self.vocabulary) + 1)
            )
        backoff_weight = self.prior / (self.prior + math.sqrt(history_count))
        return (1 - backoff_weight) * self.counts[ngram] / max(
            history_count, 1
        ) + backoff_weight * self.probability(ngram[1:])

    def row(self, doc_id, text):
        ngrams = self.grams(text)
        base_score, score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        n_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        return doc_id, len(ngrams), n_known, self.histories[()], base_score, score


def assert_scores(result, model, rows):
    def sort_rows(scored_rows):
        return sorted(scored_rows, key=lambda row: (str(row[0]), row[1]))

    actual = result.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(model.row(*row) for row in rows), strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=1e-9)


@pytest.mark.parametrize(
    "history", [(), (BOUNDARY,), (b"a",), (BOUNDARY, b"a"), (b"a", b"b"), (b"z", b"b")]
)
def test_smoothed_probabilities_sum_to_one(history):
    model = ReferenceModel(["a b a b c", "a c", "", "b"], order=3, prior=2.0)
    assert sum(
        model.probability((*history, word)) for word in [*model.vocabulary, b"new"]
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 5])
def test_automaton_matches_reference_across_blocks_and_shards(spark, order):
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(rng, rng.randrange(rng.choice([4, 300])), 6))
        for doc_id in range(120)
    ] + edge_case_rows()
    is_training = col("doc_id") % 2 != 0
    result = score_documents(
        table(spark, rows),
        is_training,
        order,
        2.0,
        block_bytes=2_000,
        shard_tokens=5_000,
    )
    assert_scores(
        result,
        ReferenceModel(
            [text for doc_id, text in rows if doc_id and doc_id % 2], order, 2.0
        ),
        rows,
    )


@pytest.mark.parametrize(
    "rows, is_training",
    [([], True), ([(1, None)], True), ([(1, "a b"), (2, "")], False)],
)
def test_handles_empty_or_null_training_data(spark, rows, is_training):
    model = ReferenceModel([text for _, text in rows if is_training], 3, 50.0)
    assert_scores(score_documents(table(spark, rows), is_training), model, rows)


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_data(
    spark, sample_tables
):
    rows = read_sample_rows(sample_tables)
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    result = language_model_scores(spark, sample_tables)
    assert_scores(result, ReferenceModel(training_texts, 3, 50.0), rows)
    held_out = result.where("held_out").collect()
    assert len(held_out) == len(rows) - len(training_texts)
    assert sum(row.score > row.base_score for row in held_out) > 0.8 * len(held_out)
