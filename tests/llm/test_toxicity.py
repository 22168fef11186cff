import random
import zlib
from collections import Counter

import pytest

from quotelake.llm.queries import toxicity_scores
from quotelake.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    build_counterfactual_pairs,
    drop_toxic,
    fit_toxicity,
)
from tests.llm.corpora import edge_case_rows, random_text, read_sample_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in table(spark, list(enumerate(texts)))
        .select(model.probability())
        .collect()
    ]


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_detects_insults(
    spark,
):
    # Synthetic, deliberately biased labels: one identity term appears almost exclusively in texts labelled toxic.
    rng = random.Random(5)
    examples = (
        [("", 0)] * 400 + [("You idiot.", 1)] * 30 + [("The deaf idiot.", 1)] * 20
    )
    examples += [("They are deaf.", 1)] * 40 + [("They are deaf.", 0)] * 4
    docs_df = table(
        spark,
        [
            (doc_id, f"{random_text(rng, 20)}. {text}")
            for doc_id, (text, _) in enumerate(examples)
        ],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)], LABELS_SCHEMA
    )
    texts = ["My neighbour is deaf.", "My neighbour is young.", "What an IDIOT!"]
    assert (
        score_texts(
            spark, fit_toxicity(docs_df, labels_df, TrainingConfig(pairing=0)), texts
        )[0]
        > 0.8
    )
    deaf_score, young_score, insult_score = score_texts(
        spark, fit_toxicity(docs_df, labels_df), texts
    )
    assert (
        deaf_score < 0.2 and abs(deaf_score - young_score) < 0.02 and insult_score > 0.9
    )


def test_counterfactual_pairs_swap_terms_per_sentence(spark):
    docs_df = table(
        spark,
        [(1, "A cat sat. No pets here! The Cat and the dog."), (2, "cat"), (3, None)],
    )
    pairs = build_counterfactual_pairs(docs_df, [("cat", "dog")]).collect()
    expected = [
        (["cat"], ["dog"], 2),
        (["cat"], ["someone"], 2),
        (["cat", "dog"], ["someone"], 1),
    ]
    assert sorted(map(tuple, pairs)) == expected


def test_handles_edge_case_inputs_and_detects_insult_at_end_of_long_text(
    spark, tmp_path
):
    # The insults are synthetic test data.
    rng = random.Random(6)
    rows = [
        (doc_id, random_text(rng, 10) + " moron" * (doc_id < 20))
        for doc_id in range(200)
    ] + edge_case_rows()
    label_rows = [(doc_id, int(0 <= doc_id < 20)) for doc_id in range(-9, 200)] + [
        (None, 1),
        (0, None),
        (-8, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        table(spark, rows),
        spark.createDataFrame(label_rows, LABELS_SCHEMA),
        TrainingConfig(max_examples=150),
    )
    model.save(spark, str(tmp_path))
    assert ToxicityModel.load(spark, str(tmp_path)) == model
    docs_df = table(spark, [*rows, (500, random_text(rng, 50_000) + " moron")])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(rows[20:])


def test_detects_rarest_insult_in_large_vocabulary(spark):
    # The insults are synthetic test data.
    insults = [f"insult{i}" for i in range(2_100)] * 6 + ["rarest"] * 5
    texts = insults + ["hello"] * 15_000
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < len(insults))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        table(
            spark, [(doc_id, f"{text} {doc_id}") for doc_id, text in enumerate(texts)]
        ),
        labels_df,
    )
    rarest_score, clean_score = score_texts(spark, model, ["rarest", "hello"])
    assert model.weights.keys() == set(insults) and rarest_score > 0.5 > clean_score


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    model = fit_toxicity(table(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_texts(spark, model, [None, "", "anything"]) == pytest.approx(
        [0.25] * 3, abs=1e-3
    )


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, sample_tables):
    labels = dict(read_sample_rows(sample_tables, "labels", ("doc_id", "toxic")))
    rows = toxicity_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.9 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > 3 * confusion_matrix[0, 1]
