"""A toxicity classifier regularized against identity-term bias.

Some groups appear mostly in abusive training examples, so a plain classifier learns to flag their names.
Here each labelled sentence with an identity term is paired with copies in which the term is swapped,
and training penalizes the squared difference in log-odds (counterfactual logit pairing; Garg et al.,
2019). The model is a sparse logistic regression on binary bag-of-words features. Spark prepares the
examples and scores the corpus; only the small fit runs in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    try_element_at,
    xxhash64,
)

from quotelake.functions.columns import (
    ColumnOrName,
    prevent_filter_pushdown,
    complex_literal,
)
from quotelake.llm.logistic import SparseMatrix, fit_paired_logistic
from quotelake.llm.text import select_id_and_text, null_to_empty
from quotelake.llm.workspace import workspace
from quotelake.models.saved import JsonPersistenceMixin

# Single-word identity terms by category. Each term is swapped with the others in its category.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Every term is also swapped with this word; otherwise a whole category could share the same high weight.
_NEUTRAL_TERM = "someone"
_TERM = r"[\p{L}\p{M}\p{N}]+"
_SENTENCE_BREAK = r"[.!?\n]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Up to ``max_examples`` labelled documents are sampled by hash, which bounds the data collected to the
    driver. Every predictive word is a candidate feature, and the L1 penalty selects among them. ``pairing``
    weights the counterfactual penalty relative to the per-example loss; 0 disables it. A higher
    ``sparsity`` requires more evidence before a word gets a nonzero weight.
    """

    max_examples: int = 30_000
    pairing: float = 1.0
    sparsity: float = 0.85
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel(JsonPersistenceMixin):
    """Logistic model: a text's log-odds are the intercept plus the weights of its distinct words."""

    intercept: float
    weights: dict[str, float]

    def probability(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the whole text is toxic. Null or empty text uses only the intercept."""
        log_odds = lit(self.intercept)
        if self.weights:
            vocabulary_array = _string_array_literal(self.weights)
            weight_map = complex_literal(self.weights, "map<string, double>")
            matched_words = array_intersect(_tokenize(text), vocabulary_array)
            log_odds = aggregate(
                sort_array(matched_words),
                log_odds,
                lambda acc, word: acc + weight_map[word],
            )
        return 1 / (1 + exp(-log_odds))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents listed in ``labels`` (doc_id, toxic 0 or 1), using only text features.

    Label rows with a null are ignored. Identical texts are deduplicated, and conflicting labels are averaged.
    If a doc_id has several texts, the one that sorts first is used. With no examples, every text scores 0.25.
    """
    with workspace(docs.sparkSession, "toxicity") as store:
        examples = store(_sample_examples(docs, labels, config.max_examples))
        identity_words = [
            term for category in config.identity_terms for term in category
        ]
        vocabulary = sorted(
            {*_select_predictive_words(examples), *identity_words, _NEUTRAL_TERM}
        )
        vocabulary_array = _string_array_literal(vocabulary)
        train_data = examples.select(
            "label",
            array_intersect(_tokenize("text"), vocabulary_array).alias("words"),
            "key",
        )
        train_data = train_data.toArrow().sort_by("key")
        pairs = build_counterfactual_pairs(examples, config.identity_terms)
        pairs = (
            pairs.orderBy(desc("count"), "lost", "gained")
            .limit(config.max_examples)
            .toArrow()
        )
    feature_names = pa.array(vocabulary)
    counts = pairs["count"].to_numpy()
    intercept, weights = fit_paired_logistic(
        SparseMatrix.of(train_data["words"], feature_names),
        train_data["label"].to_numpy(),
        SparseMatrix.of(pairs["lost"], feature_names).minus(
            SparseMatrix.of(pairs["gained"], feature_names)
        ),
        config.pairing * len(train_data) * counts / max(counts.sum(), 1),
        config.sparsity,
    )
    return ToxicityModel(
        intercept, {word: weight for word, weight in zip(vocabulary, weights) if weight}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity probability is below the threshold, preserving all columns."""
    return docs.where(model.probability() < threshold)


def build_counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Swap the identity terms in each sentence of ``text``, and count pairs by the words removed and added.

    The model is linear, so a pair's difference in log-odds depends only on these words.
    """
    swaps = [
        {
            term: category[(i + shift) % len(category)]
            for category in identity_terms
            for i, term in enumerate(category)
        }
        for shift in range(1, max(map(len, identity_terms), default=0))
    ]
    swaps.append(
        {term: _NEUTRAL_TERM for category in identity_terms for term in category}
    )
    identity_words = _string_array_literal(swaps[-1])
    identity_examples = examples.where(
        arrays_overlap(_tokenize("text"), identity_words)
    )
    sentences = identity_examples.select(
        explode(split("text", _SENTENCE_BREAK)).alias("text")
    )
    sentences = sentences.select(
        prevent_filter_pushdown(_tokenize("text")).alias("before")
    )
    swap = explode(complex_literal(swaps, "array<map<string, string>>"))
    pairs = sentences.where(arrays_overlap("before", identity_words)).withColumn(
        "swap", swap
    )
    swapped_words = transform(
        "before", lambda word: coalesce(try_element_at("swap", word), word)
    )
    removed = array_except("before", swapped_words)
    added = array_except(swapped_words, "before")
    diff_counts = pairs.groupBy(
        sort_array(removed).alias("lost"), sort_array(added).alias("gained")
    ).count()
    return diff_counts.where(size("lost") > 0)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` rows (key, text, label)."""
    doc_labels = labels.select(
        "doc_id", col("toxic").cast("double").alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return deduplicated.groupBy("text").agg(
        avg("label").alias("label"), F.min("doc_id").alias("key")
    )


def _select_predictive_words(examples: DataFrame) -> list[str]:
    """Return the words whose documents have a toxicity rate significantly above the base rate, by z-score."""
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    occurrences = examples.select(
        "label", explode(array_distinct(_tokenize("text"))).alias("word")
    )
    excess = F.sum(col("label") - base_rate) / sqrt(count("*"))
    word_stats = occurrences.groupBy("word").agg(
        F.round(excess, 9).alias("excess"), F.sum("label").alias("n_toxic")
    )
    predictive = word_stats.where(
        (col("n_toxic") > 1)
        & (col("excess") > 2 * (base_rate * (1 - base_rate)) ** 0.5)
    )
    return [row.word for row in predictive.select("word").collect()]


def _tokenize(text: ColumnOrName) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(_TERM), 0)


def _string_array_literal(values: Iterable[str]) -> Column:
    return complex_literal(list(values), "array<string>")
