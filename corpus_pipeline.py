"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the source table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Nulls,
empty texts, duplicate rows and empty tables are handled as documented in ``quotelake.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size, struct

from quotelake.llm.jaccard import drop_near_duplicates
from quotelake.llm.mixing import mix_sources
from quotelake.llm.queries import (
    DEFAULT_MIX_CONFIG,
    REPEAT_BYTES,
    REPEAT_WORDS,
    default_codec,
    read_corpus,
)
from quotelake.llm.repeats import drop_repeats
from quotelake.llm.toxicity import drop_toxic, fit_toxicity
from quotelake.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled source documents."""
    return drop_toxic(
        docs,
        fit_toxicity(read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and recompute ``n_chars``."""
    deduplicated = drop_repeats(docs, REPEAT_BYTES, min_words=REPEAT_WORDS)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight within each shard. A document sampled twice produces two rows."""
    packed = docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("rest")
    )
    sampled = mix_sources(packed, DEFAULT_MIX_CONFIG).select("text", "rest.*")
    return sampled.select(*(f"`{name}`" for name in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and the SHA-256 digest of the decoded text."""
    return (
        default_codec()
        .round_trip(docs)
        .select(
            "doc_id",
            "token_ids",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
