"""Predefined corpus queries. Each takes a SparkSession and a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    left,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from quotelake.functions.columns import prevent_filter_pushdown
from quotelake.llm.bpe import BytePairCodec
from quotelake.llm.fingerprints import fingerprint, fingerprint_similarity, to_hex
from quotelake.llm.jaccard import find_similar_groups
from quotelake.llm.language_model import score_documents
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.mixing import MixConfig, plan_mix
from quotelake.llm.ordering import with_circular_lead
from quotelake.llm.quality import (
    BASE_POLICY,
    STANDARD_POLICY,
    apply_policy,
    evaluate_rules,
)
from quotelake.llm.repeats import (
    find_repeats,
    remaining_bytes,
    text_key,
    with_repeated_spans,
)
from quotelake.llm.shingles import SimilarityConfig
from quotelake.llm.text import assign_fold, select_id_and_text
from quotelake.llm.toxicity import fit_toxicity
from quotelake.sources.files import Folder
from quotelake.sources.inputs import table_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
SMALL_BYTES_PER_CORE = 8 << 20
# By convention, a repeated passage counts as copied if it exceeds 50 words or the equivalent in bytes.
REPEAT_WORDS = 51
REPEAT_BYTES = 250


def read_corpus(
    spark: SparkSession, tables_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a source table.

    Small tables with few files are repartitioned across all cores because text processing is expensive.
    """
    path = table_path(tables_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    is_small = (
        len(df.inputFiles()) < n_cores
        and Folder(spark, path).size() < n_cores * SMALL_BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token byte-level BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_rank_file(
        os.path.join(directory, "byte_bpe_50k.tiktoken")
    )


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.9 on three-word shingles."""
    return find_similar_groups(
        read_corpus(spark, tables_dir), SimilarityConfig(3, Fraction(9, 10))
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one fifth of the labels for evaluation."""
    docs = read_corpus(spark, tables_dir)
    model = fit_toxicity(
        docs, read_corpus(spark, tables_dir, "labels").where(assign_fold() != 0)
    )
    held_out = assign_fold().eqNullSafe(0).alias("held_out")
    scores = select_id_and_text(docs).select(
        "doc_id", held_out, model.probability().alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    return (
        default_codec(tokenizer_dir)
        .round_trip(read_corpus(spark, tables_dir))
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on four fifths of the corpus."""
    scores = score_documents(
        read_corpus(spark, tables_dir), is_training=assign_fold() != 1
    )
    return scores.select(
        "doc_id", assign_fold().eqNullSafe(1).alias("held_out"), *scores.columns[1:]
    )


def multiset_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's fingerprint and its similarity to an edited copy and to the next document.

    The edit replaces the last quarter of the text with the start of the next document in doc_id order.
    """
    docs = select_id_and_text(read_corpus(spark, tables_dir)).withColumn(
        "lanes", fingerprint()
    )
    docs = with_circular_lead(
        docs, "doc_id", struct("text", "lanes"), "next"
    ).withColumn("n_chars", length("text"))
    n_replaced = floor(col("n_chars") / 4).cast("int")
    edited = concat(
        left("text", col("n_chars") - n_replaced), left("next.text", n_replaced)
    )
    docs = docs.withColumn("edited", edited).withColumn(
        "edited_lanes", prevent_filter_pushdown(fingerprint("edited"))
    )
    return docs.select(
        "doc_id",
        col("n_chars").cast("long"),
        sha2("edited", 256).alias("edited_sha256"),
        to_hex("lanes").alias("fingerprint"),
        to_hex("edited_lanes").alias("edited_fingerprint"),
        fingerprint_similarity("lanes", "edited_lanes").alias("near_edited"),
        fingerprint_similarity("lanes", "next.lanes").alias("near_next"),
    )


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document statistics on removing all repeated 400-byte substrings, and on copied passages.

    A passage of just over 50 words is usually under 400 bytes and is not removed. ``n_passage_bytes``
    and ``n_passages`` therefore measure all repeated spans of at least 51 words or 250 bytes.
    """

    def sum_span_lengths(spans: Column) -> Column:
        return aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    docs = select_id_and_text(read_corpus(spark, tables_dir))
    spans = col("repeated_spans")
    dedup_stats = with_repeated_spans(docs, min_bytes=400).select(
        text_key(),
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        sum_span_lengths(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remaining_bytes(col("text"), spans), 256).alias("kept_sha256"),
    )
    passage_stats = find_repeats(docs, REPEAT_BYTES, min_words=REPEAT_WORDS).select(
        "key",
        sum_span_lengths(col("spans")).alias("n_passage_bytes"),
        size("spans").cast("long").alias("n_passages"),
    )
    return (
        dedup_stats.join(passage_stats, "key", "left")
        .drop("key")
        .fillna(0, ["n_passage_bytes", "n_passages"])
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect known licenses that match each document's full text or any of its paragraphs or lines."""
    return scan_licenses(read_corpus(spark, tables_dir))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and results under the base and standard policies."""
    results = apply_policy(
        evaluate_rules(read_corpus(spark, tables_dir)), STANDARD_POLICY
    ).withColumn("base_failed", BASE_POLICY.rejects())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments under the default mix."""
    documents, draws = plan_mix(read_corpus(spark, tables_dir), DEFAULT_MIX_CONFIG)
    draw_stats = draws.groupBy("document").agg(
        F.sum("size").alias("taken"), collect_list("shard").alias("shards")
    )
    return documents.join(draw_stats, "document", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
        concat_ws(" ", sort_array("shards").cast("array<string>")).alias("shards"),
    )
