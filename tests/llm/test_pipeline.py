import hashlib
import random
from collections import Counter

from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from quotelake.runtime import materialize
from tests.llm.corpora import edited, edge_case_rows, random_text, table, write_tables


def write_source_tables(spark, output_dir, rows, toxic_ids=()):
    metadata_columns = {
        "lang": lit("en"),
        "source": (col("doc_id") % 3).cast("string"),
        "n_chars": length("text"),
    }
    docs = (
        table(spark, rows)
        .withColumns(metadata_columns)
        .withColumn("n_chars", col("n_chars").cast("long"))
    )
    labels = docs.select(
        "doc_id", col("doc_id").isin(*toxic_ids).cast("int").alias("toxic")
    )
    return write_tables(
        output_dir, documents=docs, labels=labels.where("doc_id % 4 != 0")
    )


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    # The toxic texts are synthetic test data.
    rng = random.Random(11)
    clean = [(doc_id, random_text(rng, 100)) for doc_id in range(100)]
    passage = random_text(rng, 51)
    toxic = [(doc_id, random_text(rng, 50) + " idiot") for doc_id in range(100, 130)]
    duplicates = [(200, clean[0][1]), (201, edited(rng, clean[1][1], 1))]
    templates = [
        (300, random_text(rng, 40) + "<{}>"),
        (301, random_text(rng, 40) + "[{}]"),
    ]
    with_passage, without_passage = (
        [(doc_id, template.format(content)) for doc_id, template in templates]
        for content in (passage, "")
    )
    tables_dir = write_source_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + with_passage + edge_case_rows(),
        range(100, 130),
    )
    docs = input_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, tables_dir))
        results.append(docs.collect())

    non_toxic, deduplicated, passages_removed, mixed = (
        Counter(row[:2] for row in rows) for rows in results[:4]
    )
    unique_edge_cases = [row for row in set(edge_case_rows()) if row != (-4, "One")]
    assert non_toxic == Counter(clean + duplicates + with_passage + edge_case_rows())
    assert deduplicated == Counter(clean + with_passage + unique_edge_cases)
    assert passages_removed == Counter(clean + without_passage + unique_edge_cases)
    assert all(row.n_chars == len(row.text) for row in results[2] if row.text)
    assert mixed.keys() <= passages_removed.keys() and max(mixed.values()) == 2
    digests = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixed.elements()
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in results[4]) == digests


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(
    spark, tmp_path
):
    rng = random.Random(12)
    over_limit, at_limit, unique_passage = (
        " ".join(rng.choices("abcdefgé", k=n_words)) for n_words in (51, 50, 70)
    )
    unchanged_rows = [
        (3, f"five {at_limit} six"),
        (4, f"seven {at_limit} eight"),
        (5, unique_passage),
        (6, None),
    ]
    unchanged_rows += [(doc_id, "x y z " * 10) for doc_id in range(7, 11)]
    docs = table(
        spark,
        [
            (0, f"öne {over_limit} two"),
            (1, f"three\n{over_limit}\nfour"),
            (2, over_limit),
            *unchanged_rows,
        ],
    )
    result = corpus_pipeline.remove_repeated_passages(
        spark, docs.coalesce(1), str(tmp_path)
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        (0, "öne  two"),
        (1, "three\n\nfour"),
        *unchanged_rows,
    ]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_source_tables(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
        and result.isEmpty()
    )
