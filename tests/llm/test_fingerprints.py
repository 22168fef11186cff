import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from quotelake.llm.fingerprints import (
    N_LANES,
    combine,
    delete,
    fingerprint,
    from_hex,
    insert_paragraphs,
    fingerprint_similarity,
    to_hex,
)
from quotelake.llm.queries import multiset_fingerprints
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    read_sample_rows,
    table,
    write_tables,
)

PARAGRAPHS = [random_text(random.Random(seed), 8) for seed in range(40)]


def of(paragraphs):
    return fingerprint(lit("\n".join(paragraphs)))


def values(spark, *columns):
    return (
        spark.range(1)
        .select(*(column.alias(str(i)) for i, column in enumerate(columns)))
        .first()
    )


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = [
        "a\nb\nb",
        "b\n\n \na\nb\n",
        "a\nb",
        "a\na\nb",
        "a b b",
        "A\nb\nb",
        None,
        "",
        " \n\t",
    ]
    actual = [
        tuple(row[0])
        for row in table(spark, list(enumerate(texts))).select(fingerprint()).collect()
    ]
    assert [actual.index(value) for value in actual] == [0, 0, 2, 3, 4, 5, 6, 6, 6]
    assert actual[6] == (0,) * N_LANES


def test_insert_and_delete_match_full_rehash_despite_lane_overflow(spark):
    base = PARAGRAPHS[:5]
    added = PARAGRAPHS[3:6] * 400
    combined = of(base + added)
    added_text = lit("\n".join(added))
    assert all(
        values(
            spark,
            insert_paragraphs(of(base), added_text) == combined,
            delete(from_hex(to_hex(combined)), added_text) == of(base),
        )
    )


def test_group_fingerprint_matches_concatenated_texts(spark):
    docs = table(spark, [(1, "a\nb"), (1, "c"), (1, None), (2, "c\nb\na")]).withColumn(
        "fingerprint", fingerprint()
    )
    assert [row.fingerprint for row in combine(docs, "doc_id").collect()] == list(
        values(spark, of("abc"))
    ) * 2


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    texts = [
        "\n".join(PARAGRAPHS[offset : offset + 20]) for offset in (0, 5, 10, 20, 40)
    ]
    pairs = table(spark, list(enumerate(texts))).select(
        fingerprint().alias("a"), of(PARAGRAPHS[:20]).alias("b")
    )
    actual = [
        row[0] for row in pairs.select(fingerprint_similarity("a", "b")).collect()
    ]
    assert actual == pytest.approx([1, 0.75, 0.5, 0, 0], abs=0.15) and (
        actual[0],
        actual[-1],
    ) == (1, 0)


@pytest.mark.parametrize("kind", ["sample and odd", "one", "none"])
def test_query_replaces_suffix_with_prefix_of_next_document(
    spark, sample_tables, tmp_path, kind
):
    rows = {
        "sample and odd": read_sample_rows(sample_tables) + edge_case_rows(),
        "one": [(1, "abcdéfgh")],
        "none": [],
    }[kind]
    sorted_rows = sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is not None, row),
    )
    expected = Counter()
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited_text = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        expected[
            doc_id, len(text), hashlib.sha256(edited_text.encode()).hexdigest()
        ] += 1
    result = multiset_fingerprints(
        spark, write_tables(tmp_path, documents=table(spark, rows))
    ).collect()
    assert Counter(row[:3] for row in result) == expected
    assert all(0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1 for row in result)
    assert sum(row.near_edited > row.near_next for row in result) >= 0.9 * (
        len(rows) - 1
    )
