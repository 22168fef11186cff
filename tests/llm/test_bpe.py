import base64
import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tiktoken

from quotelake.llm.bpe import SPLIT_PATTERN, BytePairCodec
from quotelake.llm.queries import bpe_round_trip, default_codec
from tests.llm.corpora import edge_case_rows, read_sample_rows, table


def rank_file_path(name="byte_bpe_50k"):
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(4)
    fragments = [
        *"aeht'sld01 \t\n\r\x0b\x00\x1c\x85\xa0 ▁é中😀=-.",
        "<unk>",
        "<empty>",
        "<|endoftext|>",
        "'LL",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        "a" * 20_001,
        "=" * 777,
        " " * 500 + "x",
        "9" * 301,
        "".join(map(chr, range(0x800))),
    ]
    tokens = (
        base64.b64decode(line.split()[0])
        for line in rank_file_path(name).read_bytes().splitlines()
    )
    texts.append("\n".join(token.decode(errors="ignore") for token in tokens))
    rows = list(enumerate(texts)) + edge_case_rows()
    encode = tiktoken_encoder(rank_file_path(name))
    codec = BytePairCodec.from_rank_file(rank_file_path(name))
    result = codec.decode(codec.encode(table(spark, rows))).collect()
    actual = Counter(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in result
    )
    expected = Counter(
        (doc_id, tuple(encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert [row[0] for row in (actual - expected) + (expected - actual)] == []


def test_invalid_token_ids_decode_to_null(spark):
    rows = [
        (1, [64, 65]),
        (2, None),
        (3, [64, None]),
        (4, [-1]),
        (5, [50_256]),
        (6, []),
        (7, [127]),
    ]
    decoded = default_codec().decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    assert [row.decoded for row in sorted(decoded.collect())] == [
        b"ab",
        None,
        None,
        None,
        None,
        b"",
        b"\xc3",
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, {bytes([byte]): 2 * byte for byte in range(256)}]
)
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        BytePairCodec(ranks)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    codec = default_codec()
    assert codec.decode(codec.encode(table(spark, rows))).collect() == [
        (1, [], b"")
    ] * len(rows)


def test_query_digests_match_tiktoken(spark, sample_tables):
    encode = tiktoken_encoder(rank_file_path())
    expected = set()
    for doc_id, text in read_sample_rows(sample_tables):
        ids = encode(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.add((doc_id, len(ids), *digests))
    assert {
        tuple(row) for row in bpe_round_trip(spark, sample_tables).collect()
    } == expected
