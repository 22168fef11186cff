"""Test JSON handling against Python's parser. The malformed payloads are synthetic."""

import json
import random

import pytest

from quotelake import schemas
from quotelake.operators.silver import validate_payloads
from quotelake.plans import ingestion
from tests.builders import collect_sorted_rows, table
from tests.comparison import run_sql

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
EDGE_CASE_PAYLOADS = [
    "{}",
    " { } \n",
    '{"price": "1", "price": 2, "b": [1, {"c": null}], "d": "x\\"y\\\\", "e": true}',
    '{"pair": "stray", "Pair": 1.50, "extracted_at": null, "n": {"pair": 1}}',
    '{"pair": 1, "whole": 2.0, "[s]": "[\\"]", "t": "true"}',
    '{"pair": 1, "n": {"k": 1, "k": 2}}',
    '{"pr\\u0069ce": "{", "": "[", "t": "true", "big": 12345678901234567890.123456789}',
    '{"long": "' + "a\\n" * 30_000 + '"}',
    '{"a": 1} x',
    '{"a": 1}]',
    '{"a": 1}, {"seal": "0"}]',
    '{"a": 1}{"b": 2}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "\n, "b": "1"}',
    "{'a': 1}",
    '﻿{"a": 1}',
    '{"pair": 1}',
    "[{}]",
    "null",
    "",
]


def parse_strict_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts(spark):
    rng, fuzzed_payloads = random.Random(0), []
    for _ in range(6000):
        text = rng.choice(EDGE_CASE_PAYLOADS[2:7])
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            inserted = rng.choice(["", *"{}[]\",:\\ \n'0-.e"])
            text = text[:position] + inserted + text[position + rng.randint(0, 2) :]
        fuzzed_payloads.append(text)
    return table(
        spark, [(text,) for text in EDGE_CASE_PAYLOADS + fuzzed_payloads], "text string"
    )


def test_normalization_distinguishes_missing_null_and_invalid_values(spark):
    cases = {
        "{}": (None, None, 0.0),
        '{"price": " 1.5 ", "Price": null}': (None, None, 1.5),
        '{"price": null, "price": 1e3}': (None, None, 1000.0),
        '{"inner": {"price": "x"}}': (None, None, 0.0),
        '{"price": 1, "price": null}': ("null_number", "price", None),
        '{"volume": null, "bid": true}': ("bad_number", "bid", 0.0),
        '{"price": 1e400}': ("bad_number", "price", None),
        '{"price": [1]}': ("bad_number", "price", None),
        '{"price": 1} 2': ("not_json_object", None, None),
    }
    bronze_df = table(
        spark, [(1, 1, "A-B", "path", text) for text in cases], schemas.BRONZE_OBJECTS
    )
    validated_rows = collect_sorted_rows(
        validate_payloads(bronze_df), "payload", "reason", "bad_key", "price"
    )
    assert {row[0]: row[1:] for row in validated_rows} == cases


@pytest.mark.parametrize("source", ["sample_tables", "awkward"])
def test_bronze_contains_valid_responses_with_ingestion_metadata(
    spark, request, source
):
    tables = request.getfixturevalue(source)
    expected = {}
    successful_responses_sql = "FROM ticker_responses SEMI JOIN tracked_pairs USING (pair) WHERE http_status < 400"
    for row in run_sql(successful_responses_sql, tables).to_pylist():
        body = parse_strict_json_object(row["body"])
        pair = row["pair"]
        time = row["extracted_at"]
        if body is not None:
            payload = body | {"pair": pair, "extracted_at": time.isoformat()}
            path = f"ticker/{pair}/{time:%Y/%m/%d}/{pair}_{time:%Y%m%dT%H%M%S}.json"
            ingested = (
                row["run_id"],
                pair,
                time.isoformat(),
                path,
                payload,
                len(payload),
            )
            expected[row["response_id"]] = ingested
    ingested = collect_sorted_rows(ingestion.extract_to_bronze(spark, tables))
    assert [
        (row[0], (*row[1:5], json.loads(row[5]), row[6])) for row in ingested
    ] == sorted(expected.items())
    assert collect_sorted_rows(ingestion.bronze_enrich(spark, tables)) == [
        (*row[:3], *row[4:6]) for row in ingested
    ]
