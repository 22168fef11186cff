"""Synthetic edge-case source tables that satisfy only the guarantees of the schemas."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

from quotelake.sources.inputs import INPUT_SCHEMAS, table_path
from tests.builders import arrow_table, at

HOT_PAIR = "KORV-DALT"
POLLED_PAIRS = [
    HOT_PAIR,
    "DALT-DALC",
    "DALC-RUMA",
    "ELVU-KORV",
    "ELVU-DALT",
    "KORV-DALC",
    "FLAT-DALT",
]
EDGE_CASE_PAIRS = [
    "KORV-DALT ",
    "korv-dalt",
    "",
    "A-A",
    "DALT-RUMA",
    "RUMA-DALT",
    "-DALT",
    "A/b=c%41+-DALC",
]
EDGE_CASE_PAIRS += ["NOHYPHEN", "A-B-C", "\U0001f4c8" * 20, "Ａ-\U0001f4c8", "F.X-RUMA"]
TOO_LONG_PAIR = "W" * 21
EXTREME_PRICES = [
    "0",
    "-1",
    "-2",
    "0.00000001",
    "999999999999.99999999",
    "0.995",
    "1.005",
    "1.5",
    "1",
]
DOUBLES = [
    0.0,
    -1.5,
    1.000000005,
    1e-9,
    1e-8,
    999999999999.9999,
    1e12,
    -1e12,
    math.nan,
    math.inf,
]
BAD_TIMES = [
    None,
    "",
    "2025-12-27",
    "2025-02-30T00:00:00Z",
    "2025-12-27 00:00:00",
    "later",
]
BAD_VALUES = [
    None,
    "",
    "7,25",
    "3d",
    "nan",
    True,
    [1],
    {"a": 1},
    "1e999",
    " 2.5 ",
    "1e12",
    -3,
]
BAD_BODIES = [
    "",
    "null",
    "[{}]",
    "17",
    '{"price": "1',
    "{'price': 1}",
    "<html>",
    "{} x",
    "{}",
]


def write(output_dir, tables: dict[str, list[tuple]]) -> str:
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(output_dir, name)
        )
    return str(output_dir)


def build(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    bronze_rows = _generate_bronze_objects(rng)
    silver_rows = _generate_silver_quotes(rng)
    entries = [(row[1], "bronze", row[2], row[3]) for row in bronze_rows]
    entries += [(row[1], "silver", row[3], row[2]) for row in silver_rows]
    entries = [entry for entry in rng.choices(entries, k=2000) if entry[0] != 2]
    entries += [
        (1, "gold", HOT_PAIR, "x"),
        (50, "bronze", HOT_PAIR, ""),
        (1, "silver", "UNSEEN", " "),
    ]
    return {
        "tracked_pairs": [
            (pair,)
            for pair in [
                *POLLED_PAIRS[:-1],
                *EDGE_CASE_PAIRS[1:],
                HOT_PAIR,
                TOO_LONG_PAIR,
                "UNSEEN",
            ]
        ],
        "ticker_responses": _generate_responses(rng),
        "bronze_objects": bronze_rows,
        "silver_quotes": silver_rows,
        "stage_manifests": entries,
        "quote_history": _generate_history(rng),
        "current_quotes": _generate_current_quotes(rng),
    }


def _maybe_replace(rng, default, alternatives, probability=0.1):
    return rng.choice(alternatives) if rng.random() < probability else default


def _pair(rng) -> str:
    return _maybe_replace(
        rng, HOT_PAIR, [*POLLED_PAIRS, *EDGE_CASE_PAIRS, TOO_LONG_PAIR], 0.6
    )


def _random_timestamp(rng):
    """Return a timestamp on a five-minute grid, with occasional microsecond jitter, to cover ties and boundaries."""
    return at(5 * rng.randrange(1150)) + timedelta(
        microseconds=_maybe_replace(rng, 0, [-1, 1], 0.2)
    )


def _random_timestamp_string(rng) -> str | None:
    timestamp = _random_timestamp(rng)
    representations = [
        timestamp.isoformat(),
        timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        timestamp.replace(tzinfo=None).isoformat(),
        f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}999Z",
    ]
    return _maybe_replace(rng, rng.choice(representations), BAD_TIMES, 0.04)


def _random_body(rng) -> str:
    numeric_fields = ("price", "bid", "ask", "volume")
    fields = {
        key: _maybe_replace(rng, f"{rng.uniform(0, 3):.9f}", BAD_VALUES, 0.05)
        for key in numeric_fields
    }
    fields |= {
        "trade_id": _maybe_replace(rng, 7, ["8", None, "x", 2**63, 1.5], 0.3),
        "time": _random_timestamp_string(rng),
        "extracted_at": _random_timestamp_string(rng),
        "pair": "OTHER",
        "Price": rng.choice([1, "two\nlines", {"price": None}, [False], None, True]),
    }
    payload = {key: value for key, value in fields.items() if rng.random() > 0.05}
    return _maybe_replace(
        rng, json.dumps(payload, indent=rng.choice([None, 1])), BAD_BODIES
    )


def _path(rng, pair: str, extension: str) -> str:
    default_path = (
        f"ticker/{pair}/2025/12/{rng.choice([27, 28])}/{rng.randrange(60)}{extension}"
    )
    return _maybe_replace(
        rng,
        default_path,
        ["", "plain", f"ticker/{pair}/2025/02/30/x", "ticker/A-A/2025/12/27/x.y/z"],
    )


def _generate_responses(rng) -> list[tuple]:
    rows = []
    for i in range(-100, 400):
        status = _maybe_replace(rng, 200, [None, 302, 399, 400, 429, 503], 0.6)
        body = _maybe_replace(rng, _random_body(rng), [None], 0.03)
        attempt = rng.randint(1, 3)
        elapsed = rng.randrange(10_000)
        rows.append(
            (
                i * 3,
                i // 10,
                _pair(rng),
                attempt,
                _random_timestamp(rng),
                status,
                elapsed,
                body,
            )
        )
    return rows + rng.choices(rows, k=50) + [rows[0]] * 200


def _generate_bronze_objects(rng) -> list[tuple]:
    pairs = [_pair(rng) for _ in range(500)]
    return [
        (2**60 + i, i // 100, pair, _path(rng, pair, ".json"), _random_body(rng))
        for i, pair in enumerate(pairs)
    ]


def _generate_silver_quotes(rng) -> list[tuple]:
    rows = []
    for i in rng.sample(range(-500, 1500), 800):
        pair = _pair(rng)
        amounts = [
            _maybe_replace(rng, round(rng.uniform(0.5, 3), 9), DOUBLES, 0.05)
            for _ in range(4)
        ]
        trade_id = _maybe_replace(rng, rng.randrange(-2, 200), [None])
        source_fields = (i // 8, _path(rng, pair, ".parquet"), pair)
        load_seq = i * 6 * 10**15  # spans more than half of the 64-bit range
        rows.append(
            (
                load_seq,
                *source_fields,
                *amounts,
                trade_id,
                _random_timestamp_string(rng),
                _random_timestamp_string(rng),
            )
        )
    return rows


def _generate_history(rng) -> list[tuple]:
    observations = []
    for pair in POLLED_PAIRS:
        price = 1.0
        poll_times = [at(15 * slot) for slot in range(380) if rng.random() > 0.04]
        for timestamp in sorted(
            poll_times
            + [_random_timestamp(rng) for _ in range(1500 if pair == HOT_PAIR else 20)]
        ):
            if pair != "FLAT-DALT" and rng.random() > 0.25:
                price = price**0.8 * math.exp(
                    rng.gauss(0, _maybe_replace(rng, 0.003, [0.04], 0.02))
                )
            price_str = _maybe_replace(
                rng,
                f"{price:.4f}",
                EXTREME_PRICES,
                0.0 if pair == "FLAT-DALT" else 0.02,
            )
            volume = _maybe_replace(rng, Decimal(5), [None, Decimal(10)])
            observations.append((pair, Decimal(price_str), volume, timestamp))
    for pair in EDGE_CASE_PAIRS:
        for _ in range(rng.choice([1, 2, 4, 30])):
            volume = rng.choice([None, *map(Decimal, EXTREME_PRICES)])
            observations.append(
                (
                    pair,
                    Decimal(rng.choice(EXTREME_PRICES)),
                    volume,
                    _random_timestamp(rng),
                )
            )
    observations += [(HOT_PAIR, Decimal("1.01"), None, at(1440))] * 1500
    loads = [
        (row, row[3] + timedelta(minutes=_maybe_replace(rng, 1, [-2, 15, 16, 2000])))
        for row in observations
    ]
    loads.sort(
        key=lambda load: load[1]
        + timedelta(minutes=_maybe_replace(rng, 0, [3000], 0.02))
    )
    rows = [(7 * i - 1000, *row, loaded_at) for i, (row, loaded_at) in enumerate(loads)]
    return rng.sample(rows, len(rows))


def _generate_current_quotes(rng) -> list[tuple]:
    rows = []
    for pair in [*POLLED_PAIRS[:-1], *EDGE_CASE_PAIRS, "ONLY-CURRENT"]:
        price = Decimal(
            _maybe_replace(rng, f"{rng.uniform(0.5, 2):.4f}", EXTREME_PRICES)
        )
        bid, ask, volume = (
            _maybe_replace(rng, price, [None, Decimal(0), Decimal(-1)], 0.4)
            for _ in range(3)
        )
        rows.append(
            (
                pair,
                price,
                bid,
                ask,
                volume,
                _maybe_replace(rng, at(0), [None]),
                _random_timestamp(rng),
            )
        )
    return rows
