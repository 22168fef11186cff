"""Tests for column expressions on hand-picked values. The malformed strings are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from quotelake.functions import clock, naming, numbers
from quotelake.functions.columns import floor_div
from quotelake.schemas import PRICE_TYPE
from tests.builders import table

MAX_AMOUNT = Decimal("999999999999.99999999")
amounts = st.integers(0, 20).flatmap(
    lambda digits: st.integers(1 - 10**digits, 10**digits - 1)
)
amounts = amounts.map(lambda unscaled: Decimal(unscaled).scaleb(-8))


def evaluate(spark, expression, rows, schema):
    return (
        table(spark, list(rows), schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def check(spark, column_fn, data_type, cases: dict):
    results = evaluate(
        spark, column_fn("x"), [(value,) for value in cases], f"x {data_type}"
    )
    assert dict(zip(cases, results)) == cases


def changes(spark, prices):
    return evaluate(
        spark,
        numbers.pct_change("new", "old"),
        prices,
        f"old {PRICE_TYPE}, new {PRICE_TYPE}",
    )


def test_pct_change_rounds_once_and_away_from_zero(spark):
    cases = [
        ("1.28", "1.29", "0.7813"),
        ("1.28", "0.33", "-74.2188"),
        ("200", "199.9999", "-0.0001"),
        ("60000.00000001", "60000.03000001", "0.0000"),
        ("-2", "-1", "-50"),
        ("-2", "-3", "50"),
        ("150", "0", "-100"),
        ("0.01", "100.01", "1000000"),
        ("0.00000001", MAX_AMOUNT, "9999999999999999999800"),
        ("0.00000001", -MAX_AMOUNT, "-10000000000000000000000"),
    ]
    prices = [(Decimal(old), Decimal(new)) for old, new, _ in cases]
    assert changes(spark, prices) == [Decimal(change) for _, _, change in cases]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(amounts, amounts), min_size=100, max_size=200))
def test_pct_change_matches_rational_arithmetic(spark, prices):
    for (old, new), change in zip(prices, changes(spark, prices)):
        if old == 0:
            assert change is None
        else:
            scaled_change = (Fraction(new) - Fraction(old)) / Fraction(old) * 1_000_000
            rounded_magnitude = int(abs(scaled_change) + Fraction(1, 2))
            assert Fraction(change) * 10_000 == (
                rounded_magnitude if scaled_change > 0 else -rounded_magnitude
            )


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    valid_cases = {
        "1.5": 1.5,
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "-2.": -2.0,
        "1E3": 1000.0,
        "1e-400": 0.0,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "1,5",
        "1d",
        "0x1p3",
        "nan",
        "Infinity",
        "1_000",
        "1e999",
        "1\n",
        "١",
        None,
    ]
    check(
        spark,
        numbers.parse_number,
        "string",
        valid_cases | dict.fromkeys([*invalid_inputs, "9" * 50_000 + "x"]),
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid_cases = {"7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    check(
        spark,
        numbers.parse_integer,
        "string",
        valid_cases | dict.fromkeys([str(2**63), "7.0", "1e3", ""]),
    )


def test_floor_division_rounds_down(spark):
    cases = {59: 0, 60: 1, -1: -1, -60: -1, 2**62 + 1: (2**62 + 1) // 60}
    check(spark, lambda x: floor_div(x, 60), "bigint", cases)


def test_iso_timestamps_are_parsed_strictly(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid_cases = {
        "2024-02-29T12:00:00": noon,
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29T17:30:00+05:30": noon,
        "2024-02-29T09:00:00.0-03:00": noon,
        "2024-02-29T12:00:00.123456999999Z": noon.replace(microsecond=123456),
    }
    invalid_inputs = [
        "",
        "2024-02-29",
        "2025-02-29T12:00:00",
        "2024-02-29 12:00:00",
        "2024-02-29T24:00:00",
    ]
    invalid_inputs += [
        "2024-02-29T12:00:60",
        "2024-02-29T12:00:00UTC",
        "2024-02-29T12:00:00Z\n",
        "2024-02-29T12:00",
    ]
    invalid_inputs += [
        "2024-02-29T12:00:00.",
        "2024-02-29T12:00:00+0530",
        "0000-01-01T00:00:00",
        None,
    ]
    check(spark, clock.parse_iso, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_calendar_functions_use_utc(spark):
    # The last timestamp does not exist as a wall-clock time in the session time zone (DST gap).
    timestamps = [
        datetime(2026, 1, 1, 0, 15, 0, 250, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2026, 3, 8, 2, 30, tzinfo=UTC),
    ]
    hour_starts = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    check(
        spark, clock.format_iso, "timestamp", {ts: ts.isoformat() for ts in timestamps}
    )
    check(spark, clock.utc_date, "timestamp", {ts: ts.date() for ts in timestamps})
    check(spark, clock.hour_start, "timestamp", hour_starts)


def test_bronze_path_includes_pair_and_second_precision_timestamp(spark):
    rows = [("A.B-C", datetime(2026, 8, 1, 0, 15, 7, 999999, tzinfo=UTC))]
    paths = evaluate(
        spark, naming.bronze_path("pair", "t", "raw"), rows, "pair string, t timestamp"
    )
    assert paths == ["raw/A.B-C/2026/08/01/A.B-C_20260801T001507.json"]


def test_silver_path_replaces_suffix_after_last_dot(spark):
    cases = {
        "a/b.json": "a/b.parquet",
        "a.b.c": "a.b.parquet",
        "a": "a.parquet",
        "a.b/c": "a.parquet",
    }
    check(spark, naming.silver_path, "string", cases)


def test_extract_path_date_requires_matching_pair_and_valid_date(spark):
    suffixes = [
        "A.*/2024/02/29/x",
        "A.*/2025/02/29/x",
        "ABC/2024/02/29/x",
        "A.*/2024/02/29",
    ]
    paths = [f"ticker/{suffix}" for suffix in suffixes]
    rows = [(path, "A.*") for path in paths]
    dates = evaluate(
        spark,
        naming.extract_path_date("path", "pair"),
        rows,
        "path string, pair string",
    )
    assert dates == [date(2024, 2, 29), None, None, None]
