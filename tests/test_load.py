import math
from decimal import Decimal

import pytest
from quotelake.jobs.hourly import HourlyPrices
from quotelake.operators.dashboard import change_series
from quotelake.operators.gold import to_gold_records, with_history_ids
from quotelake.operators.quality import audit_constraints
from quotelake.sources.gold import Gold
from tests.builders import (
    at,
    history,
    point,
    quote,
    make_quotes_df,
    collect_sorted_rows,
)

CARD_COLUMNS = ("pair", "current_price", "previous_price", "pct_change")

# Maps each pair to its loads as (price, poll minute), expected current price and expected price change row.
SCENARIOS = {
    "first": ([(600, 0)], 600, None),
    "rise": ([(600, 0), (606, 15)], 606, (606, 600, 1)),
    "newest two": ([(1, 0), (200, 15), (198, 30)], 198, (198, 200, -1)),
    "absent price": ([(150, 0), (0, 15)], 0, (0, 150, -100)),
    "zero before": ([(0, 0), (150, 15)], 150, (150, 0, None)),
    "late, second": (
        [(606, 0), (600, 30), (590, 15)],
        590,
        (600, 590, Decimal("1.6949")),
    ),
    "late, oldest": ([(600, 15), (606, 30), (590, 0)], 590, (606, 600, 1)),
    "loaded again": ([(600, 0), (606, 15), (606, 15)], 606, (606, 606, 0)),
    "ties": ([(1, 0), (30, 0), (31, 0)], 31, (31, 30, Decimal("3.3333"))),
    "largest": ([(1, 0), (10_000, 15)], 10_000, (10_000, 1, 999_900)),
    "too large": ([(1, 0), (10_001, 15)], 10_001, (10_001, 1, None)),
}


@pytest.fixture
def gold(spark, tmp_path):
    return Gold(spark, str(tmp_path / "gold"))


def scenario_step_rows(step: int, first_seq: int) -> list[tuple]:
    return [
        quote(first_seq + offset, pair, *loads[step])
        for offset, (pair, (loads, _, _)) in enumerate(SCENARIOS.items())
        if step < len(loads)
    ]


@pytest.mark.parametrize("sequence", [[1, 50, 900, 901], [-(2**63), -1, 5, 2**63 - 1]])
def test_history_ids_are_consecutive_for_sparse_load_sequence(spark, sequence):
    records_df = to_gold_records(
        make_quotes_df(spark, *(quote(load_seq, "A", 1) for load_seq in sequence))
    )
    history_df, last_id = with_history_ids(records_df, 2**62)
    assert collect_sorted_rows(history_df, "load_seq", "id") == list(
        zip(sequence, range(2**62 + 1, 2**62 + 5))
    )
    assert last_id == 2**62 + 4


def test_audit_constraints_counts_violations(spark):
    history_df = history(
        spark, point(1, "A", 1, 0), point(1, "W" * 21, 1, 0), point(2, None, 1, 0)
    )
    assert collect_sorted_rows(audit_constraints(history_df, "id", ["pair"])) == [
        (3, 1, 1, 1)
    ]


def test_hourly_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    hourly = HourlyPrices(spark, str(tmp_path))
    hourly.merge(history(spark, point(1, "A", 1, 30), point(2, "A", 5, 1440)), "first")
    unaffected_partition = hourly.version().parts["hours"]["2025-12-28"]
    for _ in range(2):
        hourly.merge(history(spark, point(3, "A", 2, 0), point(4, "A", 7, 60)), "late")
    assert hourly.version().parts["hours"]["2025-12-28"] == unaffected_partition
    assert collect_sorted_rows(
        hourly.stats(),
        "hour_start",
        "n_rows",
        "avg_price",
        "last_price",
        "merge_action",
    ) == [
        (at(0), 2, 1.5, 1, "updated"),
        (at(60), 1, 7, 7, "inserted"),
        (at(1440), 1, 5, 5, "kept"),
    ]
