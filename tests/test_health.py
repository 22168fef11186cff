"""Tests for per-pair health metrics, using synthetic requests and prices."""

from quotelake import schemas
from quotelake.operators.monitoring import compute_pair_health
from tests.builders import (
    at,
    with_read_counter,
    history,
    make_pairs_df,
    point,
    collect_sorted_rows,
    table,
)


def requests(spark, *rows: tuple):
    """Build a ticker requests DataFrame from (request ID, run ID, pair, status) tuples."""
    rows = [
        (request_id, run_id, pair, 1, at(0), status, 100)
        for request_id, run_id, pair, status in rows
    ]
    return table(spark, rows, schemas.TICKER_REQUESTS)


def test_landed_requests_are_scanned_once(spark):
    requests_df = requests(spark, (1, 1, "A", 200), (2, 2, "A", 200), (3, 3, "B", 200))
    landed_df, read_counter = with_read_counter(requests_df)
    health_df = compute_pair_health(
        make_pairs_df(spark, "A", "B"), requests_df, landed_df, history(spark), at(0)
    )
    assert collect_sorted_rows(health_df, "pair", "missing_runs") == [
        ("A", 1),
        ("B", 2),
    ]
    assert read_counter.value == 3


def test_duplicates_count_once_and_null_join_keys_do_not_match(spark):
    successful_rows = [
        (1, 1, "A", 200),
        (1, 1, "A", 200),
        (2, None, "A", 200),
        (3, 2, None, 200),
        (4, 3, "UNLISTED", 200),
    ]
    failed_rows = [
        (5, 1, "A", 503),
        (6, 2, "A", None),
        (6, 2, "A", None),
        (7, None, "B", 500),
        (8, 4, None, 500),
    ]
    history_df = history(
        spark,
        point(1, "A", 1, 0),
        point(1, "A", 1, 0),
        point(2, "A", 1, 20),
        point(3, None, 1, 20),
    )
    pairs_df = make_pairs_df(spark, "A", "A", "B", "", None, None)
    assert collect_sorted_rows(
        compute_pair_health(
            pairs_df,
            requests(spark, *successful_rows, *failed_rows),
            requests(spark, *successful_rows),
            history_df,
            at(30),
        )
    ) == [
        (None, 0, 3, 0, 0, None, True),
        ("", 0, 3, 0, 0, None, True),
        ("A", 1, 2, 3, 2, 10, False),
        ("B", 1, 3, 0, 0, None, True),
    ]


def test_reports_no_missing_runs_without_landed_requests(spark):
    failed_df = requests(spark, (1, 1, "A", 503))
    health_df = compute_pair_health(
        make_pairs_df(spark, "A"), failed_df, requests(spark), history(spark), at(0)
    )
    assert collect_sorted_rows(health_df) == [("A", 1, 0, 0, 0, None, True)]
