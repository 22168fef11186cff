"""Hand-computed boundary cases for the catalog queries: ties, midnight, exact thresholds and nulls."""

import math
from datetime import date
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pytest import approx

from quotelake.plans.catalog import get_all_queries
from quotelake.sources.inputs import INPUT_SCHEMAS
from tests.builders import arrow_table, at, quote, collect_sorted_rows

DAY, MICRO, MICROS = 1440, 1 / 60e6, 60_000_000
SATURDAY, SUNDAY, MONDAY = (date(2025, 12, day) for day in (27, 28, 29))


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query. Input tables default to empty."""

    def run_query(name, **tables):
        for table, schema in INPUT_SCHEMAS.items():
            pq.write_table(
                arrow_table(tables.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        return get_all_queries()[name](spark, str(tmp_path))

    return run_query


@pytest.fixture
def on_history(query):
    return lambda name, *rows: collect_sorted_rows(
        query(name, quote_history=make_history_rows(*rows))
    )


def amount(value):
    return None if value is None else D(str(value))


def make_history_rows(*rows):
    """Build history rows from (pair, price, poll minute[, volume[, load minute]]), with IDs starting at 1."""

    def make_row(row_id, pair, price, minute, volume=1, load_minute=None):
        return (
            row_id,
            pair,
            amount(price),
            amount(volume),
            at(minute),
            at(minute if load_minute is None else load_minute),
        )

    return [make_row(row_id, *row) for row_id, row in enumerate(rows, 1)]


def every(interval_minutes, pair, *prices):
    return [(pair, price, interval_minutes * i) for i, price in enumerate(prices)]


def current(pair, price, volume=1, minute=0):
    return pair, amount(price), None, None, amount(volume), None, at(minute)


def test_candles_break_ties_by_id_and_start_weeks_on_monday(on_history):
    rows = [
        ("A", 2, 2 * DAY - 60),
        ("A", 3, 2 * DAY - 60),
        ("A", 1, 2 * DAY - MICRO, None),
        ("A", 9, 2 * DAY),
    ]
    before_midnight = (2, 3, 1, 1, 3, None)
    after_midnight = (9, 9, 9, 9, 1, 1)
    starts = {"day": DAY, "hour": 2 * DAY - 60, "week": -5 * DAY}
    expected = [
        ("A", period, at(start), *candle)
        for period in starts
        for start, candle in [
            (starts[period], before_midnight),
            (2 * DAY, after_midnight),
        ]
    ]
    assert on_history("price_candles", *rows, ("A", 0, 2 * DAY)) == expected


def test_price_grid_forward_fills_for_exactly_one_day(on_history):
    grid = on_history(
        "regular_price_grid",
        ("A", 1, 15 - MICRO),
        ("A", 2, 15 - MICRO),
        ("A", 0, 15),
        ("A", 3, 98 * 15),
    )
    assert grid == [("A", at(15 * age), 2, 2, age) for age in range(97)] + [
        ("A", at(98 * 15), 3, 4, 0)
    ]


def test_rolling_24h_window_includes_ties_and_excludes_lower_bound(on_history):
    stats = on_history(
        "rolling_24h_stats",
        ("A", 1, 0),
        ("A", 3, MICRO),
        ("A", 5, DAY),
        ("A", 7, DAY),
        ("A", 0, DAY),
    )
    assert [row[3:] for row in stats] == [
        (1, 1, 1, 1),
        (2, 2, 1, 3),
        (3, 5, 3, 7),
        (3, 5, 3, 7),
    ]


def test_change_24h_accepts_reference_price_exactly_one_day_old(on_history):
    changes = on_history(
        "change_24h",
        ("A", 1, 0),
        ("A", 2, 0),
        ("A", 9, MICRO),
        ("A", 3, DAY - MICRO),
        ("A", 3, DAY),
    )
    assert [row[4:] for row in changes] == [(None, None, None)] * 4 + [(at(0), 2, 50)]


def test_daily_top_movers_are_limited_to_ten_and_break_ties_by_pair(on_history):
    gainers = [row for pair in "aABCDEFGHIJ" for row in every(DAY - MICRO, pair, 1, 2)]
    movers = on_history(
        "daily_top_movers",
        *gainers,
        *every(1, "down", 3, 2),
        *every(1, "flat", 1, 5, 1),
    )
    expected_gainers = [
        (SATURDAY, "gainer", rank, pair, 1, 2, 100)
        for rank, pair in enumerate("ABCDEFGHIJ", 1)
    ]
    assert movers == [
        *expected_gainers,
        (SATURDAY, "loser", 1, "down", 3, 2, D("-33.3333")),
    ]


def test_max_drawdown_picks_earliest_tie_and_recovers_at_previous_peak(on_history):
    assert on_history(
        "max_drawdown",
        *every(1, "A", 4, 4, 2, 3.99999999, 4, 8, 4),
        *every(1, "B", 1, 0),
    ) == [
        ("A", -50, 4, at(0), 2, at(2), at(4)),
        ("B", 0, 1, at(0), 1, at(0), None),
    ]


def test_equal_moving_averages_do_not_trigger_crossover(on_history):
    crossovers = on_history(
        "moving_average_crossovers", *every(60, "A", *[10] * 23, 16, 4, 16, 4, 4)
    )
    assert crossovers == [("A", at(27 * 60), "down", 4, 9, 9.75)]


def test_volume_surge_requires_at_least_twice_the_seven_day_baseline(on_history):
    daily_volumes = [(0, 2), (7, 9), (7, 4), (7, 0), (8, 7.99999999)]
    assert [
        row[2:]
        for row in on_history(
            "volume_surges",
            *(("A", 0, day * DAY, volume) for day, volume in daily_volumes),
        )
    ] == [
        (2, 0, None, None, False),
        (4, 1, 2, 2, True),
        (D("7.99999999"), 1, 4, approx(2), False),
    ]


def test_trade_activity_counts_from_running_max_trade_id(query):
    polls = [(0, 0), (5, 1), (5, 1), (3, 60 - MICRO), (-1, 60), (None, 60), (7, 60)]
    rows = [
        quote(i, "A", 1, minute, trade_id=trade_id)
        for i, (trade_id, minute) in enumerate(polls)
    ]
    activity = collect_sorted_rows(query("hourly_trade_activity", silver_quotes=rows))
    assert activity == [("A", at(0), 4, 5, 1, 1), ("A", at(60), 1, 2, 0, 0)]


def test_peg_requires_majority_of_rows_within_inclusive_parity_band(on_history):
    breaks = on_history(
        "peg_breaks",
        *every(1, "A", 0.995, 1.005, 1.00500001, 0.9, 1, 1, 2),
        *every(1, "B", 1, 2),
    )
    assert breaks == [(3, "A", at(2), at(4), 2, D("0.1")), (7, "A", at(6), None, 1, 1)]


def test_manifest_reports_distinguish_empty_path_from_missing_entry(query):
    tables = {
        "stage_manifests": [
            (1, "bronze", "A", "a"),
            *[(1, "bronze", "B", " "), (3, "silver", "A", "")] * 2,
        ],
        "bronze_objects": [
            (1, 1, "A", "a", "{}"),
            (2, 2, "A", "a", "{}"),
            (3, 2, "A", "a", "{}"),
        ],
        "tracked_pairs": [("A",), ("B",), ("B",)],
    }
    assert collect_sorted_rows(query("empty_handover_report", **tables)) == [
        ("bronze", 1, 1, 2, 2, False),
        ("bronze", 2, 2, 0, 0, True),
        ("silver", 3, 0, 1, 0, False),
    ]
    missing = collect_sorted_rows(query("missing_pairs", **tables))
    assert missing == [("silver", 3, "A", "empty_path"), ("silver", 3, "B", "no_entry")]
    findings = collect_sorted_rows(query("manifest_reconciliation", **tables))
    assert findings == [
        ("bronze", 1, "B", " ", "dangling", 2),
        ("bronze", 2, "A", "a", "unlisted", 2),
    ]


def test_pair_is_stale_only_after_thirty_minutes(query):
    alerts_df = query(
        "stale_pair_alerts",
        tracked_pairs=[("edge",), ("old",), ("absent",)],
        current_quotes=[
            current("unlisted", 1, minute=30),
            current("edge", 1),
            current("old", 1, minute=-MICRO),
        ],
        ticker_responses=[
            (request_id, 1, "old", 1, at(0), status, 1, "")
            for request_id, status in [(1, 200), (2, None), (2, None)]
        ],
    )
    assert collect_sorted_rows(alerts_df) == [
        ("absent", None, 0, 0, 0, None),
        ("old", at(-MICRO), 0, 0, 2, None),
    ]


def test_failures_start_at_status_400_and_empty_run_does_not_reset_streak(query):
    attempts = [
        (1, 1, 400),
        (3, 1, 500),
        (3, 2, None),
        (4, 1, 500),
        (4, 2, 399),
        (5, 1, 404),
    ]
    rows = [
        (request_id, run_id, "A", attempt, at(0), status, 1, None)
        for request_id, (run_id, attempt, status) in enumerate(attempts)
    ]
    failures = collect_sorted_rows(
        query("failed_run_alerts", ticker_responses=rows * 2)
    )
    assert failures == [
        (1, "A", 1, 1, 400, 1),
        (3, "A", 2, 2, None, 2),
        (5, "A", 1, 1, 404, 1),
    ]


def test_polling_gap_requires_full_empty_slot(on_history):
    polls = [("A", 0, minute) for minute in (-30, -MICRO, 15, 45 - MICRO)]
    assert on_history("polling_gaps", *polls) == [("A", at(0), at(15), 1)]


def test_coverage_extends_to_latest_slot_across_all_pairs(query):
    rows = make_history_rows(
        ("A", 1, DAY - 30), ("A", 0, DAY - 15 - MICRO), ("unlisted", 1, 2 * DAY)
    )
    assert collect_sorted_rows(
        query(
            "daily_slot_coverage",
            quote_history=rows,
            tracked_pairs=[("A",), ("A",), ("B",)],
        )
    ) == [
        ("A", SATURDAY, 2, 1, 2, 0.5),
        ("A", SUNDAY, 96, 0, 0, 0),
        ("A", MONDAY, 1, 0, 0, 0),
    ]


def test_latency_percentiles_are_not_interpolated(on_history):
    rows = [("A", 1, DAY - 1, 1, DAY - 1 + delay) for delay in (-1, 2, 15, 15 + MICRO)]
    assert on_history("load_latency_daily", *rows) == [
        (SATURDAY, 4, 2 * MICROS, *[15 * MICROS + 1] * 3, 1)
    ]


def test_exchange_rate_is_valid_for_one_hour_with_inclusive_bounds(on_history):
    quotes = [("X-DALT", 10, minute) for minute in (-MICRO, 0, 60, 60 + MICRO)]
    prices = on_history(
        "local_currency_prices",
        *quotes,
        ("DALT-DALC", 2, 0),
        ("DALC-RUMA", 9, 0),
        ("DALC-RUMA", 3, 0),
    )
    assert [row[3:] for row in prices] == [
        (None, None, None),
        (2, 3, 60),
        (2, 3, 60),
        (None, None, None),
        (1, 3, 6),
    ]


def test_turnover_prefers_direct_rate_and_includes_zero_volume(query):
    rows = [
        ("Q-DALT", 2, 0),
        ("DALT-Q", 100, None),
        ("DALT-R", 4, -1),
        ("A-Q", 3, 1),
        ("B-R", 8, 1),
        ("B-Z", 1, 1),
    ]
    assert collect_sorted_rows(
        query("turnover_by_currency", current_quotes=[current(*row) for row in rows])
    ) == [
        ("A", 1, 1, 6, 0.75),
        ("B", 2, 1, 2, 0.25),
        ("DALT", 2, 0, None, None),
        ("Q", 1, 1, 0, 0),
    ]


def test_cross_rate_requires_all_three_pairs_in_same_slot(on_history):
    rows = [
        *every(15, "A-B", 2, 2, 2),
        *every(15, "B-C", 3, 3, 0),
        *every(15, "A-C", 6, 3, 1),
        ("A-C", 99, 0),
    ]
    assert on_history("cross_rate_deviation", *rows) == [
        ("A", "B", "C", SATURDAY, 2, 1.5, 1, 2)
    ]


def test_volatility_spans_midnight_and_excludes_gaps_and_bad_ticks(on_history):
    rows = [
        ("A", 100, -MICRO),
        ("A", 134, 0),
        ("A", 1, 1),
        ("A", 134 * 1.35, 15),
        ("A", 181, 45),
    ]
    rows = [(pair, round(price, 8), minute) for pair, price, minute in rows]
    assert on_history("daily_volatility", *rows) == [
        ("A", SATURDAY, 1, *[approx(math.log(1.34))] * 2)
    ]


def test_bands_require_24_returns_and_clip_iteratively(on_history):
    bands = on_history(
        "clipped_return_bands",
        *every(15, "A", *[1] * 23, 1.01, 1000),
        *every(15, "B", *[1] * 24),
    )
    assert bands == [("A", 24, 2, 22, 0, 0, 0)]


def test_beta_requires_24_shared_slots_and_constant_price_has_null_correlation(
    on_history,
):
    benchmark_prices, double_beta_prices = (
        [1, high] * 12 + [1] for high in (1.1, 1.21)
    )
    series = {
        "KORV-DALT": benchmark_prices,
        "double": double_beta_prices,
        "flat": [5] * 25,
        "short": benchmark_prices[:24],
    }
    assert on_history(
        "benchmark_beta",
        *(row for pair in series for row in every(15, pair, *series[pair])),
    ) == [
        ("KORV-DALT", 24, approx(1), approx(1)),
        ("double", 24, approx(2), approx(1)),
        ("flat", 24, 0, None),
    ]


def test_market_index_is_equal_weighted_and_unchanged_pairs_are_neither_up_nor_down(
    on_history,
):
    rows = [
        *every(15, "A-Q", 100, 121, 110),
        *every(15, "B-Q", 1, 1),
        *every(15, "A-B-Q", 1, 1.1),
    ]
    index = on_history("market_index", *rows)
    assert index == [
        ("Q", at(15), 2, 1, 0, approx(110)),
        ("Q", at(30), 1, 0, 1, approx(100)),
    ]


def test_quality_report_counts_each_object_once_per_rule(query):
    # The payloads are synthetic, and all but the first are deliberately invalid.
    valid_prefix = '{"price": 999999999999.9, "bid": " 1 ", "ask": 1, "volume": 1, "extracted_at": "2025-12-27T00:00:00"'
    overrides = ["", ',"ask": -1e12', ',"bid": null, "ask": "x"']
    overrides += [',"time": "2025-02-30T00:00:00"', ',"extracted_at": null']
    payloads = [*(valid_prefix + override + "}" for override in overrides), "{}", "[]"]
    objects = [(i, 1, "W" * 20, "path", payload) for i, payload in enumerate(payloads)]
    assert dict(
        collect_sorted_rows(
            query("quality_report", bronze_objects=objects), "rule_name", "n_failed"
        )
    ) == {
        "pair_too_long": 0,
        "not_json_object": 1,
        "defaulted_number": 1,
        "bad_number": 1,
        "out_of_range": 1,
        "missing_extracted_at": 2,
        "bad_time": 1,
    }


def test_clock_lag_uses_lower_median_and_is_stale_only_after_fifteen_minutes(query):
    times = [at(minute).isoformat() for minute in (MICRO, 0, -15, -15 - MICRO)] + [
        None,
        "noon",
    ]
    rows = [quote(i, "A", 1, exchange_time=time) for i, time in enumerate(times)]
    assert collect_sorted_rows(query("exchange_clock_lag", silver_quotes=rows)) == [
        ("A", 4, 2, 1, 1, 0, 15 * MICROS + 1)
    ]


def test_quote_with_equal_bid_and_ask_is_not_crossed(query):
    quotes = [
        (1, 1, 0),
        (1, 3, 60 - MICRO),
        (0, 1, 0),
        (1, 1e12, 0),
        (math.nan, 1, 0),
        (2, 1, 60),
    ]
    rows = [
        quote(i, "A", 1, minute, bid=float(bid), ask=float(ask))
        for i, (bid, ask, minute) in enumerate(quotes)
    ]
    spreads = collect_sorted_rows(query("hourly_spread_stats", silver_quotes=rows))
    assert spreads == [
        ("A", at(0), 2, 0, 5000, 10_000),
        ("A", at(60), 1, 1, None, None),
    ]


def test_consistency_audit_distinguishes_drift_from_late_load(query):
    history_rows = make_history_rows(
        ("late", 1, MICRO),
        ("late", 2, 0),
        ("ok", 1, 0),
        ("ok", 2, 0, None),
        ("off", 1, 0),
        ("gone", 1, 0),
    )
    current_rows = [
        current("late", 2),
        current("ok", 2, None),
        current("off", 1, None),
        current("new", 1),
    ]
    assert collect_sorted_rows(
        query(
            "gold_consistency_audit",
            quote_history=history_rows,
            current_quotes=current_rows,
        )
    ) == [
        ("gone", None, 1, 1, "no_current"),
        ("late", 2, 2, 1, "late_load"),
        ("new", 1, None, None, "no_history"),
        ("off", 1, 1, 1, "drifted"),
        ("ok", 2, 2, 2, "ok"),
    ]


def test_duplicate_of_latest_timestamp_is_not_late(on_history):
    late_rows = on_history(
        "late_loads",
        ("A", 1, MICRO),
        ("A", 1, MICRO),
        ("A", 0, 0),
        ("A", 0, 0),
        ("B", 1, -9),
    )
    assert late_rows == [(row_id, "A", at(0), 0, at(MICRO), 1) for row_id in (3, 4)]


def test_frozen_ticker_requires_at_least_one_hour_and_treats_null_volumes_as_equal(
    on_history,
):
    rows = [("A", 0, -30, None), ("A", 0, 30, None), ("A", 0, 30), ("A", 0, 90 - MICRO)]
    assert on_history("frozen_tickers", *rows) == [
        (1, "A", at(-30), at(30), 2, 0, None)
    ]


def test_spike_requires_four_neighbours_and_price_ratio_above_threshold(on_history):
    middle_prices = {
        "high": 9.00000001,
        "low": 3.99999999,
        "upper edge": 9,
        "lower edge": 4,
    }
    rows = [
        row
        for pair, price in middle_prices.items()
        for row in every(1, pair, 6, 6, price, 6, 6)
    ]
    flagged = on_history("bad_ticks", *rows, *every(1, "few", 6, 6, 99, 6, 0))
    assert [(row[1], *row[4:]) for row in flagged] == [
        ("high", 6, "spike"),
        ("low", 6, "spike"),
        ("few", None, "not_positive"),
    ]


def test_downsampling_keeps_endpoints_and_earliest_extrema_per_pixel(on_history):
    rows = [
        *every(MICRO, "A", 5, 9, 9, -1, -1, 5, 5),
        ("A", 5, 7 * MICRO),
        ("A", 5, 1399 * MICRO),
    ]
    downsampled = [(row[0], row[2]) for row in on_history("chart_downsample", *rows)]
    assert downsampled == [(1, 0), (2, 0), (4, 0), (7, 0), (8, 1), (9, 199)]


def test_volatility_peaks_are_limited_to_ten_and_break_ties_by_time(on_history):
    peaks = on_history("volatility_peaks", *every(1, "A", 1, 1, 0, *[2, 1] * 6))
    rises = [(row_id, 100) for row_id in range(4, 15, 2)]
    falls = [(row_id, -50) for row_id in (5, 7, 9, 11)]
    assert [(row[2], row[6]) for row in peaks] == rises + falls


def test_daily_snapshot_includes_only_rows_loaded_before_midnight(on_history):
    assert on_history(
        "gold_daily_snapshots", ("A", 3, 10, 1, DAY - MICRO), ("A", 2, 0, 1, 2 * DAY)
    ) == [
        ("A", SATURDAY, 1, 3, 3, None, None),
        ("A", SUNDAY, 1, 3, 3, None, None),
        ("A", MONDAY, 2, 2, 3, 2, 50),
    ]


def test_equal_volumes_share_a_rank_and_leave_a_gap(query):
    volumes = {
        "A": 999999999999,
        "B": 5.00000001,
        "C": 5,
        "D": 5,
        "E": 0,
        "F": -1,
        "G": None,
    }
    ranks_df = query(
        "volume_comparison",
        current_quotes=[current(pair, 1, volumes[pair]) for pair in volumes],
    )
    assert [row[2] for row in collect_sorted_rows(ranks_df)] == [1, 2, 3, 3, 5, 6, None]


def test_current_prices_and_price_history_are_sorted(query):
    pairs = ["b", "B ", "Ξ", "B"]
    prices_df = query(
        "current_prices", current_quotes=[current(pair, 1) for pair in pairs]
    )
    assert [row.pair for row in prices_df.collect()] == sorted(pairs)
    rows = make_history_rows(
        ("b", 1, 0), ("B", 1, 9), ("B", 1, 5), ("B", 1, 9), ("unlisted", 1, 0)
    )[::-1]
    history_df = query(
        "price_history", quote_history=rows, tracked_pairs=[(pair,) for pair in pairs]
    )
    assert [row.id for row in history_df.collect()] == [3, 2, 4, 1]
