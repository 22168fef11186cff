from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from quotelake import schemas
from quotelake.jobs.hourly import HourlyPrices
from quotelake.streaming import market, polling
from quotelake.streaming.runner import LandingZone
from tests.builders import (
    at,
    history,
    point,
    quote,
    make_quotes_df,
    make_response,
    responses,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Feed batches to a streaming job, forcing one failure and restart after ``target_table`` commits each batch."""

    def run_batches(start_query, target_table, *batches):
        landing_zone = LandingZone(str(tmp_path / "inbox"), batches[0].schema.toDDL())

        def commit_and_fail(version, original_commit=target_table.commit):
            original_commit(version)
            raise OSError("power cut")

        def process_available_batches():
            start_query(
                landing_zone.stream(spark), str(tmp_path / "progress")
            ).awaitTermination()

        process_available_batches()
        target_table.commit = commit_and_fail
        for batch in batches:
            landing_zone.deliver(batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                process_available_batches()
            process_available_batches()
        process_available_batches()

    return run_batches


def test_late_row_updates_hourly_aggregate_exactly_once(spark, tmp_path, feed):
    hourly = HourlyPrices(spark, str(tmp_path))
    first_batch = history(spark, point(1, "A", 4, 30), point(2, "A", 9, 99_000))
    late_batch = history(spark, point(3, "A", 2, 0))
    feed(
        partial(market.follow_hourly_prices, table=hourly),
        hourly,
        first_batch,
        late_batch,
    )
    assert collect_sorted_rows(hourly.stats(), "n_rows", "avg_price", "last_price") == [
        (1, 9, 9),
        (2, 3, 4),
    ]


def test_trades_are_deduplicated_across_restarts(spark, tmp_path, feed):
    trades = market.Trades(spark, str(tmp_path))
    first_batch = make_quotes_df(
        spark,
        *(quote(n, "A", n, trade_id=trade) for n, trade in [(2, 7), (1, 7), (3, None)]),
    )
    second_batch = make_quotes_df(
        spark, quote(4, "A", 4, trade_id=7), quote(5, "B", 5, trade_id=7)
    )
    feed(partial(market.follow_trades, table=trades), trades, first_batch, second_batch)
    assert collect_sorted_rows(
        trades.read("trades"), "pair", "trade_id", "load_seq"
    ) == [("A", 7, 1), ("B", 7, 5)]


def test_late_row_triggers_alert_only_when_second_latest(spark, tmp_path, feed):
    alerts = market.PriceAlerts(spark, str(tmp_path))
    first_batch = history(spark, point(1, "A", 100, 10), point(2, "A", 105, 30))
    second_batch = history(
        spark, point(3, "A", 1, 0), point(4, "A", 50, 20), point(5, "A", 110, 40)
    )
    feed(
        partial(market.follow_price_alerts, table=alerts),
        alerts,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(alerts.read("alerts")) == [
        (2, "A", 105, 100, 5),
        (4, "A", 105, 50, 110),
    ]


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path, feed):
    sessions = polling.PollingSessions(spark, str(tmp_path))
    first_batch = history(
        spark, *(point(1, "A", 1, minute) for minute in (-2000, 1420, 1470, 1495.001))
    )
    late_batch = history(spark, point(2, "A", 1, 1445))
    feed(
        partial(polling.follow_sessions, table=sessions),
        sessions,
        first_batch,
        late_batch,
    )
    assert sessions.read("sessions", sessions.version(1)).count() == 4
    assert collect_sorted_rows(sessions.read("sessions")) == [
        ("A", at(-2000), at(-2000), 1),
        ("A", at(1420), at(1470), 3),
        ("A", at(1495.001), at(1495.001), 1),
    ]


def test_error_rates_deduplicate_responses_across_batches(spark, tmp_path, feed):
    rates = polling.ErrorRates(spark, str(tmp_path))
    throttled = make_response(9, "A", "", status=429)
    first_batch = responses(spark, throttled, throttled)
    second_batch = responses(spark, throttled, make_response(1, "A", ""))
    feed(
        partial(polling.follow_error_rates, table=rates),
        rates,
        first_batch,
        second_batch,
    )
    assert collect_sorted_rows(rates.rates()) == [
        (at(start), 2, 0, 1, 0, 0.5, 100) for start in (-45, -30, -15, 0)
    ]


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    hourly = HourlyPrices(spark, str(tmp_path))
    landing_zone = LandingZone(str(tmp_path / "inbox"), schemas.QUOTE_HISTORY)
    landing_zone.deliver(history(spark, point(1, "A", 1, 0)))
    query = market.follow_hourly_prices(
        landing_zone.stream(spark), str(tmp_path / "progress"), hourly, "1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and collect_sorted_rows(hourly.stats(), "n_rows") == [
            (1,)
        ]
        assert hourly.version().batches == [f"{query.id}-0"]
    finally:
        query.stop()
