"""End-to-end tests for the scheduled job. The responses are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from quotelake import cli, schemas
from quotelake.plans.catalog import get_all_queries
from tests.builders import (
    arrow_table,
    at,
    quote,
    make_response,
    responses,
    collect_sorted_rows,
    table,
)

RECORDED_RESPONSES = [
    make_response(1, "A-B", '{"price": "2"}'),
    make_response(2, "A-B", '{"price": "3"}', minutes=15),
    make_response(3, "A-B", '{"price": "junk"}'),
    make_response(4, "A-B", '{"price": "1e12"}'),
    make_response(5, "DOWN", "busy", status=503),
    make_response(6, "UNLISTED", "{}"),
]


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


@pytest.mark.parametrize("layer", ["bronze", "silver"])
def test_migrates_object_tree_to_queryable_lake(spark, tmp_path, command, layer):
    partition_dir = tmp_path / "tree" / "A-B" / "2025" / "12" / "27"
    partition_dir.mkdir(parents=True)
    for minute, price in [(0, 4.0), (15, 5.0)]:
        file_stem = f"A-B_{at(minute):%Y%m%dT%H%M%S}"
        payload = {"price": price, "extracted_at": at(minute).isoformat()}
        (partition_dir / f"{file_stem}.json").write_text(json.dumps(payload))
        quote_table = arrow_table(
            [quote(0, "A-B", price, minute)], schemas.SILVER_QUOTES
        )
        pq.write_table(quote_table, partition_dir / f"{file_stem}.parquet")
    command(f"migrate --lake {tmp_path}/lake --tree {tmp_path}/tree --layer {layer}")
    assert collect_sorted_rows(
        get_all_queries()["change_cards"](spark, f"{tmp_path}/lake")
    ) == [("A-B", 25)]


def test_cli_lists_queries_and_saves_results(awkward, tmp_path, command, capsys):
    command("list")
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
    command(f"query change_cards --tables {awkward} --save {tmp_path}/cards")
    assert pq.read_table(tmp_path / "cards").column_names == ["pair", "pct_change"]
