import pytest
from quotelake.sources.database import Database, in_process_database
from tests.builders import at, make_quotes_df, collect_sorted_rows

PAIRS = ["A-B", "A-B ", "a-b", "", "\U0001f4c8" * 20, "O'B-C"]


@pytest.fixture
def database(spark):
    with in_process_database(spark) as database:
        yield database


def read_published_tables(database):
    return [
        collect_sorted_rows(database.read(name))
        for name in ("current_quotes", "quote_history", "price_changes")
    ]


def test_key_includes_pair_length_only_for_space_padding_databases(spark, database):
    assert database.tables["current_quotes"].key == ("pair", "pair_length")
    postgres_table = Database(spark, "jdbc:postgresql://quotes.invalid/gold").tables[
        "current_quotes"
    ]
    assert (
        postgres_table.key == ("pair",) and "pair_length" not in postgres_table.columns
    )


def test_reads_credentials_from_environment(spark, monkeypatch):
    # Dummy credentials for testing only.
    monkeypatch.setenv("QUOTELAKE_DB_USER", "reader")
    monkeypatch.setenv("QUOTELAKE_DB_PASSWORD", "not-a-secret")
    assert Database(spark, "jdbc:none:").properties == {
        "user": "reader",
        "password": "not-a-secret",
    }
