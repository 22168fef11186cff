import json
import math
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from quotelake import runtime, schemas
from quotelake.jobs.archive import archive_tree
from quotelake.plans.ingestion import batch_manifest
from quotelake.sources.files import Folder
from quotelake.sources.lake import Bronze, Silver
from quotelake.sources.object_tree import read_bronze_tree, read_silver_tree
from quotelake.sources.tables import Commit, TableSet
from tests.builders import quote, make_quotes_df, collect_sorted_rows, table


@pytest.fixture
def tables(spark, tmp_path):
    return TableSet(spark, str(tmp_path), {"log": "id bigint", "state": "id bigint"})


def test_tables_update_atomically_on_commit(spark, tables):
    txn = tables.begin("first")
    txn.append("log", spark.range(2))
    txn.replace("state", spark.range(1))
    assert tables.read("log").isEmpty() and tables.read("state").isEmpty()
    txn.commit()
    assert (tables.read("log").count(), tables.read("state").count()) == (2, 1)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tables):
    tables.apply("first", lambda txn: txn.replace("state", spark.range(1)))
    snapshot_df = tables.read("state")
    tables.apply("second", lambda txn: txn.replace("state", spark.range(5, 6)))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(tables.read("state")),
    ) == ([(0,)], [(5,)])


def test_apply_is_idempotent_per_batch_name(tables):
    applied = []
    for number in [*range(11), 3, 10]:
        tables.apply(f"batch {number}", lambda txn: applied.append(txn.number))
    assert applied == list(range(1, 12))


def test_long_commit_log_keeps_commits_small_and_reads_bounded(
    spark, tables, tmp_path, monkeypatch
):
    for number in range(1, 1001):
        added = {
            table: {f"batch {number}": [f"{tables.root}/{table}/{number}/day=all"]}
            for table in tables.schemas
        }
        tables.commit(
            Commit(
                number,
                f"batch {number}",
                added,
                {"state": [f"batch {number - 1}"][: number - 1]},
                {},
            )
        )
    tables.apply("last", lambda txn: txn.append("log", spark.range(1)))
    assert max(path.stat().st_size for path in tmp_path.glob("commits/*.json")) < 600
    opened, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: opened.append(name) or read_text(folder, name),
    )
    version = tables.version()
    assert (len(version.parts["log"]), list(version.parts["state"])) == (
        1001,
        ["batch 1000"],
    ) and len(opened) < 20
    assert tables.version(37).batches == [f"batch {number}" for number in range(1, 38)]
    assert tables.obsolete_folders(kept_versions=999) == [
        f"{tables.root}/state/{n}/day=all" for n in (1, 2)
    ]


def test_empty_write_leaves_no_parts_or_directories(spark, tables, tmp_path):
    tables.apply("first", lambda txn: txn.append("log", spark.range(5).where("id > 9")))
    assert tables.version().parts == {} and not list(tmp_path.glob("log/*"))


def test_conflicting_concurrent_commit_fails(tables):
    fast_txn = tables.begin("fast")
    slow_txn = tables.begin("slow")
    fast_txn.commit()
    with pytest.raises(FileExistsError):
        slow_txn.commit()
    assert tables.version().batches == ["fast"]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert runtime.new_folder(configured_spark, "step").startswith(
        "hdfs:///work/quotelake/step-"
    )


def test_manifest_prunes_files_by_pair(spark, tmp_path):
    silver = Silver(spark, str(tmp_path / "a lake+100%"))
    silver.store(
        make_quotes_df(spark, *(quote(n, f"P{n % 40}-Q", n) for n in range(200))),
        "first",
    )
    entries_df = silver.manifest().where(col("pair") == "P7-Q")
    ((quote_date, path, n_rows),) = collect_sorted_rows(
        entries_df, "quote_date", "object_path", "n_rows"
    )
    assert (quote_date, n_rows) == (date(2025, 12, 27), 5)
    assert "/quote_date=2025-12-27/pair_group=" in path
    file_df = silver.rows(entries_df)
    assert file_df.where(col("pair") == "P7-Q").count() == 5 and file_df.count() < 100


def test_batch_manifest_matches_file_contents(spark, awkward, tmp_path):
    entries = collect_sorted_rows(
        batch_manifest(spark, awkward, str(tmp_path)), "object_path", "pair", "n_rows"
    )
    pairs = {
        f"file:{path}": pq.ParquetFile(path).read()["pair"]
        for path in tmp_path.glob("data/**/*.parquet")
    }
    row_counts = Counter(
        (path, pair) for path in pairs for pair in pairs[path].to_pylist()
    )
    assert {entry[:2]: entry[2] for entry in entries} == row_counts
    assert (
        row_counts.total() == pq.read_table(f"{awkward}/silver_quotes.parquet").num_rows
    )


def test_start_date_prunes_layer_files(spark, tmp_path):
    silver = Silver(spark, str(tmp_path))
    next_day_path = "ticker/A/2025/12/28/A_20251228T000000.parquet"
    silver.store(
        make_quotes_df(
            spark, quote(1, "A", 1), quote(2, "A", 2, object_path=next_day_path)
        ),
        "first",
    )
    recent_df = silver.rows_since(date(2025, 12, 28))
    assert (
        collect_sorted_rows(recent_df, "load_seq") == [(2,)]
        and len(recent_df.inputFiles()) == 1
    )


def test_reads_only_files_listed_in_manifest(spark, tmp_path):
    bronze = Bronze(spark, str(tmp_path))
    bronze.store(
        table(spark, [(1, 1, "A-B", "x", "{}")], schemas.BRONZE_OBJECTS), "first"
    )
    bronze.store(
        table(spark, [(2, 1, "A-B", "x", "{}")], schemas.BRONZE_OBJECTS), "second"
    )
    for data_file in list(tmp_path.glob("data/**/*.json")):
        data_file.with_name("stray.json").write_text(json.dumps({"object_id": 3}))
    assert collect_sorted_rows(bronze.handover("second").rows, "object_id") == [(2,)]
    assert collect_sorted_rows(bronze.rows(), "object_id") == [(1,), (2,)]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        bronze.rows(table(spark, [(f"{tmp_path}/gone.json",)], "object_path string"))


def make_file_path(root: Path, pair: str, time: str, extension: str) -> Path:
    partition_dir = root / pair / "2026" / "08" / "01"
    partition_dir.mkdir(parents=True, exist_ok=True)
    return partition_dir / f"{pair}_20260801T{time}.{extension}"


def test_object_tree_is_archived_losslessly(spark, tmp_path):
    # Synthetic objects, including one deliberately truncated and one empty.
    objects = [
        ("Ξ+B-C ", "000000", '{\n "price": "1"\r\n}\n'),
        ("A-B", "001500", '\ufeff{"pri'),
        ("A-B", "003000", ""),
    ]
    for pair, time, text in objects:
        make_file_path(tmp_path / "tree", pair, time, "json").write_bytes(text.encode())
    paths = [
        f"ticker/{pair}/2026/08/01/{pair}_20260801T{time}.json"
        for pair, time, _ in objects
    ]
    archive_df = archive_tree(spark, str(tmp_path / "tree"), str(tmp_path / "archive"))
    assert collect_sorted_rows(
        archive_df, "object_id", "pair", "object_path", "payload", "lake_date"
    ) == [
        (index + 1, pair, paths[index], text, date(2026, 8, 1))
        for index, (pair, _, text) in enumerate(objects)
    ]
    run_ids = [
        run_id
        for (run_id,) in collect_sorted_rows(
            read_bronze_tree(spark, str(tmp_path / "tree")), "run_id"
        )
    ]
    assert run_ids == [run_ids[0], run_ids[0] + 1, run_ids[0] + 2]


def test_reads_silver_files_with_inconsistent_column_types(spark, tmp_path):
    files = {
        "001500": {
            "price": [3.0, 4.0],
            "trade_id": ["8", "9"],
            "exchange_time": ["noon", "later"],
        },
        "000000": {"price": [0.1], "trade_id": [None], "exchange_time": [None]},
        "003000": {"price": [math.inf], "trade_id": [2**62], "exchange_time": [""]},
    }
    for time, columns in files.items():
        pq.write_table(
            pa.table(columns), make_file_path(tmp_path, "A-B", time, "parquet")
        )
    imported_df = read_silver_tree(spark, str(tmp_path))
    assert collect_sorted_rows(
        imported_df,
        "load_seq",
        "row_index",
        "pair",
        "price",
        "trade_id",
        "exchange_time",
    ) == [
        (1, 0, "A-B", 0.1, None, None),
        (2, 0, "A-B", 3.0, 8, "noon"),
        (3, 1, "A-B", 4.0, 9, "later"),
        (4, 0, "A-B", math.inf, 2**62, ""),
    ]
