"""The command line: ``python -m quotelake COMMAND``, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.jobs import repair
from quotelake.jobs.archive import archive_tree
from quotelake.jobs.dashboard import Dashboard
from quotelake.jobs.load import adopt_tables, load_quotes
from quotelake.jobs.migrate import migrate_bronze, migrate_silver
from quotelake.jobs.publish import publish
from quotelake.jobs.run import (
    STAGES,
    Lake,
    Retries,
    batch_name,
    batch_report,
    run_stages,
)
from quotelake.jobs.transform import replay_quarantine
from quotelake.jobs.warehouse import import_warehouse
from quotelake.operators.gold import Feed
from quotelake.plans import catalog
from quotelake.session import build_session
from quotelake.sources.database import DEFAULT_CONNECTIONS, Database
from quotelake.sources.http_client import HttpClient
from quotelake.sources.lake import PAIR_BUCKETS
from quotelake.sources.retries import PollRetries
from quotelake.sources.ticker import Endpoint, HttpTransport, ReplayTransport
from quotelake.streaming.gold import follow_bronze, stream_bronze_commits, wall_clock
from quotelake.streaming.runner import POLL_INTERVAL, LandingZone

# The options of ``query`` that are passed on to the parameter of the same name.
_QUERY_PARAMETERS = ("clock", "target", "benchmark", "fee")


def main(arguments: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotelake").setLevel(logging.INFO)
    options = _parser().parse_args(arguments)
    options.action(options)


def _run(options: argparse.Namespace) -> None:
    """Poll the ticker once and move the answers through Bronze and Silver into Gold."""
    spark = build_session()
    lake = Lake.at(spark, options.lake, options.pair_groups)
    # In strict mode a failed attempt fails its call anyway, so only the whole stage is tried again.
    live = HttpTransport(
        options.clock, HttpClient(attempts=1) if options.strict else HttpClient()
    )
    run_stages(
        lake,
        _get_tracked_pairs(spark, options),
        Endpoint(options.base_url, options.path_template, options.timeout),
        options.clock,
        ReplayTransport(spark.read.parquet(options.replay)) if options.replay else live,
        [stage for stage in STAGES if stage in options.stages],
        options.strict,
        Retries(pause_seconds=options.retry_pause),
        (
            Database(spark, options.url, connections=options.connections)
            if options.url
            else None
        ),
        (
            PollRetries(options.poll_retries, timedelta(seconds=options.retry_pause))
            if options.poll_retries
            else None
        ),
    )
    _show_batch_report(lake, batch_name(options.clock))


def _follow(options: argparse.Namespace) -> None:
    """Move new Bronze data, from the lake or from an inbox, through Silver into Gold."""
    spark = build_session()
    lake = Lake.at(spark, options.lake)
    pairs = _get_tracked_pairs(spark, options)
    every = None if options.drain else options.every
    if options.inbox:
        objects = LandingZone(options.inbox, schemas.BRONZE_OBJECTS, "json").stream(
            spark
        )
        query = follow_bronze(
            objects, f"{options.lake}/progress/inbox", pairs, lake, every=every
        )
    else:
        query = stream_bronze_commits(
            f"{options.lake}/progress/extracts", pairs, lake, every=every
        )
    query.awaitTermination()


def _adopt(options: argparse.Namespace) -> None:
    """Start Gold from existing Parquet tables, without copying them."""
    adopt_tables(
        Lake.at(build_session(), options.lake).gold, options.history, options.current
    )


def _migrate(options: argparse.Namespace) -> None:
    """Load pair/year/month/day folders with one file per observation into the lake."""
    lake = Lake.at(build_session(), options.lake)
    batch = f"migrate-{options.tree}"
    migrate = migrate_bronze if options.layer == "bronze" else migrate_silver
    migrate(lake, options.tree, batch, options.clock)
    _show_batch_report(lake, batch)


def _backfill(options: argparse.Namespace) -> None:
    """Fill holes in Gold's history from the lake's Silver layer."""
    lake = Lake.at(build_session(), options.lake)
    batch = f"backfill-{batch_name(options.clock)}"
    repair.backfill(
        lake.silver.rows_since(options.since), lake.gold, batch, options.clock
    )


def _requeue(options: argparse.Namespace) -> None:
    """Drop bad bids, asks and volumes from Silver's quarantined objects, and load those that then pass."""
    lake = Lake.at(build_session(), options.lake)
    batch = f"requeue-{batch_name(options.clock)}"
    replay_quarantine(lake.silver, batch)
    load_quotes(
        lake.silver.handover(batch).rows,
        lake.gold,
        batch,
        options.clock,
        feed=Feed(any_order=True),
    )
    _show_batch_report(lake, batch)


def _import(options: argparse.Namespace) -> None:
    """Copy a Gold warehouse from its SQL database into the lake, or catch up with what it has gained."""
    spark = build_session()
    database = Database(spark, options.url, connections=options.connections)
    import_warehouse(
        database,
        Lake.at(spark, options.lake).gold,
        f"import-{batch_name(options.clock)}",
        options.clock,
    )


def _deduplicate(options: argparse.Namespace) -> None:
    """Rewrite Gold's history without repeated observations."""
    gold = Lake.at(build_session(), options.lake).gold
    repair.deduplicate_history(gold, f"deduplicate-{batch_name(options.clock)}")


def _compact(options: argparse.Namespace) -> None:
    """Merge the small history parts that the loads since the last compaction have left."""
    gold = Lake.at(build_session(), options.lake).gold
    repair.compact_history(
        gold, f"compact-{batch_name(options.clock)}", options.file_rows
    )


def _obsolete(options: argparse.Namespace) -> None:
    """List the folders that no recent version of the lake reads, for an expiry job to remove."""
    spark = build_session()
    lake = Lake.at(spark, options.lake)
    for tables in (
        lake.bronze,
        lake.silver,
        lake.gold,
        Dashboard(spark, f"{options.lake}/dashboard"),
    ):
        for folder in tables.obsolete_folders(options.keep):
            print(folder)


def _publish(options: argparse.Namespace) -> None:
    """Bring a SQL database up to date with Gold, in one transaction."""
    spark = build_session()
    publish(
        Lake.at(spark, options.lake).gold,
        Database(spark, options.url, connections=options.connections),
    )


def _dashboard(options: argparse.Namespace) -> None:
    """Refresh the six dashboard data sets from Gold."""
    spark = build_session()
    dashboard = Dashboard(spark, f"{options.lake}/dashboard")
    dashboard.refresh_from(Lake.at(spark, options.lake).gold, options.clock)


def _archive(options: argparse.Namespace) -> None:
    """Compact pair/year/month/day folders of single JSON objects into daily archives."""
    archive_tree(build_session(), options.tree, options.target)


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or store all as Parquet."""
    query = catalog.get_all_queries()[options.name]
    given = {
        name: value
        for name in _QUERY_PARAMETERS
        if (value := getattr(options, name)) is not None
    }
    if unknown := sorted(given.keys() - inspect.signature(query).parameters.keys()):
        raise SystemExit(f"{options.name} takes no --{unknown[0]}")
    result = query(build_session(), options.tables, **given)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for topic in catalog.QUERY_MODULES:
        print(_get_docstring_summary(topic))
        for name, query in catalog.get_module_queries(topic).items():
            print(f"  {name:<30}{_get_docstring_summary(query)}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("quotelake")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = action.__name__.lstrip("_")
        summary = _get_docstring_summary(action)
        added = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        added.set_defaults(action=action)
        return added.add_argument

    lake, clock, pairs, database = _shared_options()

    option = command(_run, lake, pairs, clock, database)
    option("--base-url", required=True)
    option("--path-template", default=Endpoint.path_template)
    option(
        "--timeout",
        type=float,
        default=Endpoint.timeout_seconds,
        help="seconds per request",
    )
    option(
        "--replay",
        help="a Parquet table of recorded responses that replaces the network",
    )
    option("--stages", nargs="+", choices=STAGES, default=STAGES)
    option(
        "--strict",
        action="store_true",
        help="let one failed pair, bad payload or bad quote fail its run",
    )
    option(
        "--retry-pause",
        type=float,
        default=Retries.pause_seconds,
        help="seconds before a stage or poll retries",
    )
    option(
        "--poll-retries",
        type=int,
        default=0,
        help="how often to wait and ask again for pairs that failed",
    )
    option(
        "--pair-groups",
        type=int,
        default=PAIR_BUCKETS,
        help="folders over which a day's pairs are spread",
    )
    option(
        "--publish",
        dest="url",
        help="the JDBC address of a database to bring up to date at the end",
    )

    option = command(_follow, lake, pairs)
    option("--inbox", help="a folder in which other producers put Bronze JSON files")
    option("--every", default=POLL_INTERVAL)
    option("--drain", action="store_true", help="process what has arrived, then stop")

    option = command(_adopt, lake)
    option("--history")
    option("--current")

    option = command(_migrate, lake, clock)
    option("--tree", required=True)
    option(
        "--layer",
        required=True,
        choices=["bronze", "silver"],
        help="what the tree holds",
    )

    for action in (_requeue, _deduplicate, _dashboard):
        command(action, lake, clock)
    command(_compact, lake, clock)(
        "--file-rows",
        type=int,
        default=repair.ROWS_PER_FILE,
        help="the target size of a file",
    )
    command(_import, lake, clock, database)(
        "--url", required=True, help="a JDBC address"
    )
    command(_backfill, lake, clock)(
        "--since", type=date.fromisoformat, default=date.min, help="the first UTC day"
    )
    command(_obsolete, lake)(
        "--keep",
        type=int,
        default=96,
        help="how many of the newest versions stay readable",
    )
    command(_publish, lake, database)("--url", required=True, help="a JDBC address")

    option = command(_archive)
    option("--tree", required=True)
    option("--target", required=True)

    option = command(_query)
    option("name", choices=catalog.get_all_queries(), metavar="NAME")
    option("--tables", required=True, help="the folder with the source tables")
    option("--save", help="a new folder for the result")
    option("--clock", type=_instant, help="ISO time, or 'now'")
    option("--target", help="the currency in which values are given")
    option("--benchmark", help="the pair with which others are compared")
    option("--fee", type=float, help="the share that each trade costs")

    command(_list)
    return parser


def _shared_options() -> tuple[argparse.ArgumentParser, ...]:
    lake, clock, pairs, database = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument("--lake", required=True, help="the root folder of the layers")
    clock.add_argument(
        "--clock", type=_instant, default=wall_clock(), help="ISO time; default now"
    )
    choice = pairs.add_mutually_exclusive_group(required=True)
    choice.add_argument("--pairs", nargs="+", metavar="PAIR")
    choice.add_argument("--pairs-table", help="a Parquet table with the column pair")
    database.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="parallel writers to the database",
    )
    return lake, clock, pairs, database


def _get_tracked_pairs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.pairs_table:
        return spark.read.schema(schemas.TRACKED_PAIRS).parquet(options.pairs_table)
    return spark.createDataFrame(
        [(pair,) for pair in options.pairs], schemas.TRACKED_PAIRS
    )


def _show_batch_report(lake: Lake, batch: str) -> None:
    batch_report(lake, batch).orderBy("layer", "outcome").show(50, truncate=False)


def _instant(text: str) -> datetime:
    parsed = wall_clock() if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_docstring_summary(documented) -> str:
    return inspect.getdoc(documented).splitlines()[0]
