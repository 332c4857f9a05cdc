"""Run the platform's jobs, by hand or from any scheduler.

The lake, the broker and the database are named by ``TRIPFLOW_*`` environment variables. Every job
can be repeated safely. The exit status is 1 if a data test fails or a month's input is missing.
"""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.lake import Lake
from tripflow.plans import (
    bronze,
    delivery,
    fact,
    gold,
    lake_reports,
    live_store,
    monthly,
    panels,
    silver,
    station_reference,
)
from tripflow.plans.months import checked_month, previous_month_start
from tripflow.queries.catalog import QUERIES
from tripflow.reports import audits
from tripflow.schemas import BRONZE_TRIP
from tripflow.session import build_session
from tripflow.settings import Settings
from tripflow.sources import feeds
from tripflow.sources.parquet import describe_parquet, read_parquet, stream_parquet
from tripflow.streaming.jobs import TOPIC_STREAMS
from tripflow.streaming.publish import publish_stream
from tripflow.streaming.ridership import ridership_stream
from tripflow.streaming.runner import Stream

Command = Callable[[Namespace], int | None]


def run_month(args: Namespace) -> int:
    """Take one month from its downloaded archives through gold to the data tests."""
    lake = _open_lake()
    interval_start = args.interval_start or previous_month_start(date.today())
    run = monthly.run_month(
        lake, _download_archives(lake, args), args.month, interval_start
    )
    _print_rows(run)
    outcome = run.first()
    if not outcome.files_landed:
        print(f"{outcome.source_month} has no trip file")
    return int(outcome.failed_tests > 0 or not outcome.files_landed)


def check_delivery(args: Namespace) -> int:
    """Check that both regions' archives of a month have arrived and can be read."""
    lake = _open_lake()
    gate = delivery.check_deliveries(lake, _download_archives(lake, args), args.month)
    _print_rows(gate)
    missing = delivery.describe_missing_deliveries(gate)
    print("\n".join(missing) or f"{args.month} is ready")
    return int(bool(missing))


def extract_archives(args: Namespace) -> None:
    """Unpack every zip below a folder, keeping the layout."""
    _print_rows(bronze.extract_tree(_open_lake(), args.folder, args.target))


def load_silver(args: Namespace) -> None:
    """Clean bronze trips that are already in Parquet into silver."""
    lake = _open_lake()
    silver.load_silver(
        lake, read_parquet(lake.spark, args.folder, BRONZE_TRIP), args.month
    )
    _print_rows(silver.count_trips_by_partition(silver.read_silver(lake)))


def build_gold(args: Namespace) -> int:
    """Build the star schema and run its data tests."""
    report = (
        gold.build_and_test(_open_lake(), args.full_refresh)
        .orderBy("node_kind", "node_name")
        .collect()
    )
    for node in report:
        print(
            f"{'ok' if node.passed else 'FAILED':8}{node.node_kind:8}{node.node_name:48}{node.row_count}"
        )
    return int(not all(node.passed for node in report))


def merge_month(args: Namespace) -> None:
    """Merge one delivery of silver into gold, late rows and corrections included."""
    gold.merge_month(_open_lake(), args.month)


def check_coverage(args: Namespace) -> None:
    """Show how many of each month's silver trips have reached the fact."""
    lake = _open_lake()
    _print_rows(
        audits.gold_coverage(silver.read_silver(lake), lake.gold.read(fact.FACT_TRIPS))
    )


def audit(args: Namespace) -> None:
    """Audit the stored silver, gold and live tables, with a close look at some days."""
    for name, result in lake_reports.audit_lake(
        _open_lake(), args.days, args.days
    ).items():
        print(name)
        _print_rows(result)


def export_sample(args: Namespace) -> None:
    """Write a stratified sample of silver as one Parquet file."""
    silver.export_sample(_open_lake(), args.target)


def describe(args: Namespace) -> None:
    """List the columns and types of Parquet files."""
    _print_rows(describe_parquet(_open_lake().spark, args.folder))


def refresh_stations(args: Namespace) -> None:
    """Apply saved station-information answers to the id bridge and its history."""
    lake = _open_lake()
    snapshots = feeds.read_saved_information(lake.spark, args.folder)
    station_reference.refresh_station_reference(lake, snapshots)
    station_reference.extend_station_history(lake.store("station_history"), snapshots)


def publish_status(args: Namespace) -> None:
    """Publish saved status answers to the topic as they appear in a folder."""
    lake = _open_lake()
    polls = feeds.stream_saved_polls(lake.spark, args.folder)
    _run(
        publish_stream(
            polls, lake.topic, lake.store("skipped_polls"), lake.checkpoint("publish")
        ),
        args,
    )


def stream(args: Namespace) -> None:
    """Run one of the streams over the status topic."""
    _run(TOPIC_STREAMS[args.name](_open_lake()), args)


def stream_trips(args: Namespace) -> None:
    """Keep daily ridership current as Parquet files of bronze trips appear in a folder."""
    lake = _open_lake()
    trips = stream_parquet(lake.spark, args.folder, BRONZE_TRIP)
    _run(
        ridership_stream(trips, lake.store("ridership"), lake.checkpoint("ridership")),
        args,
    )


def backfill(args: Namespace) -> None:
    """Recompute the live store's windows from all that the topic retains."""
    lake = _open_lake()
    readings = feeds.readings(lake.topic.read(lake.spark))
    lake.live.upsert(
        live_store.AVAILABILITY,
        live_store.aggregate_by_window(readings, live_store.mean_bikes()),
    )


def roll_up(args: Namespace) -> None:
    """Replace old windows of a live store in files by daily summaries."""
    lake = _open_lake()
    if lake.settings.database_url:
        raise SystemExit(
            "only a live store in files can be rolled up, and this one is in a database"
        )
    live_store.roll_up(lake.live, args.keep_days)


def live_stations(args: Namespace) -> None:
    """List every named station's stored windows and mean bikes."""
    _print_rows(lake_reports.live_station_summaries(_open_lake()))


def chronic_shortage(args: Namespace) -> None:
    """Rank stations by their time without bikes, rolled-up days included."""
    _print_rows(lake_reports.all_time_shortage(_open_lake()))


def list_unused(args: Namespace) -> None:
    """List the superseded folders and files of all stores, to be cleared while no job runs."""
    for store in _open_lake().stores():
        for path in store.unused_paths():
            print(path)


def history_panels(args: Namespace) -> None:
    """Refresh the dashboard's panels on trips."""
    _print_rows(panels.refresh_history(_open_lake()))


def live_panels(args: Namespace) -> None:
    """Refresh the dashboard's live panels."""
    for refreshed in panels.LiveDashboard(_open_lake(), args.every).refreshes(Event()):
        _print_rows(refreshed)
        if args.once:
            break


def query(args: Namespace) -> None:
    """Run a named query over a folder of input tables. This needs no lake."""
    result = QUERIES[args.name](build_session(), args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        _print_rows(result)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(command: Command, *paths: str, continuous: bool = False) -> ArgumentParser:
        job = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        job.set_defaults(command=command)
        for path in paths:
            job.add_argument(path)
        if continuous:
            job.add_argument(
                "--every",
                type=int,
                default=panels.REFRESH_SECONDS,
                help="seconds between updates",
            )
            job.add_argument("--once", action="store_true", help="catch up, then stop")
        return job

    job = add(run_month)
    job.add_argument(
        "--month",
        type=checked_month,
        help="YYYYMM; by default that of the interval's start",
    )
    job.add_argument(
        "--interval-start",
        type=datetime.fromisoformat,
        help="by default the start of last month",
    )
    gate = add(check_delivery)
    gate.add_argument("month", type=checked_month)
    for reading in (job, gate):
        reading.add_argument(
            "--archives", help="the folder of downloads; by default raw/ in the lake"
        )
    add(extract_archives, "folder", "target")
    add(load_silver, "folder").add_argument(
        "--month", type=checked_month, help="YYYYMM; by default all"
    )
    add(build_gold).add_argument(
        "--full-refresh", action="store_true", help="rebuild the whole fact"
    )
    add(merge_month).add_argument("month", type=checked_month)
    add(check_coverage)
    add(audit).add_argument(
        "days",
        nargs="+",
        type=date.fromisoformat,
        help="YYYY-MM-DD; to show by hour and region",
    )
    add(export_sample, "target")
    add(describe, "folder")
    add(refresh_stations, "folder")
    add(publish_status, "folder", continuous=True)
    add(stream, continuous=True).add_argument("name", choices=TOPIC_STREAMS)
    add(stream_trips, "folder", continuous=True)
    add(backfill)
    add(roll_up).add_argument(
        "--keep-days", type=int, default=live_store.RETENTION_DAYS
    )
    add(live_stations)
    add(chronic_shortage)
    add(list_unused)
    add(history_panels)
    add(live_panels, continuous=True)
    job = add(query)
    job.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("folder")
    job.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return args.command(args) or 0


def _open_lake() -> Lake:
    settings = Settings.from_env()
    return Lake(build_session(options=settings.spark_options()), settings)


def _download_archives(lake: Lake, args: Namespace) -> DataFrame:
    archives = bronze.list_downloaded_archives(
        lake.spark, args.archives or lake.path("raw")
    )
    for path, error in bronze.quarantine_undated(lake, archives).toLocalIterator():
        print(f"{path} is set aside: {error}")
    return archives


def _run(job: Stream, args: Namespace) -> None:
    if args.once:
        job.drain()
    else:
        with job.running(processingTime=f"{args.every} seconds") as running:
            running.awaitTermination()


def _print_rows(result: DataFrame) -> None:
    """Print every row, holding one partition at a time."""
    print("", *result.columns, "", sep=" | ")
    for row in result.select(
        [F.col(name).cast("string") for name in result.columns]
    ).toLocalIterator():
        print("", *("NULL" if value is None else value for value in row), "", sep=" | ")
    sys.stdout.flush()
