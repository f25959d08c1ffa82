"""The command line: one command per job, for a scheduler to call."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbclock.functions.clock import POLL_INTERVAL_SECONDS, local_now
from kerbclock.functions.time_parsing import parse_estimate, parse_legacy_estimate
from kerbclock.jobs import (
    archive,
    collection,
    monitoring,
    restatement,
    route_list,
    star_schema,
    transform,
)
from kerbclock.operators.kpi_history import preview
from kerbclock.plans.catalog import QUERIES
from kerbclock.session import build_session
from kerbclock.sources.feed import Feed, fetch_arrivals, pull_route_pages
from kerbclock.sources.raw_folder import LAYOUTS, read_raw_folder
from kerbclock.sources.tables import read_arrivals, read_table
from kerbclock.sources.warehouse import Warehouse
from kerbclock.streaming import (
    crowding,
    ingest,
    live_board,
    scoring,
    sessions,
    unanswered,
)
from kerbclock.streaming.inbox import POLL_TRIGGER, Inbox, await_all, send_heartbeat

_RECORD_STREAMS = {
    "daily-kpis": ingest.start_daily_kpis,
    "drift-scores": scoring.start_drift_scores,
    "delay-alerts": scoring.start_delay_alerts,
    "crowding-windows": crowding.start_crowding_windows,
    "live-board": live_board.start_live_board,
    "poll-sessions": sessions.start_poll_sessions,
}
_QUERY_PARAMETERS = ("first_date", "last_date", "origin")


def _parse_env_header(text: str) -> tuple[str, str]:
    name, _, env_var = text.partition("=")
    if not os.environ.get(env_var):
        raise argparse.ArgumentTypeError(
            f"the variable named for header {name} is not set"
        )
    return name, os.environ[env_var]


_OPTIONS = {
    "--data": {"required": True, "help": "folder of recorded Parquet tables"},
    "--raw": {"required": True, "help": "raw folder of poll files"},
    "--output": {"required": True, "help": "folder to write to"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "files",
        "help": "how the raw files are kept",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; by default today, local time",
    },
    "--legacy-estimates": {
        "action": "store_true",
        "help": "only read estimates without a zone",
    },
    "--stops": {
        "nargs": "+",
        "help": "stop codes; by default all stops of the route list",
    },
    "--land-only": {
        "action": "store_true",
        "help": "leave the KPIs to the refresh command",
    },
    "--retry-after": {
        "type": float,
        "default": POLL_INTERVAL_SECONDS,
        "help": "seconds before unanswered stops get their second try (%(default)s)",
    },
    "--url": {"required": True, "help": "address of the feed"},
    "--district": {"default": "all", "help": "name under which to keep the routes"},
    "--header": {
        "action": "append",
        "default": [],
        "type": _parse_env_header,
        "metavar": "NAME=VARIABLE",
        "help": "request header whose value is in an environment variable",
    },
    "--inbox": {"required": True, "help": "folder that the stream follows"},
    "--calls-inbox": {
        "required": True,
        "help": "folder that receives the calls to the feed",
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
    "--max-file-age": {
        "type": int,
        "help": "days after which to forget, and to skip, a file",
    },
    "--trigger": {
        "default": POLL_TRIGGER,
        "help": "time between batches (%(default)s)",
    },
    "--catch-up": {"action": "store_true", "help": "end once the inbox is exhausted"},
    "--column": {
        "default": "landed_at",
        "help": "time column by which the inbox is ordered",
    },
    "--until": {"type": datetime.fromisoformat, "help": "local time; by default now"},
    "--save": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "--first-date": {
        "type": date.fromisoformat,
        "help": "start of a calendar of windows",
    },
    "--last-date": {"type": date.fromisoformat, "help": "end of a calendar of windows"},
    "--origin": {"help": "stop from which rides are counted"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of those below",
    },
    "table": {"choices": list(_RECORD_STREAMS), "help": "what to keep current"},
}


def _show_kpis(kpis: DataFrame) -> None:
    preview(kpis).drop("row_no").show(truncate=False)


def _get_trigger_interval(args: argparse.Namespace) -> str | None:
    return None if args.catch_up else args.trigger


def _build_inbox(folder: str, args: argparse.Namespace) -> Inbox:
    return Inbox(folder, args.files_per_batch, args.max_file_age)


def _pull_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pull the route list and update the stored one and its history. Fails if a page is lacking."""
    districts = spark.createDataFrame(
        [(args.district, args.url)], "district string, url string"
    )
    pages = pull_route_pages(districts, Feed(dict(args.header)))
    route_list.update_routes(pages, args.output)
    route_list.validate_pulls_complete(pages)


def _load_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored route list and its history from recorded pages."""
    route_list.update_routes(read_table(spark, args.data, "route_pages"), args.output)


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the stops that are in service now, land the answers and publish today's KPIs."""
    stop_hours = Warehouse(spark, args.output).stop_hours
    if not stop_hours.stored_partitions():
        raise SystemExit(
            f"{args.output} has no route list: run pull-routes or load-routes first"
        )
    stops = stop_hours.read()
    if args.stops:
        stops = spark.createDataFrame(
            [(code,) for code in args.stops], "bus_stop_code string"
        )

    def fetch(runs: DataFrame, task_try: int) -> DataFrame:
        return fetch_arrivals(runs, args.url, Feed(dict(args.header)), task_try)

    runs = collection.create_polling_runs(stops, local_now())
    dates = collection.run_cycle(runs, fetch, args.raw, args.output, args.retry_after)
    if dates and not args.land_only:
        _show_kpis(collection.publish_landed_kpis(spark, args.raw, args.output, dates))


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take recorded runs and calls through gate, landing and transform."""
    runs, attempts, routes = (
        read_table(spark, args.data, name)
        for name in ("poll_runs", "fetch_attempts", "bus_routes")
    )
    _show_kpis(
        collection.run_polling_chain(runs, attempts, routes, args.raw, args.output)
    )


def _check_service_hours(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decide and log for each recorded run whether its stop is in service."""
    runs, routes = (
        read_table(spark, args.data, name) for name in ("poll_runs", "bus_routes")
    )
    collection.check_service_hours(runs, routes, args.output).groupBy(
        "decision"
    ).count().show()


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add each recorded run's first good answer to the raw folder."""
    runs, attempts = (
        read_table(spark, args.data, name) for name in ("poll_runs", "fetch_attempts")
    )
    collection.land_responses(runs, attempts, args.raw, args.output)


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one day's KPIs from the raw folder and overwrite daily_kpis.csv."""
    day = (args.day or local_now().date()).isoformat()
    parser = parse_legacy_estimate if args.legacy_estimates else parse_estimate
    _show_kpis(
        transform.transform_day(spark, args.raw, day, args.output, args.layout, parser)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the KPI table from the whole raw folder."""
    transform.backfill_kpis(spark, args.raw, args.output, args.layout)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the KPI table with the raw files that haven't been processed yet."""
    transform.refresh_kpis(spark, args.raw, args.output, args.layout)


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the unusable raw files to the quarantine table, each with its reason."""
    transform.quarantine_files(
        read_raw_folder(spark, args.raw, args.layout), args.output
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack the raw files into a verified archive."""
    archive.archive_files(read_raw_folder(spark, args.raw, args.layout), args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the first edition of the KPIs, from the records that landed on their own day."""
    records = read_arrivals(spark, args.data)
    restatement.publish_kpis(
        records.filter(restatement.is_same_day_arrival()), args.output
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the records that landed after their own day into the published KPIs."""
    records = read_arrivals(spark, args.data)
    late_records = records.filter(~restatement.is_same_day_arrival())
    restatement.restate_kpis(records, late_records, args.output).groupBy(
        "change_type"
    ).count().show()


def _load_facts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the recorded dates into the star schema for dashboards."""
    star_schema.load_dates(read_arrivals(spark, args.data), args.output)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store daily sketches and failing records, and show the quality checks that don't pass."""
    records = read_arrivals(spark, args.data)
    monitoring.summarise_polls(records, args.output)
    report = monitoring.check_quality(records, args.output)
    report.filter("NOT passed").orderBy(F.desc("date"), "check_name").show(
        truncate=False
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream newly landed raw files into the table of bus records."""
    inbox = _build_inbox(args.raw, args)
    await_all(
        ingest.start_ingest(
            spark, inbox, args.output, _get_trigger_interval(args), args.layout
        )
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from an inbox of bus records."""
    inbox = _build_inbox(args.inbox, args)
    await_all(
        _RECORD_STREAMS[args.table](
            spark, inbox, args.output, _get_trigger_interval(args)
        )
    )


def _watch_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the runs in an inbox that get no good answer in time."""
    runs_inbox, calls_inbox = (
        _build_inbox(folder, args) for folder in (args.inbox, args.calls_inbox)
    )
    await_all(
        unanswered.start_unanswered_runs(
            spark, runs_inbox, calls_inbox, args.output, _get_trigger_interval(args)
        )
    )


def _heartbeat(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tell the streams of a quiet inbox that everything up to a time has been delivered."""
    send_heartbeat(spark, args.inbox, args.column, args.until or local_now())


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over recorded tables."""
    query = QUERIES[args.query]
    params = {
        name: str(value) for name in _QUERY_PARAMETERS if (value := getattr(args, name))
    }
    if unsupported := params.keys() - inspect.signature(query).parameters:
        raise SystemExit(f"{args.query} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, args.data, **params)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


_RAW_JOB_OPTIONS = "--raw --output --layout"
_STREAMING_OPTIONS = "--trigger --catch-up --files-per-batch --max-file-age"
_COMMANDS = {
    "pull-routes": (_pull_routes, "--url --header --district --output"),
    "load-routes": (_load_routes, "--data --output"),
    "poll": (_poll, "--url --header --stops --raw --output --land-only --retry-after"),
    "chain": (_run_pipeline, "--data --raw --output"),
    "gate": (_check_service_hours, "--data --output"),
    "land": (_land, "--data --raw --output"),
    "transform": (_transform, f"{_RAW_JOB_OPTIONS} --day --legacy-estimates"),
    "backfill": (_backfill, _RAW_JOB_OPTIONS),
    "refresh": (_refresh, _RAW_JOB_OPTIONS),
    "quarantine": (_quarantine, _RAW_JOB_OPTIONS),
    "archive": (_archive, _RAW_JOB_OPTIONS),
    "publish": (_publish, "--data --output"),
    "restate": (_restate, "--data --output"),
    "load-facts": (_load_facts, "--data --output"),
    "monitor": (_monitor, "--data --output"),
    "ingest": (_ingest, f"{_RAW_JOB_OPTIONS} {_STREAMING_OPTIONS}"),
    "stream": (_stream, f"table --inbox --output {_STREAMING_OPTIONS}"),
    "watch-runs": (_watch_runs, f"--inbox --calls-inbox --output {_STREAMING_OPTIONS}"),
    "heartbeat": (_heartbeat, "--inbox --column --until"),
    "report": (_report, "query --data --save --first-date --last-date --origin"),
}


def _describe_queries() -> str:
    descriptions = (
        f"  {name}\n      {QUERIES[name].__doc__}" for name in sorted(QUERIES)
    )
    return "\n".join(["queries:", *descriptions])


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, storing the subcommand's handler as ``run``."""
    parser = argparse.ArgumentParser(prog="kerbclock", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_describe_queries() if handler is _report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command. On a collection error, exit with its message and a non-zero status."""
    try:
        args.run(spark, args)
    except (collection.PollingCycleError, route_list.IncompletePullError) as error:
        logging.getLogger(__name__).error("%s", error)
        raise SystemExit(str(error)) from error


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbclock").setLevel(logging.INFO)
    with build_session(master=args.master) as spark:
        run_command(spark, args)
