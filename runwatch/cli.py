"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import DataFrame

from runwatch.functions.times import as_utc
from runwatch.plans import (
    catch_up,
    ingest,
    loading,
    maintenance,
    monitor,
    receipts,
    recheck,
    registration,
    serving,
)
from runwatch.queries.catalog import QUERIES
from runwatch.schemas import TABLES
from runwatch.session import build_session
from runwatch.settings import PLATFORMS
from runwatch.sources import exports
from runwatch.sources.scratch import scratch_scope
from runwatch.sources.store import StateStore
from runwatch.sources.tables import load_table
from runwatch.streaming import (
    config_changes,
    live_monitor,
    notifications,
    recoveries,
    run_state,
    signals,
)
from runwatch.streaming.runner import Pace

STREAMS = {
    "run-state": run_state.stream_run_state,
    "job-alerts": notifications.stream_job_alerts,
    "incidents": notifications.stream_incidents,
    "config-changes": config_changes.stream_config_changes,
    "long-running": signals.stream_long_running,
    "missed-slots": signals.stream_missed_slots,
    "hourly-status": signals.stream_hourly_status,
    "failure-bursts": signals.stream_failure_bursts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Without ``spark.checkpoint.dir``, its intermediate tables go under the store."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("runwatch").setLevel(logging.INFO)
    store = StateStore(build_session(), args.store, args.tables)
    if store.spark.sparkContext.getCheckpointDir() is None:
        store.spark.sparkContext.setCheckpointDir(f"{store.root}/_scratch")
    with scratch_scope(store.spark):
        args.run(store, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="runwatch", description="Monitor scheduled flows and jobs with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[StateStore, Namespace], None],
        with_now: bool = False,
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument("--store", required=True, help="root of the state store")
        sub.add_argument(
            "--tables",
            help="folder of landed feeds and initial tables; the store remembers it",
        )
        if with_now:
            sub.add_argument(
                "--now",
                type=_time,
                default=datetime.now(UTC),
                help="ISO time; default: the present",
            )
        return sub

    add_command("tick", _run_tick, with_now=True)
    add_command("monitor", _run_monitor, with_now=True).add_argument(
        "platform", choices=PLATFORMS
    )
    add_command("recheck", _run_recheck, with_now=True)
    catch_up_cmd = add_command("catch-up", _catch_up)
    catch_up_cmd.add_argument(
        "--first", type=_time, required=True, help="the first missed tick"
    )
    catch_up_cmd.add_argument(
        "--last", type=_time, required=True, help="the last missed tick"
    )
    add_command("ingest", _ingest).add_argument("platform", choices=PLATFORMS)
    add_command("merge", _merge, with_now=True).add_argument(
        "platform", choices=PLATFORMS
    )
    add_command("register", _register)
    add_command("update", _update).add_argument(
        "--changes", required=True, help="Parquet like registration_requests"
    )
    add_command("receipts", _process_receipts).add_argument(
        "--output", help="write the unconfirmed tickets to this new folder"
    )
    load_cmd = add_command("load", _load)
    import_cmd = add_command("import-registries", _import_registries)
    load_cmd.add_argument(
        "sources",
        nargs="+",
        type=_parse_table_source,
        metavar="TABLE=PATH",
        help="for jdbc, TABLE=DATABASE_TABLE",
    )
    load_cmd.add_argument(
        "--format", choices=("csv", "parquet", "orc", "json", "jdbc"), default="csv"
    )
    for option, metavar in (("--option", "KEY=VALUE"), ("--rename", "THEIRS=OURS")):
        load_cmd.add_argument(
            option,
            type=_parse_key_value,
            action="append",
            default=[],
            metavar=metavar,
            help="not for csv",
        )
        import_cmd.add_argument(
            option, type=_parse_key_value, action="append", default=[], metavar=metavar
        )
    import_cmd.add_argument(
        "sources", nargs="+", type=_parse_key_value, metavar="PLATFORM=PATH"
    )
    import_cmd.add_argument(
        "--format", choices=("parquet", "orc", "json", "jdbc"), default="parquet"
    )
    import_cmd.add_argument(
        "--job-type",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="THEIRS=OURS",
    )
    add_command("archive", _archive, with_now=True)
    add_command("compact-history", _compact_history)
    add_command("compact", _compact)
    add_command("scrub", _scrub)
    add_command("folders", _folders)
    add_command("dashboard", _publish_dashboard, with_now=True).add_argument(
        "--output", required=True, help="where to publish"
    )
    serve_cmd = add_command("serve", _serve)
    serve_cmd.add_argument(
        "--database", default="runwatch", help="where in the catalog to put the views"
    )
    serve_cmd.add_argument(
        "--now", type=_time, help="a fixed clock for the views; default: the reader's"
    )

    stream_cmd = add_command("stream", _stream)
    live_cmd = add_command("live", _run_live)
    repair_cmd = add_command("repair", _repair, with_now=True)
    stream_cmd.add_argument("name", choices=STREAMS)
    live_cmd.add_argument(
        "--first",
        type=_time,
        required=True,
        help="the first tick; keep it the same on restarts",
    )
    for sub in (stream_cmd, live_cmd, repair_cmd):
        sub.add_argument(
            "--every",
            help='how often to look for files, such as "30 seconds"; default: once',
        )

    query_cmd = add_command("query", _query, with_now=True)
    show_cmd = add_command("show", _show)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_cmd.formatter_class = RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name:24}{function.__doc__}" for name, function in QUERIES.items()
    )
    query_cmd.add_argument(
        "--first", type=_time, help="for queries that run ticks: the first"
    )
    query_cmd.add_argument("--last", type=_time, help="for the catch-up: the last tick")
    query_cmd.add_argument(
        "--split",
        type=_time,
        help="for models: learn before this time and predict after it",
    )
    query_cmd.add_argument(
        "--model-path",
        help="for models: a new folder in which to keep the fitted model",
    )
    show_cmd.add_argument(
        "table", choices=TABLES, metavar="table", help="one of: %(choices)s"
    )
    for sub in (query_cmd, show_cmd):
        sub.add_argument(
            "--output",
            help="write all rows to this new folder instead of printing some",
        )
        sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    return parser


def _run_tick(store: StateStore, args: Namespace) -> None:
    """Backfill any missed ticks, then run both monitors and, if due, the recheck."""
    monitor.run_tick(store, args.now)


def _run_monitor(store: StateStore, args: Namespace) -> None:
    """Run one cycle of the flow or the job monitor."""
    monitor.run_cycle(store, args.platform, args.now)


def _run_recheck(store: StateStore, args: Namespace) -> None:
    """Replace today's failed runs with their successful re-runs."""
    recheck.run_recheck(store, args.now)


def _catch_up(store: StateStore, args: Namespace) -> None:
    """Backfill the ticks missed during downtime."""
    catch_up.catch_up(store, args.first, args.last)


def _ingest(store: StateStore, args: Namespace) -> None:
    """Parse a feed into typed observations and quarantine invalid records."""
    ingest.ingest_feed(store, args.platform)


def _merge(store: StateStore, args: Namespace) -> None:
    """Merge every run of a feed into the run table, scheduled or not."""
    ingest.merge_feed(store, args.platform, args.now)


def _register(store: StateStore, args: Namespace) -> None:
    """Register the requested flows, jobs and products."""
    registration.register_products(store)
    registration.register_jobs(store)


def _update(store: StateStore, args: Namespace) -> None:
    """Pause, resume or change registered flows and jobs."""
    registration.update_registrations(
        store, load_table(store.spark, "registration_requests", args.changes)
    )


def _process_receipts(store: StateStore, args: Namespace) -> None:
    """Process the landed ticket_replies and list the tickets that are still unconfirmed."""
    receipts.apply_ticket_replies(store, store.read("ticket_replies"))
    _output_rows(
        receipts.get_unconfirmed_tickets(store),
        Namespace(output=args.output, format="parquet"),
    )


def _import_registries(store: StateStore, args: Namespace) -> None:
    """Import another installation's registries and show any unmapped job types."""
    mappings = dict(args.rename), dict(args.job_type)
    loading.import_registries(
        store, dict(args.sources), *mappings, args.format, dict(args.option)
    )
    store.read("unmapped_job_types").show()


def _load(store: StateStore, args: Namespace) -> None:
    """Overwrite tables from exported files or database tables."""
    if args.format == "csv":
        loading.load_exports(store, dict(args.sources))
    else:
        read_args = args.format, dict(args.option), dict(args.rename)
        loading.load_tables(
            store,
            {
                name: load_table(store.spark, name, source, *read_args)
                for name, source in args.sources
            },
        )


def _archive(store: StateStore, args: Namespace) -> None:
    """Move runs recorded before yesterday to history."""
    maintenance.archive_old_runs(store, args.now)


def _compact_history(store: StateStore, args: Namespace) -> None:
    """Deduplicate history to one row per run."""
    maintenance.compact_history(store)


def _compact(store: StateStore, args: Namespace) -> None:
    """Compact the small per-cycle directories into one per table and day."""
    for table in TABLES:
        store.compact(table)


def _scrub(store: StateStore, args: Namespace) -> None:
    """Mask plaintext secrets in the run table and the failure log."""
    for table in ("runs", "failure_log"):
        maintenance.scrub_secrets(store, table)


def _folders(store: StateStore, args: Namespace) -> None:
    """List the directories the store still uses, which retention jobs must not delete."""
    print("\n".join(sorted(store.folders_in_use())))


def _publish_dashboard(store: StateStore, args: Namespace) -> None:
    """Publish the dashboard datasets."""
    maintenance.summarize_dashboard(
        maintenance.refresh_dashboard(store, args.output, args.now).read
    ).show()


def _serve(store: StateStore, args: Namespace) -> None:
    """Expose the dashboard datasets as catalog views that reflect the latest commit."""
    serving.serve_dashboard(store, args.database, args.now)


def _stream(store: StateStore, args: Namespace) -> None:
    """Stream updates from the feeds into one live table."""
    STREAMS[args.name](store, Pace(args.every)).awaitTermination()


def _run_live(store: StateStore, args: Namespace) -> None:
    """Run both monitors and the recheck continuously."""
    live_monitor.stream_live_monitor(
        store, args.first, Pace(args.every)
    ).awaitTermination()


def _repair(store: StateStore, args: Namespace) -> None:
    """Repair one day's stored failures continuously as re-runs arrive."""
    recoveries.stream_recoveries(
        store, args.now.date(), Pace(args.every)
    ).awaitTermination()


def _query(store: StateStore, args: Namespace) -> None:
    """Run a predefined read-only query."""
    query = QUERIES[args.name]
    options = {
        name: value
        for name, value in vars(args).items()
        if value and name in signature(query).parameters
    }
    _output_rows(
        query(store.spark, store.root if store.version else store.folder, **options),
        args,
    )


def _show(store: StateStore, args: Namespace) -> None:
    """Print or export a table."""
    _output_rows(store.read(args.table), args)


def _output_rows(df: DataFrame, args: Namespace) -> None:
    if not args.output:
        df.show(truncate=60)
    elif args.format == "csv":
        exports.write_export(df, args.output)
    else:
        df.write.parquet(args.output)


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_table_source(text: str) -> tuple[str, str]:
    table, path = _parse_key_value(text)
    if table not in TABLES:
        raise ValueError(table)
    return table, path
