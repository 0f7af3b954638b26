"""Incrementally load platform reports into a typed table, parsing only new feed files.

``reported_runs`` holds each run's latest state, plus earlier states still visible to a pending tick. It omits
parameters and messages, storing only the feed location from which `with_details` fetches them for the few polled runs.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.times import instant
from runwatch.operators import snapshots
from runwatch.operators.keyed import last_per_key, union_all
from runwatch.operators.snapshots import DETAIL_COLUMNS
from runwatch.plans.ingest import quarantine_records
from runwatch.schemas import RECORD_KEY, get_table_columns
from runwatch.sources.feeds import READERS, split_rejects
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append, upsert
from runwatch.sources.tables import Tables

_RUN_KEY = ["platform", "run_id"]


def read_new_files(
    store: StateStore, platforms: Sequence[str], since: datetime
) -> tuple[DataFrame, list[TableChange]]:
    """Return the platforms' run versions from ``since`` on, and the changes that checkpoint this work for the next job.

    Versions are built by `snapshots.build_run_versions`. If ``since`` is earlier than in a previous call, all files
    are reprocessed, because older states were dropped.
    """
    file_log = store.read("feed_files").filter(F.col("platform").isin(*platforms))
    needs_reload_by_path = dict(
        file_log.groupBy("path").agg(F.max("since") > instant(since)).collect()
    )
    processed_paths = () if any(needs_reload_by_path.values()) else needs_reload_by_path
    records, file_entries = [], []
    for platform in platforms:
        paths = [
            path
            for path in store.read(f"{platform}_feed").inputFiles()
            if path not in processed_paths
        ]
        records.append(
            snapshots.select_states_with_source_file(
                _read_feed_records(store, platform, paths)
            )
        )
        new_files = (
            store.spark.tvf.explode(F.split(F.lit("\n".join(paths)), "\n"))
            .toDF("path")
            .filter("path != ''")
        )
        file_entries.append(
            new_files.withColumns(
                {"platform": F.lit(platform), "since": instant(since)}
            )
        )
    versions, changes = merge_reported_states(
        store,
        materialize(snapshots.filter_visible_states(union_all(records), since)),
        since,
    )
    return versions.filter(F.col("platform").isin(*platforms)), [
        *changes,
        append("feed_files", union_all(file_entries)),
    ]


def merge_reported_states(
    store: StateStore, states: DataFrame, since: datetime
) -> tuple[DataFrame, list[TableChange]]:
    """Merge materialized `snapshots.filter_visible_states` output into ``reported_runs``.

    Handles late-arriving and duplicate states.
    """
    incoming, rejects = split_rejects(states)
    existing = store.read("reported_runs")
    merged = snapshots.filter_visible_states(
        union_all([incoming, existing.join(incoming, _RUN_KEY, "left_semi")]), since
    )
    updated = materialize(
        snapshots.build_run_versions(merged).select(*get_table_columns("reported_runs"))
    )
    versions = existing.join(incoming, _RUN_KEY, "left_anti").unionByName(updated)
    return versions, [
        upsert("reported_runs", updated),
        quarantine_records(store, rejects),
    ]


def with_details(
    tables: Tables, platforms: Sequence[str], reports: DataFrame
) -> DataFrame:
    """Enrich materialized ``reported_runs`` rows with name, masked parameters and error, parsing only their payloads."""
    source_files = reports.select("platform", "feed_file").distinct().collect()
    records = []
    for platform in platforms:
        paths = [
            path for file_platform, path in source_files if file_platform == platform
        ]
        poll_ids = reports.filter(F.col("platform") == platform).select("poll_id")
        records.append(
            _read_feed_records(tables, platform, paths, poll_ids).select(
                *RECORD_KEY, *DETAIL_COLUMNS
            )
        )
    details = last_per_key(union_all(records), RECORD_KEY, ["position"])
    # Force a sort-merge join: reports compress so well that Spark would broadcast ten times its broadcast threshold.
    return snapshots.mask_runs(
        reports.join(details.hint("merge"), RECORD_KEY), tables.rules
    )


def _read_feed_records(
    tables: Tables,
    platform: str,
    paths: Collection[str],
    poll_ids: DataFrame | None = None,
) -> DataFrame:
    feed = tables.read_files(f"{platform}_feed", paths)
    return READERS[platform](
        feed if poll_ids is None else feed.join(poll_ids, "poll_id", "left_semi"),
        tables.rules,
    )
