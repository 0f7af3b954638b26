"""Helpers for building small test tables from Python dicts."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime, time
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from runwatch.queries.statements import load_statement
from runwatch.schemas import TABLES
from runwatch.sources.tables import Tables

INPUT_TABLES = (
    "flow_registry",
    "job_registry",
    "product_config",
    "status_dim",
    "registration_requests",
    "runs",
    "run_history",
    "failure_log",
    "incident_log",
    "alert_log",
    "flow_feed",
    "job_feed",
)
TODAY = date(2025, 3, 18)
YESTERDAY = date(2025, 3, 17)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_numbers = count(1)


def utc_time(time_of_day: str, day: int = 18) -> datetime:
    """Return a UTC datetime for the given time and day in March 2025."""
    return datetime.combine(date(2025, 3, day), time.fromisoformat(time_of_day), UTC)


def epoch_millis(timestamp: datetime | None) -> int:
    return int(timestamp.timestamp() * 1000) if timestamp else 0


def append_table_file(folder: Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table, filling missing columns with nulls."""
    column_types = dict(TABLES[table].types)
    if not TABLES[table].landed:
        column_types.pop("request_id", None)
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    table_path = folder / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_path / "_landing")
    (table_path / "_landing").rename(table_path / f"{next(_numbers):06d}.parquet")


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables, leaving any that are not provided empty."""
    for table in INPUT_TABLES:
        append_table_file(folder, table, tables.pop(table, ()))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def flow_registration(name: str = "load", **fields) -> dict:
    identifiers = {
        "pipeline_name": name,
        "data_factory": "fac",
        "subscription_id": "sub",
        "resource_group": "rg",
    }
    return (
        identifiers
        | {"job_type": "flow", "is_tracking": "Y", "incident_creation": 1}
        | fields
    )


def job_registration(job_id: str = "7", **fields) -> dict:
    return {
        "job_id": job_id,
        "workspace_id": "ws",
        "job_type": "job",
        "is_tracking": "Y",
    } | fields


def stored_run(run_id: str | None, status: str | None, **fields) -> dict:
    return {
        "run_id": run_id,
        "job_id": "load",
        "instance": "fac",
        "status": status,
        "as_of_date": TODAY,
    } | fields


def feed_row(
    payload, observed_at: datetime | None = None, instance: str = "fac"
) -> dict:
    """Build a feed row, serializing the payload to JSON unless it is a string or None."""
    raw_payload = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "poll_id": next(_numbers),
        "instance": instance,
        "observed_at": observed_at or utc_time("12:00"),
        "payload": raw_payload,
    }


def flow_answer(
    run_id: str, status: str | None, seen: datetime, start=None, end=None, **fields
) -> dict:
    timestamps = {
        "run_start": start,
        "run_end": end,
        "last_updated": fields.pop("updated", seen),
    }
    instance = fields.pop("instance", "fac")
    payload = {"run_id": run_id, "pipeline_name": "load", "status": status}
    iso_timestamps = {
        name: value and value.isoformat() for name, value in timestamps.items()
    }
    return feed_row(payload | iso_timestamps | fields, seen, instance)


def job_record(run_id, result: str | None, start=None, end=None, **fields) -> dict:
    """Build a job run record that is TERMINATED if a result is given and RUNNING otherwise."""
    state = {
        "life_cycle_state": "TERMINATED" if result else "RUNNING",
        "result_state": result,
    }
    timestamps = {"start_time": epoch_millis(start), "end_time": epoch_millis(end)}
    return {"job_id": 7, "run_id": run_id, "state": state} | timestamps | fields


def job_answer(
    run_id, result: str | None, seen: datetime, start=None, end=None, **fields
) -> dict:
    return feed_row(job_record(run_id, result, start, end, **fields), seen, "ws")


def initial(store: Tables, table: str) -> DataFrame:
    """Read a table as it was before the store's first commit."""
    return Tables(store.spark, store.folder).read(table)


def registration_request(
    request_id: int, kind: str | None, payload, time_of_day: str = "08:00"
) -> dict:
    raw_payload = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "request_id": request_id,
        "kind": kind,
        "requested_at": utc_time(time_of_day),
        "payload": raw_payload,
    }


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.asDict().items()
        }
        for row in df.collect()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect one or more columns into a dict indexed by a unique key column."""
    rows = collect_rows(df)
    values_by_key = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def query_duckdb(folder: str, sql: str) -> list[dict]:
    """Run DuckDB SQL over a folder of Parquet tables and return rows in the same format as `collect_rows`."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    cursor = connection.execute(sql)
    column_names = [column[0] for column in cursor.description]
    return [
        {
            name: value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for name, value in zip(column_names, row)
        }
        for row in cursor.fetchall()
    ]


def query_reference_rows(folder: str, name: str) -> list[dict]:
    return query_duckdb(folder, load_statement(name))


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert multiset equality: ignore row order, count duplicates and compare floats to six decimal places."""

    def to_multiset(rows: Iterable[dict]) -> Counter:
        return Counter(
            tuple(
                (name, f"{value:.6f}" if isinstance(value, float) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
