"""Expose the four dashboard datasets as catalog views for SQL clients.

The views are plain SQL over views of the stored tables, which are updated on every commit. They reflect each completed
cycle without a refresh, and an interrupted cycle leaves them unchanged.
"""

from __future__ import annotations

from datetime import datetime

from runwatch.functions.statuses import FAILED_STATUSES, ACTIVE_STATUSES
from runwatch.functions.times import SLOT_PATTERN, as_utc
from runwatch.operators.reports import UNKNOWN_DURATION
from runwatch.sources.store import StateStore

SOURCE_TABLES = (
    "flow_registry",
    "job_registry",
    "runs",
    "run_history",
    "failure_log",
    "status_dim",
)

_LISTED_JOBS_SQL = """
    SELECT trim(pipeline_name) AS job_id, job_type AS platform, data_factory AS instance, job_url,
        pipeline_name AS job_name, data_product, is_tracking, schedule, estimated_duration
    FROM {db}.flow_registry
    UNION ALL
    SELECT trim(job_id), job_type, workspace_id, job_url, job_name, data_product, is_tracking, schedule,
        estimated_duration
    FROM {db}.job_registry
"""
_JOB_REPORT_SQL = """
    SELECT job_id, platform, instance, job_url, job_name, data_product, is_tracking, schedule,
        IF(started, 'N', 'Y') AS not_started_flag, estimated_duration
    FROM {db}.listed_jobs
    LEFT JOIN (
        SELECT DISTINCT job_id, true AS started FROM {db}.runs
        WHERE as_of_date = date({now})
            OR as_of_date = date({now}) - 1 AND date_format(start_time, 'HH:mm:ss') >= '{carry_from}'
    ) USING (job_id)
"""
_RUN_REPORT_SQL = """
    SELECT trim(job_id) AS job_id, run_id, status, {local_times}, schedule_local, {minutes} AS duration_minutes,
        run_url, as_of_date,
        IF({minutes} * 100 > bigint(estimated_duration) * CASE {tiers} END, 'Y', 'N') AS long_running_flag
    FROM (
        SELECT job_id, run_id, status, start_time, end_time, run_url, as_of_date,
            IF(end_time IS NULL OR upper(status) IN {open}, {now}, end_time) AS measured_to,
            IF(trim(schedule) RLIKE r'{slot}',
                date_format(timestamp('1970-01-01 ' || trim(schedule)) + {offset}, 'HH:mm:ss'), NULL) AS schedule_local
        FROM {db}.runs
        UNION ALL
        SELECT job_id, run_id, status, start_time, end_time, run_url, as_of_date, end_time AS measured_to, NULL
        FROM {db}.run_history WHERE {recent}
    )
    LEFT JOIN (SELECT job_id, estimated_duration FROM {db}.listed_jobs) USING (job_id)
"""
_FAILURE_REPORT_SQL = """
    SELECT trim(job_id) AS job_id, run_id, error_message, {local_times}, failed_time + {offset} AS failed_local,
        schedule AS schedule_utc, IF(measured, {minutes}, {unknown_duration}) AS duration_minutes, run_url, as_of_date
    FROM (
        SELECT job_id, run_id, error_message, start_time, end_time, end_time AS measured_to, run_url, as_of_date,
            failed_time, schedule, date(end_time) <> DATE '1970-01-01' AS measured
        FROM {db}.failure_log
        UNION ALL
        SELECT job_id, run_id, error_message, start_time, end_time, end_time AS measured_to, run_url, as_of_date,
            end_time AS failed_time, NULL, true
        FROM {db}.run_history WHERE {recent} AND upper(status) IN {failed}
    )
"""
_VIEWS = {
    "listed_jobs": _LISTED_JOBS_SQL,
    "job_report": _JOB_REPORT_SQL,
    "run_report": _RUN_REPORT_SQL,
    "failure_report": _FAILURE_REPORT_SQL,
}


def serve_dashboard(
    store: StateStore, database: str, now: datetime | None = None
) -> None:
    """Create the ``job_report``, ``run_report``, ``failure_report`` and ``status_dim`` views in ``database``.

    If ``now`` is omitted, the views use the timestamp at query time. Readers in other sessions need a shared catalog.
    """
    rules = store.rules
    now_sql = f"TIMESTAMP '{as_utc(now).isoformat()}'" if now else "current_timestamp()"
    offset = f"INTERVAL {rules.local_offset_minutes} MINUTE"
    tier_conditions = (
        "true" if max_duration is None else f"estimated_duration <= {max_duration}"
        for max_duration, _ in rules.long_running_tiers
    )
    template_params = {
        "db": database,
        "now": now_sql,
        "offset": offset,
        "carry_from": rules.report_carry_from,
        "recent": f"as_of_date >= date({now_sql}) - {rules.history_days}",
        "local_times": (
            f"date(start_time + {offset}) AS report_date, start_time + {offset} AS start_local,"
            f" end_time + {offset} AS end_local"
        ),
        "minutes": "timestampdiff(MINUTE, date_trunc('MINUTE', start_time), date_trunc('MINUTE', measured_to))",
        "tiers": " ".join(
            f"WHEN {condition} THEN {tier[1]}"
            for condition, tier in zip(tier_conditions, rules.long_running_tiers)
        ),
        "open": ACTIVE_STATUSES,
        "failed": FAILED_STATUSES,
        "slot": SLOT_PATTERN,
        "unknown_duration": UNKNOWN_DURATION,
    }
    store.keep_views({f"{database}.{table}": table for table in SOURCE_TABLES})
    for name, query in _VIEWS.items():
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(**template_params)}"
        )
