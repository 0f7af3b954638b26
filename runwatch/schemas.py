"""Declared schemas and keys of every table that the library reads or writes."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Identifies a flow or job. A flow's job_id is its name. The instance is a factory for flows and a workspace for jobs.
JOB_KEY = ["instance", "job_id"]
PLATFORM_JOB_KEY = ["platform", "instance", "job_id"]
# Identifies a feed record by its poll response and its position within that page.
RECORD_KEY = ["platform", "poll_id", "position"]


@dataclass(frozen=True)
class TableSpec:
    """A table's schema as DDL. Tables with a key support updates by key; landed tables are read-only.

    A stored table is partitioned by the date of ``dated_by``. If that is unset, it has a single partition.
    """

    ddl: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    landed: bool = False

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in re.split(r",\s", self.ddl))

    @property
    def day(self) -> str:
        """The SQL expression for a row's partition date."""
        return f"CAST({self.dated_by or 'NULL'} AS date)"

    @property
    def partition(self) -> str:
        return self.dated_by if self.types.get(self.dated_by) == "date" else "day"

    @property
    def columns(self) -> list[str]:
        return list(self.types)


_FEED_TABLE = TableSpec(
    "poll_id bigint, instance string, observed_at timestamp, payload string",
    landed=True,
)
_HISTORY_TABLE = TableSpec(
    """job_id string, run_id string, status string, start_time timestamp, end_time timestamp,
    error_message string, created_at timestamp, modified_at timestamp, as_of_date date, run_url string,
    instance string""",
    dated_by="as_of_date",
)
_FAILURE_LOG_TABLE = TableSpec(
    """job_id string, run_id string, error_code string, error_message string, start_time timestamp,
    end_time timestamp, failed_time timestamp, created_at timestamp, modified_at timestamp,
    as_of_date date, run_url string, instance string, schedule string, job_parameters string""",
    key=("run_id",),
    dated_by="as_of_date",
)
_REJECTED_REQUESTS_TABLE = TableSpec(
    "request_id bigint, kind string, requested_at timestamp, payload string, reason string",
    dated_by="requested_at",
)
# Sort key that orders the observations of a run.
_OBSERVATION_ORDER_TYPE = (
    "struct<observed_at:timestamp,platform:string,poll_id:bigint,position:int>"
)

TABLES = {
    # Landed by upstream systems.
    "flow_feed": _FEED_TABLE,
    "job_feed": _FEED_TABLE,
    "registration_requests": TableSpec(
        "request_id bigint, kind string, requested_at timestamp, payload string",
        landed=True,
    ),
    "ticket_replies": TableSpec(
        "message_key string, replied_at timestamp, status int, body string", landed=True
    ),
    # Configuration. request_id identifies the request that added a row, and is null for seed rows.
    "flow_registry": TableSpec(
        """pipeline_name string, data_factory string, subscription_id string, resource_group string,
        data_product string, schedule string, job_type string, is_tracking string, job_url string,
        job_name string, estimated_duration int, incident_creation int, request_id bigint""",
        key=("pipeline_name", "data_factory"),
    ),
    "job_registry": TableSpec(
        """job_id string, workspace_id string, data_product string, schedule string, job_type string,
        is_tracking string, job_url string, job_name string, estimated_duration int, request_id bigint""",
        key=("job_id", "workspace_id"),
    ),
    "product_config": TableSpec(
        "data_product string, owner string, assignee_id string, config_item string, request_id bigint",
        key=("data_product",),
    ),
    "status_dim": TableSpec("status string, status_desc string"),
    # Monitor state and sent notifications.
    "runs": TableSpec(
        """run_id string, job_id string, status string, start_time timestamp, end_time timestamp,
        created_at timestamp, modified_at timestamp, as_of_date date, run_url string, instance string,
        job_parameters string, schedule string""",
        key=("run_id",),
        dated_by="as_of_date",
    ),
    "run_history": _HISTORY_TABLE,
    "failure_log": _FAILURE_LOG_TABLE,
    "repaired_failures": TableSpec(
        """run_id string, rerun_id string, status string, start_time timestamp, end_time timestamp, run_url string,
        modified_at timestamp, as_of_date date""",
        key=("run_id",),
        dated_by="as_of_date",
    ),
    "incident_log": TableSpec(
        "instance string, job_id string, incident string, created_at timestamp",
        key=("instance", "job_id", "incident", "created_at"),
        dated_by="created_at",
    ),
    "confirmed_tickets": TableSpec(
        "message_key string, ticket_number string, confirmed_at timestamp",
        key=("message_key",),
        dated_by="confirmed_at",
    ),
    "alert_log": TableSpec(
        "job_id string, run_id string, workspace_id string, created_at timestamp",
        dated_by="created_at",
    ),
    "outbox": TableSpec(
        """channel string, run_id string, job_id string, instance string, cycle_time timestamp,
        message_key string, payload string""",
        dated_by="cycle_time",
    ),
    "reported_runs": TableSpec(
        """platform string, run_id string, visible_from timestamp, visible_until timestamp, job_id string,
        instance string, status string, start_time timestamp, end_time timestamp, updated_at timestamp, run_url string,
        observed_at timestamp, poll_id bigint, position int, feed_file string""",
        key=("platform", "run_id"),
        dated_by="observed_at",
    ),
    "feed_files": TableSpec(
        "platform string, path string, since timestamp", dated_by="since"
    ),
    # Typed feeds, and quarantined or rejected input.
    "flow_observations": TableSpec(
        """poll_id bigint, instance string, observed_at timestamp, job_id string, run_id string,
        status string, start_time timestamp, end_time timestamp, updated_at timestamp, error_message string""",
        dated_by="observed_at",
    ),
    "job_observations": TableSpec(
        """poll_id bigint, position int, instance string, observed_at timestamp, job_id string,
        run_id string, status string, start_time timestamp, end_time timestamp, run_name string,
        run_url string""",
        dated_by="observed_at",
    ),
    "quarantine": TableSpec(
        "platform string, poll_id bigint, position int, instance string, observed_at timestamp, reason string",
        dated_by="observed_at",
    ),
    "refused_requests": _REJECTED_REQUESTS_TABLE,
    "refused_changes": _REJECTED_REQUESTS_TABLE,
    "unmapped_job_types": TableSpec(
        "platform string, job_type string, row_count bigint"
    ),
    "unidentified_history": _HISTORY_TABLE,
    # Published for the dashboard.
    "job_report": TableSpec(
        """job_id string, platform string, instance string, job_url string, job_name string,
        data_product string, is_tracking string, schedule string, not_started_flag string,
        estimated_duration int"""
    ),
    "run_report": TableSpec(
        """job_id string, run_id string, status string, report_date date, start_local timestamp,
        end_local timestamp, schedule_local string, duration_minutes bigint, run_url string,
        as_of_date date, long_running_flag string"""
    ),
    "failure_report": TableSpec(
        """job_id string, run_id string, error_message string, report_date date, start_local timestamp,
        end_local timestamp, failed_local timestamp, schedule_utc string, duration_minutes bigint,
        run_url string, as_of_date date"""
    ),
    # Maintained by the streaming jobs.
    "run_marks": TableSpec(
        f"run_id string, first_seen {_OBSERVATION_ORDER_TYPE}, last_seen {_OBSERVATION_ORDER_TYPE}, first_failed {_OBSERVATION_ORDER_TYPE}",
        key=("run_id",),
        dated_by="last_seen.observed_at",
    ),
    "cleared_failures": _FAILURE_LOG_TABLE,
    "alerted_job_runs": TableSpec(
        """run_id string, job_id string, instance string, first_failed_at timestamp, failure_reason string,
        poll_id bigint, position int""",
        key=("run_id",),
        dated_by="first_failed_at",
    ),
    "routed_failures": TableSpec(
        """run_id string, instance string, job_id string, local_day date, seen_at timestamp,
        incidents_on boolean, data_product string, owner string""",
        key=("run_id",),
        dated_by="local_day",
    ),
    "incidents": TableSpec(
        """instance string, job_id string, local_day date, opened_by string, opened_at timestamp,
        failure_count bigint, data_product string, owner string""",
        key=("instance", "job_id", "local_day"),
        dated_by="local_day",
    ),
    "rerun_states": TableSpec(
        """platform string, run_id string, job_id string, instance string, status string,
        start_time timestamp, end_time timestamp, updated_at timestamp, run_url string""",
        key=("platform", "run_id"),
    ),
    "repairs": TableSpec(
        """platform string, run_id string, job_id string, instance string, rerun_id string,
        rerun_start timestamp, rerun_end timestamp, rerun_url string""",
        key=("platform", "run_id"),
    ),
    "overdue_runs": TableSpec(
        """platform string, instance string, job_id string, run_id string, estimated_duration int,
        flagged_at timestamp, longest_minutes bigint""",
        key=("platform", "instance", "job_id", "run_id"),
        dated_by="flagged_at",
    ),
    "status_sightings": TableSpec(
        """platform string, instance string, hour_start timestamp, status string, run_id string, poll_id bigint,
        position int""",
        dated_by="hour_start",
    ),
    "hourly_status": TableSpec(
        """platform string, instance string, hour_start timestamp, status string, observations bigint,
        run_count bigint""",
        key=("platform", "instance", "hour_start", "status"),
        dated_by="hour_start",
    ),
    "observed_days": TableSpec(
        "platform string, day date, last_seen timestamp", dated_by="day"
    ),
    "start_ranges": TableSpec(
        """platform string, instance string, job_id string, period bigint, day date, first_start timestamp,
        last_start timestamp""",
        key=("platform", "instance", "job_id", "period", "day"),
        dated_by="day",
    ),
    "missed_slots": TableSpec(
        "platform string, instance string, job_id string, due_at timestamp, closed_at timestamp",
        key=("platform", "instance", "job_id", "due_at"),
        dated_by="due_at",
    ),
    "failure_sightings": TableSpec(
        "platform string, instance string, observed_at timestamp, job_id string, run_id string",
        dated_by="observed_at",
    ),
    "failure_periods": TableSpec(
        "platform string, instance string, period bigint, first_seen timestamp, last_seen timestamp",
        key=("platform", "instance", "period"),
        dated_by="first_seen",
    ),
    "failure_bursts": TableSpec(
        """platform string, instance string, period bigint, first_seen timestamp, last_seen timestamp,
        run_count bigint, job_count bigint""",
        key=("platform", "instance", "period"),
        dated_by="first_seen",
    ),
    "applied_requests": TableSpec(
        """request_id bigint, kind string, requested_at timestamp, payload string, platform string, instance string,
        job_id string""",
        dated_by="requested_at",
    ),
    "original_registrations": TableSpec(
        """platform string, job_id string, instance string, subscription_id string, resource_group string,
        data_product string, schedule string, job_type string, is_tracking string, job_url string,
        job_name string, estimated_duration int, incident_creation int, request_id bigint"""
    ),
    "judged_failures": TableSpec(
        """platform string, run_id string, instance string, job_id string, detected_at timestamp, request_id bigint,
        alert boolean, incidents_on boolean, data_product string, poll_id bigint, position int, error_message string""",
        key=("platform", "run_id"),
        dated_by="detected_at",
    ),
}


def get_table_columns(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return TABLES[table].columns
