"""Generate alerts and incidents from the live feeds. Late data corrects the tables but never duplicates a message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runwatch.operators import incidents, notifications
from runwatch.operators.incidents import INCIDENT_KEY
from runwatch.operators.keyed import anti_join, first_per_key, lookup, union_all
from runwatch.operators.registry import filter_by_jobs, tracked_jobs, with_run_url
from runwatch.operators.run_state import to_run_events, get_first_failures
from runwatch.operators.snapshots import OBSERVATION_ORDER
from runwatch.plans import notify
from runwatch.plans.views import StreamingViews, Views
from runwatch.schemas import JOB_KEY, get_table_columns
from runwatch.settings import FLOW, JOB
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append, upsert
from runwatch.streaming.runner import AVAILABLE_NOW, Pace, start


def stream_job_alerts(store: StateStore, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Send one alert per failed run of a tracked job, and record the alerted runs in ``alerted_job_runs``.

    Each batch uses the registry as of its processing time.
    """
    columns = [
        *JOB_KEY,
        "run_id",
        "status",
        "run_name",
        "run_url",
        "error_message",
        *OBSERVATION_ORDER,
    ]
    observations = (
        StreamingViews(store, [JOB], pace.source_options)
        .failed_observations()
        .select(*columns)
    )

    def deduplicate_batch(batch: DataFrame) -> DataFrame:
        return first_per_key(batch, ["run_id", *JOB_KEY], OBSERVATION_ORDER)

    def process_batch(batch: DataFrame) -> list[TableChange]:
        registry = Views(store, [JOB]).registry
        failures = materialize(
            first_per_key(
                filter_by_jobs(batch, tracked_jobs(registry)),
                ["run_id"],
                OBSERVATION_ORDER,
            )
        )
        alerts = notifications.build_job_alerts(
            to_run_events(failures), registry, store.read("alert_log"), store.rules
        )
        existing_runs = store.read("alerted_job_runs").join(
            failures, "run_id", "left_semi"
        )
        alerted_failures = failures.join(
            alerts.select("run_id").union(existing_runs.select("run_id")),
            "run_id",
            "left_semi",
        )
        incoming_runs = alerted_failures.withColumnsRenamed(
            {"observed_at": "first_failed_at", "error_message": "failure_reason"}
        )
        earliest_failures = first_per_key(
            union_all([incoming_runs, existing_runs]),
            ["run_id"],
            ["first_failed_at", "poll_id", "position"],
        )
        return [
            upsert("alerted_job_runs", earliest_failures),
            append("alert_log", notifications.build_alert_log_entries(alerts)),
            notify.enqueue_messages(
                store,
                [notifications.to_outbox_messages(alerts, notifications.JOB_ALERT)],
            ),
        ]

    return start(
        "job-alerts", observations, store, process_batch, pace, deduplicate_batch
    )


def stream_incidents(store: StateStore, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
    """Maintain one ``incidents`` row per flow and local day, with one ticket per incident and one alert per failure.

    A late observation can move a failure to another day, so each batch re-aggregates exactly
    the incidents that its failures are added to or removed from.
    """
    failures = get_first_failures(
        StreamingViews(store, [FLOW], pace.source_options).failed_observations()
    )

    def process_batch(batch: DataFrame) -> list[TableChange]:
        views = Views(store, [FLOW])
        existing_failures = store.read("routed_failures")
        new_events = to_run_events(
            incidents.new_flow_failures(
                batch, views.runs.join(existing_failures, "run_id", "left_anti")
            )
        )
        routed_failures = notify.route_flow_failures(
            views, with_run_url(new_events, views.registry, store.rules)
        )
        logged_incidents = incidents.find_logged_incidents(
            store.read("incident_log"), to_run_events(batch), store.rules
        )
        decisions = materialize(
            incidents.decide_incidents(routed_failures, logged_incidents, store.rules)
        )
        updated_failures = decisions.select(*get_table_columns("routed_failures"))
        affected_keys = (
            existing_failures.join(batch, "run_id", "left_semi")
            .unionByName(updated_failures)
            .select(*INCIDENT_KEY)
            .distinct()
        )
        merged_failures = existing_failures.join(
            batch, "run_id", "left_anti"
        ).unionByName(updated_failures)
        updated_incidents = incidents.summarize_incidents(
            lookup(merged_failures, affected_keys, INCIDENT_KEY, "left_semi")
        )
        existing_alerts = store.read("outbox").filter(
            F.col("channel") == notifications.FLOW_ALERT
        )
        messages = anti_join(
            notifications.build_flow_messages(decisions, store.rules),
            existing_alerts,
            ["channel", "run_id"],
        )
        return [
            upsert("routed_failures", updated_failures, deleted=batch),
            upsert("incidents", updated_incidents, deleted=affected_keys),
            append("incident_log", incidents.build_incident_log_entries(decisions)),
            append("outbox", messages),
        ]

    return start("incidents", failures, store, process_batch, pace)
