"""Raise incidents and alerts through a transactional outbox.

Each message is written to the outbox in the same commit as the log row that marks it as sent, so an
interruption can neither lose nor duplicate it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE
from runwatch.functions.times import instant
from runwatch.operators import incidents, notifications
from runwatch.operators.keyed import anti_join, first_per_key, union_all
from runwatch.operators.registry import with_run_url
from runwatch.operators.run_state import to_run_events, get_first_failures
from runwatch.plans.views import Views
from runwatch.settings import FLOW, JOB
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append


def enqueue_messages(store: StateStore, messages: Iterable[DataFrame]) -> TableChange:
    """Return a change that appends messages to the outbox, skipping any whose ``message_key`` already exists."""
    return append(
        "outbox", anti_join(union_all(messages), store.read("outbox"), ["message_key"])
    )


def route_flow_failures(views: Views, failures: DataFrame) -> DataFrame:
    """Route flow failures using the stored registry and product configuration."""
    return incidents.add_failure_routes(
        failures, views.registry, views.tables.read("product_config"), views.rules
    )


def build_failure_notifications(
    views: Views, failures: DataFrame, since: datetime
) -> tuple[list[TableChange], list[DataFrame]]:
    """Build the notification log changes and messages for failed runs polled from ``since`` on.

    A flow failure is new if the run was not stored as failed before its poll. A job failure is
    new if no alert has been sent for the run.
    """
    changes, messages = [], []
    if FLOW in views.platforms:
        new_failures = failures.filter(
            (F.col("platform") == FLOW) & ~F.upper("stored.status").eqNullSafe(FAILURE)
        )
        recent_incidents = views.tables.read("incident_log").filter(
            F.col("created_at") >= instant(since - timedelta(days=1))
        )
        decisions = materialize(
            incidents.decide_incidents(
                route_flow_failures(views, new_failures.drop("stored")),
                recent_incidents,
                views.rules,
            )
        )
        changes.append(
            append("incident_log", incidents.build_incident_log_entries(decisions))
        )
        messages.append(notifications.build_flow_messages(decisions, views.rules))
    if JOB in views.platforms:
        first_failures = first_per_key(
            failures.filter(F.col("platform") == JOB).drop("stored"),
            ["run_id"],
            ["seen_at"],
        )
        alert_log = views.tables.read("alert_log")
        alerts = materialize(
            notifications.build_job_alerts(
                first_failures, views.registry, alert_log, views.rules
            )
        )
        changes.append(
            append("alert_log", notifications.build_alert_log_entries(alerts))
        )
        messages.append(
            notifications.to_outbox_messages(alerts, notifications.JOB_ALERT)
        )
    return changes, messages


def get_new_flow_failures(views: Views) -> DataFrame:
    """Return each flow run's first failure in the feed, excluding runs already stored as failed.

    The observation time is used as the detection time.
    """
    return to_run_events(
        incidents.new_flow_failures(
            get_first_failures(views.failed_observations()), views.runs
        )
    )


def raise_flow_incidents(store: StateStore) -> DataFrame:
    """Open incidents and enqueue tickets and alerts for new flow failures in the feed. Return the decisions."""
    views = Views(store, [FLOW])
    failures = with_run_url(get_new_flow_failures(views), views.registry, store.rules)
    routed_failures = materialize(route_flow_failures(views, failures))
    decisions = materialize(
        incidents.decide_incidents(
            routed_failures, store.read("incident_log"), store.rules
        )
    )
    changes = [
        append("incident_log", incidents.build_incident_log_entries(decisions)),
        enqueue_messages(
            store, [notifications.build_flow_messages(decisions, store.rules)]
        ),
    ]
    store.commit("flow-incidents", changes)
    return decisions


def alert_job_failures(store: StateStore) -> DataFrame:
    """Enqueue and return one alert per failed run of a tracked job in the feed, skipping runs already alerted."""
    views = Views(store, [JOB])
    failures = to_run_events(
        notifications.get_tracked_job_failures(
            views.failed_observations(), views.registry
        )
    )
    alerts = materialize(
        notifications.build_job_alerts(
            failures, views.registry, store.read("alert_log"), store.rules
        )
    )
    changes = [
        append("alert_log", notifications.build_alert_log_entries(alerts)),
        enqueue_messages(
            store, [notifications.to_outbox_messages(alerts, notifications.JOB_ALERT)]
        ),
    ]
    store.commit("job-alerts", changes)
    return alerts
