"""Failure notification queries: routing, incidents, tickets, alerts and the outbox."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from runwatch.operators import notifications
from runwatch.plans import monitor, notify
from runwatch.queries.common import AS_OF, create_scratch_store, create_views
from runwatch.settings import FLOW

_RUN_COLUMNS = ["run_id", "instance", "job_id"]


def flow_failure_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flow failures not yet stored as failed, each routed to its data product owner."""
    views = create_views(spark, data_dir, FLOW)
    routed_df = notify.route_flow_failures(
        views, notify.get_new_flow_failures(views)
    ).withColumnRenamed("seen_at", "detected_at")
    routing_columns = [
        "data_product",
        "incidents_on",
        "route",
        "owner",
        "assignee_id",
        "config_item",
    ]
    return routed_df.select(
        *_RUN_COLUMNS, "detected_at", "error_message", *routing_columns
    )


def incident_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log new incidents and return whether each routed flow failure opened one."""
    decisions_df = notify.raise_flow_incidents(create_scratch_store(spark, data_dir))
    return decisions_df.select(
        *_RUN_COLUMNS,
        "local_day",
        "decision",
        "logged_incident",
        "opened_by",
        "incident",
    )


def incident_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open incidents for flow failures in the feed that are not yet stored, and return the incident log."""
    store = create_scratch_store(spark, data_dir)
    notify.raise_flow_incidents(store)
    return store.read("incident_log")


def incident_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox ticket for each new incident."""
    store = create_scratch_store(spark, data_dir)
    tickets_df = notifications.build_incident_tickets(
        notify.raise_flow_incidents(store), store.rules
    )
    ticket_columns = [
        "short_description",
        "description",
        "cmdb_ci",
        "assigned_to",
        "urgency",
        "impact",
    ]
    return tickets_df.select("run_id", *ticket_columns, "payload")


def flow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox chat alert for each routed flow failure."""
    alerts_df = notifications.build_flow_alerts(
        notify.raise_flow_incidents(create_scratch_store(spark, data_dir))
    )
    alert_columns = [
        "incident_label",
        "error_message",
        "data_product",
        "owner",
        "run_url",
    ]
    return alerts_df.select(*_RUN_COLUMNS, "decision", *alert_columns, "payload")


def job_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return one outbox alert per failed run of a tracked job."""
    alerts_df = notify.alert_job_failures(create_scratch_store(spark, data_dir))
    alert_columns = ["data_product", "job_name", "failure_reason", "run_url"]
    return alerts_df.select("run_id", "job_id", "instance", *alert_columns, "payload")


def alert_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the failed job runs in the feed and return the alert log."""
    store = create_scratch_store(spark, data_dir)
    notify.alert_job_failures(store)
    return store.read("alert_log")


def notification_outbox(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Write the tickets and alerts from one cycle of both monitors and return the outbox."""
    store = create_scratch_store(spark, data_dir)
    monitor.write_outbox(store, now)
    return store.read("outbox")
