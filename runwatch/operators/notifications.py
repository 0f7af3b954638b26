"""Tickets and chat alerts, and their form in the outbox from which a sender delivers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE
from runwatch.functions.text import non_empty, fill_null, render_template
from runwatch.operators.incidents import DISABLED, DUPLICATE, NEW
from runwatch.operators.keyed import anti_join, lookup
from runwatch.operators.registry import tracked_jobs
from runwatch.operators.run_state import get_first_failures
from runwatch.schemas import JOB_KEY
from runwatch.settings import DEFAULT_RULES, FLOW, JOB, Rules

INCIDENT = "incident"
FLOW_ALERT = "flow_alert"
JOB_ALERT = "job_alert"
FAILURE_ALERT = "failure_alert"

# The wording of tickets and alerts.
PRIORITIES = {1: "1 - high", 2: "2 - medium", 3: "3 - low"}
TICKET_SUMMARY = "{product} | {job_id} has failed on {day}. Please take action."
TICKET_DESCRIPTION = """\
Data Product: {product}
Pipeline: {job_id}
Instance: {instance}
Failed On: {day}

Error Message:
{message}

Run URL: {link}"""
DISABLED_LABEL = "Incident creation is disabled"
DUPLICATE_LABEL = "Incident already created today - {incident}"

# What makes a message unique. A flow run that is retried and fails anew is alerted again.
MESSAGE_KEYS = {
    INCIDENT: "incident/{incident}",
    FLOW_ALERT: "flow_alert/{seen}/{run_id}",
    JOB_ALERT: "job_alert/{run_id}",
    FAILURE_ALERT: "failure_alert/{platform}/{run_id}",
}


def build_incident_tickets(
    decisions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The ticket for each new incident. Its payload leaves out an unknown assignee and keeps other nulls."""
    blanks = {
        "product": fill_null(non_empty("data_product"), rules.unknown_product),
        "day": F.date_format("local_day", "dd-MMM-yyyy"),
        "message": fill_null("error_message", ""),
        "link": fill_null("run_url", ""),
    }
    ticket = {
        "short_description": render_template(TICKET_SUMMARY, **blanks),
        "description": render_template(TICKET_DESCRIPTION, **blanks),
        "cmdb_ci": F.col("config_item"),
        "assigned_to": non_empty("assignee_id"),
        "urgency": F.lit(PRIORITIES.get(rules.ticket_urgency, PRIORITIES[3])),
        "impact": F.lit(PRIORITIES.get(rules.ticket_impact, PRIORITIES[3])),
    }
    fields = _fields(
        **{name: F.col(name) for name in ticket},
        **{name: F.lit(value) for name, value in rules.ticket_fields},
    )
    payload = F.to_json(
        F.map_filter(
            fields, lambda name, value: (name != "assigned_to") | value.isNotNull()
        )
    )
    return (
        decisions.filter(F.col("decision") == NEW)
        .withColumns(ticket)
        .withColumn("payload", payload)
    )


def incident_label(incident_column: str) -> Column:
    """What an alert says became of its failure's incident."""
    decision = F.col("decision")
    incident = fill_null(incident_column, "")
    return (
        F.when(decision == DISABLED, DISABLED_LABEL)
        .when(
            decision == DUPLICATE, render_template(DUPLICATE_LABEL, incident=incident)
        )
        .otherwise(incident)
    )


def build_flow_alerts(decisions: DataFrame) -> DataFrame:
    """The alert for every routed flow failure, labeled with what became of its incident."""
    label = incident_label("incident")
    payload = _fields(
        incidentNumber="incident_label",
        source=F.lit(FLOW),
        factoryName="instance",
        pipelineName="job_id",
        errorMessage="error_message",
        dataProduct="data_product",
        pocName="owner",
        runUrl="run_url",
    )
    labeled = decisions.withColumns(
        {"incident_label": label, "error_message": fill_null("error_message", "")}
    )
    return labeled.withColumn("payload", F.to_json(payload))


def get_tracked_job_failures(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Each run's first observation as a failure of a tracked job."""
    failed = observations.filter(
        (F.col("platform") == JOB) & (F.col("status") == FAILURE)
    )
    return get_first_failures(
        lookup(
            failed,
            _get_job_products(registry),
            JOB_KEY,
            "left_semi",
            spread_by=["poll_id"],
        )
    )


def build_job_alerts(
    failures: DataFrame,
    registry: DataFrame,
    alert_log: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The alert for each failed job run that has never been alerted. Jobs raise no incidents."""
    unalerted = anti_join(failures, alert_log, ["run_id"])
    alerts = lookup(
        unalerted, _get_job_products(registry), JOB_KEY, "left"
    ).withColumns(
        {
            "data_product": fill_null("data_product", rules.unknown_product),
            "job_name": F.coalesce(
                non_empty("run_name"), render_template("Job {job_id}")
            ),
            "failure_reason": F.col("error_message"),
            "run_url": fill_null("run_url", ""),
        }
    )
    payload = _fields(
        dataProduct="data_product",
        jobName="job_name",
        jobId="job_id",
        failureReason="failure_reason",
        runUrl="run_url",
    )
    return alerts.withColumn("payload", F.to_json(payload))


def build_alert_log_entries(alerts: DataFrame) -> DataFrame:
    """The rows to add to the alert log."""
    return alerts.select(
        "job_id",
        "run_id",
        F.col("instance").alias("workspace_id"),
        F.col("seen_at").alias("created_at"),
    )


def to_outbox_messages(notifications: DataFrame, channel: str) -> DataFrame:
    """Tickets or alerts as outbox rows, under a key that is the same on every replay."""
    key = render_template(
        MESSAGE_KEYS[channel], seen=F.unix_millis("seen_at").cast("string")
    )
    return notifications.select(
        F.lit(channel).alias("channel"),
        "run_id",
        "job_id",
        "instance",
        F.col("seen_at").alias("cycle_time"),
        key.alias("message_key"),
        "payload",
    )


def build_flow_messages(
    decisions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The outbox rows for decided flow failures: a ticket per new incident and an alert per failure."""
    tickets = to_outbox_messages(build_incident_tickets(decisions, rules), INCIDENT)
    return tickets.unionByName(
        to_outbox_messages(build_flow_alerts(decisions), FLOW_ALERT)
    )


def build_failure_messages(judged: DataFrame) -> DataFrame:
    """One outbox alert for each judged failure of either platform."""
    payload = _fields(
        source="platform",
        instance="instance",
        jobId="job_id",
        dataProduct="data_product",
        errorMessage="error_message",
    )
    alerts = judged.withColumns(
        {"seen_at": F.col("detected_at"), "payload": F.to_json(payload)}
    )
    return to_outbox_messages(alerts, FAILURE_ALERT)


def _get_job_products(registry: DataFrame) -> DataFrame:
    tracked = tracked_jobs(registry).filter(F.col("platform") == JOB)
    return tracked.groupBy(*JOB_KEY).agg(
        F.min(non_empty("data_product")).alias("data_product")
    )


def _fields(**values: Column | str) -> Column:
    """Named values as a map, which unlike a struct keeps its nulls when written as JSON."""
    return F.create_map(
        *(part for name, value in values.items() for part in (F.lit(name), value))
    )
