"""Reconcile ticket system replies so that the incident log and later alerts use the assigned ticket numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.text import non_empty, render_template
from runwatch.functions.times import local_date
from runwatch.functions.variants import as_text, with_parsed_json
from runwatch.operators.incidents import DISABLED, incident_id
from runwatch.operators.keyed import first_per_key, lookup
from runwatch.operators.notifications import INCIDENT, MESSAGE_KEYS, incident_label
from runwatch.sources.scratch import materialize, scratch_scope
from runwatch.sources.store import StateStore, upsert

HTTP_CREATED = 201
_CONFIRMATION_ORDER = ["confirmed_at", "ticket_number"]


def apply_ticket_replies(store: StateStore, replies: DataFrame) -> None:
    """Record each sent ticket's earliest confirmation and replace its id in the incident log with the ticket number.

    ``replies`` has the ``ticket_replies`` schema. Malformed, duplicate and out-of-order replies are tolerated.
    """
    existing = store.read("confirmed_tickets")
    with scratch_scope(store.spark):
        incoming = _get_earliest_confirmations(replies).join(
            _read_outbox_tickets(store), "message_key", "left_semi"
        )
        updated = materialize(
            first_per_key(
                existing.unionByName(incoming), ["message_key"], _CONFIRMATION_ORDER
            ).subtract(existing)
        )
        incident_log = store.read("incident_log").withColumn(
            "local_day", local_date("created_at", store.rules)
        )
        stale_entries = (
            incident_log.withColumn("message_key", _ticket_key(incident_id()))
            .join(updated, "message_key")
            .join(
                existing.select("message_key", F.col("ticket_number").alias("former")),
                "message_key",
                "left",
            )
            .filter(F.col("incident").isin(incident_id(), F.col("former")))
        )
        log_change = upsert(
            "incident_log",
            stale_entries.withColumn("incident", F.col("ticket_number")),
            deleted=stale_entries,
        )
        store.commit(
            "ticket-replies", [upsert("confirmed_tickets", updated), log_change]
        )


def get_unconfirmed_tickets(store: StateStore) -> DataFrame:
    """Return outbox tickets that have no confirmation, so they can be retried."""
    return _read_outbox_tickets(store).join(
        store.read("confirmed_tickets"), "message_key", "left_anti"
    )


def with_ticket_states(decisions: DataFrame, confirmed_tickets: DataFrame) -> DataFrame:
    """Return decisions that have an incident, adding ``state`` (logged, confirmed or pending), ticket number and label."""
    keyed_decisions = decisions.filter(F.col("decision") != DISABLED).withColumn(
        "message_key", F.when(F.isnotnull("opened_by"), _ticket_key(F.col("incident")))
    )
    state = (
        F.when(F.isnull("opened_by"), "logged")
        .when(F.isnull("confirmed_at"), "pending")
        .otherwise("confirmed")
    )
    return (
        lookup(keyed_decisions, confirmed_tickets, ["message_key"], "left")
        .withColumns(
            {
                "state": state,
                "ticket_number": F.coalesce("ticket_number", "logged_incident"),
            }
        )
        .withColumn(
            "incident_label",
            F.when(F.col("state") != "pending", incident_label("ticket_number")),
        )
    )


def _get_earliest_confirmations(replies: DataFrame) -> DataFrame:
    successful_replies = replies.filter(F.col("status") == HTTP_CREATED)
    parsed = with_parsed_json(
        successful_replies, "body", "struct<result: struct<number: variant>>", "read"
    )
    ticket_number = non_empty(as_text(F.col("read.result.number"))).alias(
        "ticket_number"
    )
    confirmations = parsed.select(
        "message_key", ticket_number, F.col("replied_at").alias("confirmed_at")
    ).dropna()
    return first_per_key(confirmations, ["message_key"], _CONFIRMATION_ORDER)


def _read_outbox_tickets(store: StateStore) -> DataFrame:
    return store.read("outbox").filter(F.col("channel") == INCIDENT)


def _ticket_key(incident: Column) -> Column:
    return render_template(MESSAGE_KEYS[INCIDENT], incident=incident)
