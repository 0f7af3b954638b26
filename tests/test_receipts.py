"""Tests for updating incident numbers from ticket system replies. All replies are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

from runwatch import FLOW
from runwatch.plans.monitor import run_cycle
from runwatch.plans.receipts import apply_ticket_replies, get_unconfirmed_tickets
from tests.support.builders import (
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    append_table_file,
)


def test_earliest_confirmation_sets_incident_number_used_in_later_alerts(
    folder_with, store_on
):
    feed = [
        flow_answer("r1", "Failed", utc_time("09:04"), utc_time("09:01")),
        flow_answer("r2", "Failed", utc_time("09:09"), utc_time("09:07")),
    ]
    folder = folder_with(
        flow_registry=[flow_registration(schedule="09:00,09:06")], flow_feed=feed
    )
    store = store_on(folder)
    run_cycle(store, FLOW, utc_time("09:05"))
    (message_key,) = collect_by_key(
        get_unconfirmed_tickets(store), "message_key", "run_id"
    )

    def process_replies(*replies: tuple[str, int, str | None]) -> tuple[list[str], int]:
        rows = [
            {
                "message_key": message_key,
                "replied_at": utc_time(reply_time),
                "status": status,
                "body": body,
            }
            for reply_time, status, body in replies
        ]
        append_table_file(
            Path(folder),
            "ticket_replies",
            [*rows, rows[0] | {"message_key": "never sent"}],
        )
        apply_ticket_replies(store, store.read("ticket_replies"))
        return (
            list(collect_by_key(store.read("incident_log"), "incident", "job_id")),
            get_unconfirmed_tickets(store).count(),
        )

    def make_reply_body(ticket_number) -> str:
        return json.dumps({"result": {"number": ticket_number}})

    invalid_replies = [
        ("09:05", 201, body)
        for body in (
            None,
            "<html>",
            '{"result": []}',
            make_reply_body(""),
            make_reply_body(7),
        )
    ]
    assert process_replies(
        ("09:05", 503, make_reply_body("INC1")), *invalid_replies
    ) == ([message_key.removeprefix("incident/")], 1)
    assert process_replies(("09:08", 201, make_reply_body("INC2"))) == (["INC2"], 0)
    assert process_replies(
        ("09:06", 201, make_reply_body("INC9")),
        ("09:06", 201, make_reply_body("INC10")),
    ) == (["INC10"], 0)
    assert process_replies(("09:06", 201, make_reply_body("INC10"))) == (["INC10"], 0)
    assert store.read("confirmed_tickets").count() == 1

    run_cycle(store, FLOW, utc_time("09:10"))
    (alert,) = collect_by_key(
        store.read("outbox").filter("run_id = 'r2'"), "payload", "channel"
    )
    assert (
        json.loads(alert)["incidentNumber"] == "Incident already created today - INC10"
    )
