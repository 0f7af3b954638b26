"""The two monitored platforms and the configurable monitoring rules."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

FLOW = "flow"
JOB = "job"
PLATFORMS = (FLOW, JOB)


@dataclass(frozen=True)
class Rules:
    """Time windows, limits and message text. Operators take an instance, so any rule can be overridden."""

    # Minutes for which a schedule slot stays due.
    flow_window_minutes: int = 180
    job_window_minutes: int = 30
    # Platform listing limits: a poll returns recently updated flow runs and each job's latest runs.
    flow_lookback_hours: int = 48
    listed_runs: int = 10
    # Intervals, in minutes, between monitor cycles and between checks for re-runs.
    tick_minutes: int = 5
    recheck_minutes: int = 15

    # UTC offset of the local time used by reports and the one-incident-per-day rule.
    local_offset_minutes: int = 330
    # UTC start times from which a run recorded yesterday still counts as current.
    worklist_carry_from: str = "18:00"
    report_carry_from: str = "18:30"
    history_days: int = 7
    # (maximum estimate in minutes, allowed duration as a percentage of the estimate); None means no upper bound.
    long_running_tiers: tuple[tuple[int | None, int], ...] = (
        (119, 150),
        (240, 130),
        (None, 115),
    )
    # Failures separated by less than this gap belong to the same burst.
    burst_gap_minutes: int = 15

    # A parameter whose name contains one of these words is treated as a secret, and its value is masked.
    secret_words: tuple[str, ...] = (
        "password",
        "secret",
        "token",
        "api_key",
        "apikey",
        "auth",
        "credential",
    )
    mask: str = "***MASKED***"

    # Failure messages: placeholder text, number of task errors to include, and maximum logged job message length.
    no_message: str = "No failure message available"
    quoted_task_errors: int = 3
    logged_job_message_length: int = 4000

    # Routing fallbacks and links.
    default_product: str = "Default"
    unknown_product: str = "Unknown"
    default_owner: str = "Operations"
    flow_run_url: str = (
        "https://flows.example/runs/{run_id}"
        "?factory=/subscriptions/{subscription_id}/resourceGroups/{resource_group}/factories/{instance}"
    )

    # Ticket priority from 1 (high) to 3 (low), and fields that are the same on every ticket.
    ticket_urgency: int = 3
    ticket_impact: int = 3
    ticket_fields: tuple[tuple[str, str], ...] = (
        ("caller_id", "runwatch"),
        ("contact_type", "Monitoring"),
        ("category", "Data"),
        ("subcategory", "Scheduled runs"),
        ("business_service", "Data platform"),
        ("assignment_group", "Operations"),
        ("work_notes", "Opened by runwatch"),
    )

    @classmethod
    def from_json(cls, json_text: str) -> Rules:
        """Return the default rules with overrides from a JSON object."""
        overrides = json.loads(json_text)
        if unknown_keys := sorted(
            overrides.keys() - {field.name for field in fields(cls)}
        ):
            raise ValueError(f"There are no rules named {unknown_keys}.")
        return cls(**{name: _freeze(value) for name, value in overrides.items()})


def _freeze(value):
    return tuple(map(_freeze, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
