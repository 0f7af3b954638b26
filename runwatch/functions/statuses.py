"""Status constants, status normalization and criteria for active, failed and long-running runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.settings import DEFAULT_RULES, Rules

SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
RUNNING = "RUNNING"
QUEUED = "QUEUED"
UNKNOWN = "UNKNOWN"
NOT_STARTED = "NOT STARTED"

# Stored aliases of each state; older rows contain raw platform statuses.
ACTIVE_STATUSES = (RUNNING, "INPROGRESS", QUEUED)
FAILED_STATUSES = (FAILURE, "FAILED")

# Mappings from platform statuses to stored statuses.
FLOW_STATUSES = {
    "SUCCEEDED": SUCCESS,
    "FAILED": FAILURE,
    "INPROGRESS": RUNNING,
    "IN PROGRESS": RUNNING,
}
JOB_LIFE_CYCLES = {
    "PENDING": QUEUED,
    "QUEUED": QUEUED,
    "RUNNING": RUNNING,
    "TERMINATING": RUNNING,
    "INTERNAL_ERROR": FAILURE,
    "SKIPPED": "SKIPPED",
}
JOB_FAILED_RESULTS = ("FAILED", "TIMEDOUT")


def status_in(*statuses: str) -> Column:
    """Check whether the uppercased ``status`` column is one of ``statuses``."""
    return F.upper("status").isin(*statuses)


def normalize_flow_status(raw_status: Column) -> Column:
    """Map a raw flow status to its stored value. Unmapped statuses pass through in uppercase."""
    upper_status = F.upper(raw_status)
    return F.coalesce(_map_status(upper_status, FLOW_STATUSES), upper_status)


def derive_job_status(life_cycle: Column, result: Column) -> Column:
    """Derive a job's status from its life cycle state or, once it has terminated, its result state."""
    life_cycle_state = F.upper(life_cycle)
    result_state = F.upper(result)
    terminal_status = F.when(result_state.isin(*JOB_FAILED_RESULTS), FAILURE).otherwise(
        result_state
    )
    status = F.when(life_cycle_state == "TERMINATED", terminal_status).otherwise(
        _map_status(life_cycle_state, JOB_LIFE_CYCLES)
    )
    return F.coalesce(status, F.lit(UNKNOWN))


def canonical_status(status: Column | str) -> Column:
    """Normalize a stored status to its canonical value."""
    upper_status = F.upper(status)
    return F.coalesce(
        _map_status(upper_status, {"FAILED": FAILURE, "INPROGRESS": RUNNING}),
        upper_status,
    )


def is_long_running(
    minutes: Column, estimate: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Check whether a duration, as a percentage of its estimate, exceeds the threshold for the estimate's tier."""
    thresholds = (
        (
            F.lit(percent)
            if max_estimate is None
            else F.when(estimate <= max_estimate, percent)
        )
        for max_estimate, percent in rules.long_running_tiers
    )
    return minutes * 100 > estimate.cast("bigint") * F.coalesce(*thresholds)


def _map_status(status: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)),
        status,
    )
