"""Apply bulk registry changes, and evaluate failures against the settings in effect at detection time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.text import non_empty, fill_null
from runwatch.operators.keyed import first_per_key, lookup, union_all
from runwatch.operators.ordered import totals_before
from runwatch.operators.registry import filter_by_jobs, parse_requests, unify_registries
from runwatch.schemas import PLATFORM_JOB_KEY, get_table_columns
from runwatch.settings import DEFAULT_RULES, PLATFORMS, Rules

_REGISTRATION_COLUMNS = get_table_columns("original_registrations")
SETTING_COLUMNS = [
    name
    for name in _REGISTRATION_COLUMNS
    if name not in (*PLATFORM_JOB_KEY, "request_id")
]
_CHANGE_ORDER = ["requested_at", "request_id"]


def parse_changes(requests: DataFrame) -> DataFrame:
    """Parse flow and job requests with `registry.parse_requests` into the unified registry schema."""
    return unify_registries(
        {platform: parse_requests(requests, platform) for platform in PLATFORMS}
    )


def apply_changes(
    registry: DataFrame, changes: DataFrame, salted: bool = True
) -> DataFrame:
    """Update every registration of a job with the latest requested value for each setting.

    Adds ``change_id``, the id of the job's latest request. Applying the same changes is idempotent.
    ``salted`` is passed to `lookup`.
    """
    latest_changes = changes.groupBy(*PLATFORM_JOB_KEY).agg(
        F.max(F.struct(*_CHANGE_ORDER))["request_id"].alias("change_id"),
        *(
            F.max(_setting_update(name)).alias(f"set_{name}")
            for name in SETTING_COLUMNS
        ),
    )
    joined_df = lookup(
        registry,
        latest_changes,
        PLATFORM_JOB_KEY,
        "left",
        spread_by=SETTING_COLUMNS,
        salted=salted,
    )
    updated_values = {
        name: F.nvl2(f"set_{name}", f"set_{name}.value", name)
        for name in SETTING_COLUMNS
    }
    return joined_df.withColumns(updated_values).select(*registry.columns, "change_id")


def with_requested_jobs(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a registry row from the earliest request for each unregistered job, flagged ``by_request``."""
    new_jobs = first_per_key(
        filter_by_jobs(changes, registry, "left_anti", "request_id"),
        PLATFORM_JOB_KEY,
        _CHANGE_ORDER,
    )
    sources = ((registry, False), (new_jobs, True))
    return union_all(
        df.select(*_REGISTRATION_COLUMNS, F.lit(is_new).alias("by_request"))
        for df, is_new in sources
    )


def evaluate_failures(
    failures: DataFrame,
    registry: DataFrame,
    changes: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the latest ``request_id``, alert and incident flags, and data product as of each failure's ``detected_at``.

    ``registry`` is the output of `with_requested_jobs` before any change is applied. Failures and changes
    are unioned into one timeline instead of being joined.
    """
    setting_names = ("job_type", "is_tracking", "incident_creation", "data_product")
    updates = {
        "request": F.struct(*_CHANGE_ORDER),
        **{f"set_{name}": _setting_update(name) for name in setting_names},
    }
    detected_at = F.col("requested_at").alias("detected_at")
    change_events = changes.withColumns(updates).select(
        *PLATFORM_JOB_KEY, detected_at, *updates
    )
    running_aggregates = {name: (F.max, F.col(name)) for name in updates}
    timeline = union_all([change_events, failures])
    as_of_df = totals_before(
        timeline,
        PLATFORM_JOB_KEY,
        ["detected_at", "run_id", "request"],
        running_aggregates,
    )

    tracking_flags = F.struct(
        (F.col("job_type") == F.col("platform")).alias("typed"),
        F.expr("is_tracking = 'Y' AS on"),
    )
    original_settings = registry.groupBy(*PLATFORM_JOB_KEY).agg(
        F.bool_or("by_request").alias("by_request"),
        F.collect_set(tracking_flags).alias("switches"),
        F.bool_or(F.col("incident_creation") == 1).alias("any_incidents"),
        F.min(non_empty("data_product")).alias("product"),
    )

    def resolve_setting(name: str, transform, original: Column) -> Column:
        is_registered = ~F.col("by_request") | F.col("request").isNotNull()
        return F.when(
            is_registered,
            F.nvl2(f"set_{name}", transform(F.col(f"set_{name}.value")), original),
        )

    def was_tracked(original: Column) -> Column:
        type_matches = resolve_setting(
            "job_type", lambda value: value == F.col("platform"), original["typed"]
        )
        return type_matches & resolve_setting(
            "is_tracking", lambda value: value == "Y", original["on"]
        )

    joined_df = lookup(
        as_of_df.dropna(subset="run_id"), original_settings, PLATFORM_JOB_KEY, "left"
    )
    return joined_df.select(
        *failures.columns,
        "request.request_id",
        F.exists("switches", was_tracked).eqNullSafe(True).alias("alert"),
        resolve_setting(
            "incident_creation", lambda value: value == 1, F.col("any_incidents")
        )
        .eqNullSafe(True)
        .alias("incidents_on"),
        fill_null(
            resolve_setting("data_product", non_empty, F.col("product")),
            rules.unknown_product,
        ).alias("data_product"),
    )


def _setting_update(name: str) -> Column:
    """Return a struct of a change's sort keys and new setting value, or null if it does not provide the setting."""
    return F.when(
        F.array_contains("given", name),
        F.struct(*_CHANGE_ORDER, F.col(name).alias("value")),
    )
