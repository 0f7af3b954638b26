"""Bulk registration of flows, jobs and data products."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.operators import registry, registry_changes
from runwatch.operators.keyed import anti_join, union_all
from runwatch.plans.views import Views
from runwatch.schemas import get_table_columns
from runwatch.settings import PLATFORMS
from runwatch.sources.scratch import materialize
from runwatch.sources.store import TableChange, StateStore, append, replace


def register_jobs(store: StateStore) -> None:
    """Append the requested flows and jobs to their registries and record rejected requests."""
    requests = store.read("registration_requests")
    changes = []
    rejected_dfs = [registry.get_unknown_requests(requests)]
    for platform in PLATFORMS:
        table = registry.REQUEST_TABLES[platform]
        accepted, rejected = registry.build_job_registrations(
            requests, store.read(table), platform
        )
        changes.append(append(table, accepted))
        rejected_dfs.append(rejected)
    store.commit(
        "register-jobs",
        [*changes, record_rejected_requests(store, "refused_requests", rejected_dfs)],
    )


def register_products(store: StateStore) -> None:
    """Register the requested data products with new names and record the other product requests as rejected."""
    requests = store.read("registration_requests")
    accepted, rejected = registry.build_product_registrations(
        requests, store.read("product_config")
    )
    changes = [
        append("product_config", accepted),
        record_rejected_requests(store, "refused_requests", [rejected]),
    ]
    store.commit("register-products", changes)


def update_registrations(store: StateStore, requests: DataFrame) -> DataFrame:
    """Pause, resume or update registered flows and jobs. Return the unified registry with each row's ``change_id``.

    A request applies to every registration that matches both of its ids. Unmatched requests go to ``refused_changes``.
    """
    current_registry = Views(store).registry
    parsed = materialize(registry_changes.parse_changes(requests))
    valid = parsed.filter(F.isnull("reason"))
    # Materialize so both registries reuse one join, and no task holds a join and a write's sort in memory at once.
    updated_registry = materialize(
        registry_changes.apply_changes(current_registry, valid, salted=False)
    )
    unmatched = registry.filter_by_jobs(
        valid, current_registry, "left_anti", salted=False
    ).select(*get_table_columns("registration_requests"))
    unregistered = materialize(unmatched).withColumn("reason", F.lit("unregistered"))
    rejected_dfs = [
        registry.get_unknown_requests(requests, PLATFORMS),
        parsed.dropna(subset="reason"),
        unregistered,
    ]
    changes = [
        replace(
            f"{platform}_registry",
            registry.to_platform_registry(updated_registry, platform),
        )
        for platform in PLATFORMS
    ]
    written = store.commit(
        "update-registrations",
        [*changes, record_rejected_requests(store, "refused_changes", rejected_dfs)],
    )
    return registry.unify_registries(
        {platform: written[f"{platform}_registry"] for platform in PLATFORMS}
    )


def record_rejected_requests(
    store: StateStore, table: str, rejected_dfs: Iterable[DataFrame]
) -> TableChange:
    """Build a change that appends the rejected requests whose ``request_id`` is not already in the table."""
    return append(
        table, anti_join(union_all(rejected_dfs), store.read(table), ["request_id"])
    )
