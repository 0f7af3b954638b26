"""Catalog of all built-in queries, keyed by name."""

from __future__ import annotations

from inspect import getmembers, isfunction

from runwatch.queries import (
    analytics,
    audits,
    dashboard,
    feeds,
    models,
    notifications,
    recovery,
    schedule,
    state,
    streams,
)

MODULES = (
    feeds,
    schedule,
    state,
    notifications,
    recovery,
    dashboard,
    audits,
    analytics,
    models,
    streams,
)

QUERIES = {
    name: query
    for module in MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
