"""Monitoring of scheduled flows and jobs, as Spark batch and streaming jobs."""

from runwatch.session import build_session
from runwatch.settings import DEFAULT_RULES, FLOW, JOB, PLATFORMS, Rules
from runwatch.sources.store import StateStore
from runwatch.sources.tables import Tables

__all__ = [
    "DEFAULT_RULES",
    "FLOW",
    "JOB",
    "PLATFORMS",
    "Rules",
    "StateStore",
    "Tables",
    "build_session",
]
