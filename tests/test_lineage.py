"""Tests for run lineage with deep chains, cycles and missing parents."""

from __future__ import annotations

import pytest

from runwatch.queries import analytics
from tests.support.builders import (
    utc_time,
    collect_by_key,
    flow_registration,
    flow_answer,
    job_answer,
)


@pytest.fixture
def family(folder_with) -> str:
    """Build a flow lineage graph: a 130-run chain, a 9-run cycle with a 20-run tail, a self-loop and an orphan."""
    parents = {f"chain{i}": f"chain{i - 1}" if i else None for i in range(130)}
    parents |= {f"ring{i}": f"ring{(i + 1) % 9}" for i in range(9)}
    parents |= {f"tail{i}": f"tail{i - 1}" if i else "ring3" for i in range(20)}
    parents |= {"self": "self", "orphan": "nobody", "under a job": "after-self"}
    statuses = dict.fromkeys(["chain1", "chain3", "ring2"], "Failed")
    return folder_with(
        flow_registry=[flow_registration()],
        flow_feed=[
            flow_answer(
                run_id,
                statuses.get(run_id, "Succeeded"),
                utc_time("10:00"),
                parameters={"parent_run_id": parent},
            )
            for run_id, parent in parents.items()
        ],
        job_feed=[
            job_answer(
                f"after-{parent}",
                "FAILED",
                utc_time("10:00"),
                job_parameters={"parent_run_id": parent},
            )
            for parent in (
                "chain129",
                "chain1",
                "chain0",
                "tail19",
                "ring3",
                "self",
                "nobody",
            )
        ],
    )


def test_resolves_lineage_roots_and_depths(spark, family):
    roots = collect_by_key(
        analytics.run_lineage_roots(spark, family), "run_id", "root_run_id", "depth"
    )
    assert all(roots[f"chain{depth}"] == ("chain0", depth) for depth in range(130))
    assert roots["after-chain129"] == ("chain0", 130)
    assert all(
        roots[run_id] == (run_id, 0)
        for run_id in ("orphan", "under a job", "after-nobody")
    )
    assert all(
        roots[run_id] == (None, None)
        for run_id in ("ring0", "tail19", "self", "after-self")
    )


def test_coverage_counts_each_ancestor_once(spark, family):
    coverage_df = analytics.job_failure_coverage(spark, family)
    assert collect_by_key(
        coverage_df, "run_id", "ancestor_count", "covered_by", "distance"
    ) == {
        "after-chain129": (130, "chain3", 127),
        "after-chain1": (2, "chain1", 1),
        "after-chain0": (1, None, None),
        "after-tail19": (29, "ring2", 29),
        "after-ring3": (9, "ring2", 9),
        "after-self": (1, None, None),
        "after-nobody": (0, None, None),
    }
