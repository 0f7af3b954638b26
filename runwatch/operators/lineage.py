"""Resolve run lineage by traversing parent flow runs with pointer jumping.

Each parent flow run has a *walk*, its traversal state: the highest ancestor reached (``top``), the
``steps`` to it, the ``next`` run to visit, and aggregates over the visited runs. Each iteration extends
a walk several times by the walk of its next run, so the iteration count is logarithmic in the length
of the longest chain. Each iteration is materialized to keep query plans small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.parameters import normalize_parameters
from runwatch.functions.statuses import FAILURE
from runwatch.functions.variants import as_scalar_text
from runwatch.operators.keyed import lookup, lookup_in_large
from runwatch.schemas import JOB_KEY, PLATFORM_JOB_KEY
from runwatch.settings import FLOW, JOB
from runwatch.sources.scratch import materialize

PARENT_PARAMETER = "parent_run_id"
# Factor by which a walk's length grows in each iteration.
GROWTH_FACTOR = 4


def run_lineage_roots(snapshot: DataFrame) -> DataFrame:
    """Return each run's root run and depth, or nulls if its ancestry contains a cycle."""
    runs = materialize(
        snapshot.select("platform", "run_id", "job_id", _parent_run_id())
    )
    resolved, cyclic = _walk_to_roots(
        _parent_runs(runs).withColumn("marked", F.lit(False))
    )
    parent_walk = F.col("up")

    def resolve_value(own_value: Column, inherited_value: Column) -> Column:
        return F.when(parent_walk.isNull(), own_value).when(
            parent_walk["next"].isNull(), inherited_value
        )

    return _join_ancestor_walk("parent", runs, resolved.unionByName(cyclic)).select(
        "platform",
        "run_id",
        "job_id",
        resolve_value(F.col("run_id"), parent_walk["top"]["run_id"]).alias(
            "root_run_id"
        ),
        resolve_value(F.col("job_id"), parent_walk["top"]["job_id"]).alias(
            "root_job_id"
        ),
        resolve_value(F.lit(0), parent_walk["steps"] + 1).alias("depth"),
    )


def job_failure_coverage(snapshot: DataFrame, registry: DataFrame) -> DataFrame:
    """For each failed job run, find the nearest failed ancestor flow run with incident creation enabled."""
    is_failed = F.col("status").eqNullSafe(FAILURE)
    relevant_runs = snapshot.filter((F.col("platform") == FLOW) | is_failed)
    runs = materialize(
        relevant_runs.select(*PLATFORM_JOB_KEY, "run_id", "status", _parent_run_id())
    )
    incident_enabled = registry.filter(F.col("incident_creation") == 1).select(
        *PLATFORM_JOB_KEY, "incident_creation"
    )
    parents = lookup(
        _parent_runs(runs), incident_enabled.distinct(), PLATFORM_JOB_KEY, "left"
    ).withColumn("marked", is_failed & F.isnotnull("incident_creation"))
    failures = runs.filter(F.col("platform") == JOB)
    resolved, cyclic = _walk_to_roots(parents)
    ancestry = resolved.select("run_id", "nearest", (F.col("steps") + 1).alias("size"))
    if not cyclic.join(
        failures.select(F.col("parent").alias("run_id")), "run_id", "left_semi"
    ).isEmpty():
        ancestry = ancestry.unionByName(_resolve_cyclic_ancestry(cyclic, parents))
    return _join_ancestor_walk("parent", failures, ancestry).select(
        "run_id",
        *JOB_KEY,
        F.coalesce("up.size", F.lit(0)).alias("ancestor_count"),
        F.col("up.nearest.run_id").alias("covered_by"),
        (F.col("up.nearest.distance") + 1).alias("distance"),
    )


def _parent_run_id() -> Column:
    """Extract the parent flow run ID from a run's parameters."""
    return as_scalar_text(
        normalize_parameters(F.col("job_parameters"))[PARENT_PARAMETER]
    ).alias("parent")


def _parent_runs(runs: DataFrame) -> DataFrame:
    parent_ids = runs.select(F.col("parent").alias("run_id")).dropna().distinct()
    return runs.filter(F.col("platform") == FLOW).join(
        parent_ids, "run_id", "left_semi"
    )


def _join_ancestor_walk(column: str, rows: DataFrame, walks: DataFrame) -> DataFrame:
    """Add ``up``: the walk of the run referenced by ``column``, or null if there is no match."""
    return lookup_in_large(
        rows,
        walks.select(F.col("run_id").alias(column), F.struct("*").alias("up")),
        [column],
    )


def _walk_to_roots(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the walks that reach a root and the walks that enter a cycle.

    Each iteration resolves at least the shortest remaining acyclic chain. If an iteration resolves
    nothing, all remaining walks must lead into cycles.
    """
    walks = materialize(
        parents.select(
            "run_id",
            F.struct("run_id", "job_id").alias("top"),
            F.lit(0).alias("steps"),
            F.col("parent").alias("next"),
            F.when(
                F.col("marked"), F.struct(F.lit(0).alias("distance"), "run_id")
            ).alias("nearest"),
            F.col("run_id").alias("lowest"),
        )
    )
    previous_count = None
    while True:
        resolved = walks.filter("next IS NULL")
        unresolved = walks.filter("next IS NOT NULL")
        count = unresolved.count()
        if count in (0, previous_count):
            return resolved, unresolved
        walks = materialize(resolved.unionByName(_extend_walks(unresolved, walks)))
        previous_count = count


def _extend_walks(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    inherited_nearest = (
        "struct(steps + 1 + up.nearest.distance AS distance, up.nearest.run_id)"
    )
    for _ in range(GROWTH_FACTOR - 1):
        walks = _join_ancestor_walk("next", walks, all_walks).selectExpr(
            "run_id",
            "coalesce(up.top, top) AS top",
            "coalesce(steps + 1 + up.steps, steps) AS steps",
            "up.next",
            f"coalesce(nearest, IF(up.nearest IS NULL, NULL, {inherited_nearest})) AS nearest",
            "least(lowest, up.lowest) AS lowest",
        )
    return walks


def _resolve_cyclic_ancestry(cyclic: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the nearest marked run and the number of distinct runs visited for each cyclic walk.

    Once every walk is long enough to have traversed its cycle, the ``next`` runs are exactly the
    cycle members, and the lowest ID a member visited identifies its cycle. The distance to a cycle
    is then measured by traversing again with the members as roots.
    """
    length, num_next_runs = cyclic.agg(
        F.max("steps") + 1, F.count_distinct("next")
    ).first()
    max_path_length = length + num_next_runs
    while length < max_path_length:
        cyclic = materialize(_extend_walks(cyclic, cyclic))
        length = GROWTH_FACTOR * length
    members = cyclic.join(
        cyclic.select(F.col("next").alias("run_id")).distinct(), "run_id", "left_semi"
    )
    cycle_sizes = members.groupBy("lowest").agg(
        F.count("*").cast("int").alias("ring_size")
    )
    members = lookup(members, cycle_sizes, ["lowest"]).select("run_id", "ring_size")
    subgraph = parents.join(cyclic, "run_id", "left_semi").join(
        members, "run_id", "left"
    )
    entry_paths, _ = _walk_to_roots(
        subgraph.withColumn("parent", F.when(F.isnull("ring_size"), F.col("parent")))
    )
    entry_points = entry_paths.select(
        "run_id", "steps", F.col("top.run_id").alias("entry")
    )
    with_cycle_size = lookup(
        entry_points, members.withColumnRenamed("run_id", "entry"), ["entry"]
    )
    return with_cycle_size.join(cyclic.select("run_id", "nearest"), "run_id").select(
        "run_id", "nearest", (F.col("steps") + F.col("ring_size")).alias("size")
    )
