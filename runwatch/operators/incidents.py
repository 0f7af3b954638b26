"""Route flow failures to their owners and decide whether each failure opens an incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.statuses import FAILURE, status_in
from runwatch.functions.text import non_empty, fill_null
from runwatch.functions.times import local_date
from runwatch.operators.keyed import first_per_key, lookup, nulls_last, union_all
from runwatch.schemas import JOB_KEY
from runwatch.settings import DEFAULT_RULES, FLOW, Rules

NEW = "NEW"
DUPLICATE = "DUPLICATE"
DISABLED = "DISABLED"

INCIDENT_KEY = [*JOB_KEY, "local_day"]


def new_flow_failures(failures: DataFrame, runs: DataFrame) -> DataFrame:
    """Return failures not already marked as failed in ``runs``, the run table from before they were recorded."""
    return failures.join(runs.filter(status_in(FAILURE)), "run_id", "left_anti")


def flow_routes(
    registry: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the product, owner and incident creation flag for each registered flow, tracked or not.

    Fallback applies to the whole row: the flow's product, then the default product, then none. A null
    assignee or configuration item in a matched row stays null.
    """
    incidents_on = F.col("incident_creation").eqNullSafe(1).alias("incidents_on")
    registered = registry.filter(F.col("platform") == FLOW).select(
        *JOB_KEY, "data_product", incidents_on
    )
    flows = first_per_key(
        registered, JOB_KEY, [~F.col("incidents_on"), *nulls_last("data_product")]
    )
    product_names = products.select("data_product", F.lit(True).alias("configured"))
    routed = lookup(
        flows, product_names, ["data_product"], "left", spread_by=JOB_KEY
    ).withColumn(
        "routed_to",
        F.when(F.col("configured"), F.col("data_product")).otherwise(
            rules.default_product
        ),
    )
    contacts = products.select(
        F.col("data_product").alias("routed_to"),
        F.lit(True).alias("found"),
        "owner",
        "assignee_id",
        "config_item",
    )
    return lookup(routed, contacts, ["routed_to"], "left", spread_by=JOB_KEY).select(
        *JOB_KEY,
        "data_product",
        "incidents_on",
        F.when(F.col("configured"), "product")
        .when(F.col("found"), "default")
        .otherwise("none")
        .alias("route"),
        fill_null(non_empty("owner"), rules.default_owner).alias("owner"),
        "assignee_id",
        "config_item",
    )


def add_failure_routes(
    failures: DataFrame,
    registry: DataFrame,
    products: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add routing columns to each flow failure. Failures of unregistered flows have no owner and are dropped."""
    return lookup(failures, flow_routes(registry, products, rules), JOB_KEY)


def find_logged_incidents(
    incident_log: DataFrame, failures: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return logged incidents that match the given failures on flow and local detection date."""
    incident_keys = failures.select(
        *JOB_KEY, local_date("seen_at", rules).alias("local_day")
    ).distinct()
    dated_log = incident_log.withColumn("local_day", local_date("created_at", rules))
    return lookup(
        dated_log, incident_keys, INCIDENT_KEY, "left_semi", spread_by=["incident"]
    )


def decide_incidents(
    routed_failures: DataFrame, incident_log: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify failures so that at most one incident is opened per flow and local detection date.

    The day's first failure is ``NEW`` unless the log has an incident for that day. Later failures are
    ``DUPLICATE`` and reference the incident. Failures of flows with incident creation off are ``DISABLED``.
    """
    failures = routed_failures.withColumn("local_day", local_date("seen_at", rules))
    detected = failures.filter("incidents_on").select(
        *INCIDENT_KEY, F.struct("seen_at", "run_id").alias("opener")
    )
    logged = incident_log.dropna(subset=[*JOB_KEY, "created_at"]).select(
        *JOB_KEY,
        local_date("created_at", rules).alias("local_day"),
        F.struct("created_at", *nulls_last("incident")).alias("logged"),
    )
    first_per_day = (
        union_all([detected, logged])
        .groupBy(*INCIDENT_KEY)
        .agg(F.min("opener").alias("opener"), F.min("logged").alias("logged"))
        .filter(F.col("opener").isNotNull())
    )
    enabled = F.col("incidents_on")
    opened_by = F.when(enabled & F.isnull("logged"), F.col("opener.run_id"))
    logged_incident = F.when(enabled, F.col("logged.incident"))
    # Compare the timestamp too, because the same run can fail more than once across polls.
    opens_incident = (opened_by == F.col("run_id")) & (
        F.col("opener.seen_at") == F.col("seen_at")
    )
    decision = F.when(~enabled, DISABLED).when(opens_incident, NEW).otherwise(DUPLICATE)
    decision_columns = {
        "decision": decision,
        "logged_incident": logged_incident,
        "opened_by": opened_by,
        "incident": F.when(opened_by.isNotNull(), incident_id()).otherwise(
            logged_incident
        ),
    }
    return (
        lookup(failures, first_per_day, INCIDENT_KEY, "left")
        .withColumns(decision_columns)
        .drop("opener", "logged")
    )


def build_incident_log_entries(decisions: DataFrame) -> DataFrame:
    """Build the rows to append to the incident log."""
    new_incidents = decisions.filter(F.col("decision") == NEW)
    return new_incidents.select(
        *JOB_KEY, "incident", F.col("seen_at").alias("created_at")
    )


def summarize_incidents(failures: DataFrame) -> DataFrame:
    """Return the first failure and the failure count for each flow and local date with an incident."""
    return (
        failures.filter("incidents_on")
        .groupBy(*INCIDENT_KEY)
        .agg(
            F.min(F.struct("seen_at", "run_id", "data_product", "owner")).alias(
                "first"
            ),
            F.count("*").alias("count"),
        )
        .select(
            *INCIDENT_KEY,
            F.col("first.run_id").alias("opened_by"),
            F.col("first.seen_at").alias("opened_at"),
            F.col("count").alias("failure_count"),
            "first.data_product",
            "first.owner",
        )
    )


def incident_id() -> Column:
    """Derive a deterministic incident ID from the flow and date, so that retries are idempotent."""
    hash_input = F.concat_ws("/", F.length("instance"), *INCIDENT_KEY)
    return F.concat(F.lit("INC-"), F.md5(hash_input))
