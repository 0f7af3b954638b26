"""Unify the flow and job registries, look up registered jobs, and process registration requests."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.text import fill_null, render_template
from runwatch.functions.variants import (
    JSON_OBJECT,
    as_integer,
    as_text,
    json_null_to_sql_null,
    with_parsed_json,
)
from runwatch.operators.keyed import anti_join, first_per_key, lookup, union_all
from runwatch.schemas import PLATFORM_JOB_KEY, TABLES, get_table_columns
from runwatch.settings import DEFAULT_RULES, FLOW, JOB, Rules

PRODUCT = "product"
# The target table and the required string fields for each kind of request.
REQUEST_TABLES = {FLOW: "flow_registry", JOB: "job_registry", PRODUCT: "product_config"}
REQUIRED_FIELDS = {
    FLOW: ("pipeline_name", "data_factory"),
    JOB: ("job_id", "workspace_id"),
    PRODUCT: ("data_product",),
}


def unify_registries(registries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the given platform registries under a common schema, keeping duplicates."""
    flow_only_columns = ("subscription_id", "resource_group", "incident_creation")
    normalized_dfs = []
    for platform, registry in registries.items():
        id_column, instance_column = REQUIRED_FIELDS[platform]
        missing_columns = {
            name: F.lit(None).cast(TABLES["flow_registry"].types[name])
            for name in flow_only_columns
            if name not in registry.columns
        }
        renamed_df = registry.withColumnsRenamed(
            {id_column: "job_id", instance_column: "instance"}
        )
        normalized_dfs.append(
            renamed_df.withColumns({"platform": F.lit(platform), **missing_columns})
        )
    return union_all(normalized_dfs)


def to_platform_registry(registry: DataFrame, platform: str) -> DataFrame:
    """Filter a unified registry to one platform and restore that platform's id column names."""
    column_mapping = dict(zip(("job_id", "instance"), REQUIRED_FIELDS[platform]))
    return registry.filter(F.col("platform") == platform).withColumnsRenamed(
        column_mapping
    )


def is_tracked() -> Column:
    """Check whether a registration has tracking enabled and a job type that matches its platform."""
    return (F.col("job_type") == F.col("platform")) & (F.col("is_tracking") == "Y")


def tracked_jobs(registry: DataFrame) -> DataFrame:
    """Return the registrations that the monitors act on. Reports also include untracked ones."""
    return registry.filter(is_tracked())


def filter_tracked_runs(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return stored runs of tracked jobs with ``platform`` added, once per platform that tracks the job."""
    return lookup(
        runs,
        tracked_jobs(registry).select(*PLATFORM_JOB_KEY).distinct(),
        ["instance", "job_id"],
    )


def filter_by_jobs(
    df: DataFrame,
    jobs: DataFrame,
    how: str = "left_semi",
    spread_by: str = "run_id",
    salted: bool = True,
) -> DataFrame:
    """Keep the rows whose job key appears in ``jobs``, or exclude them with an anti join."""
    job_keys = jobs.select(*PLATFORM_JOB_KEY).distinct()
    return lookup(df, job_keys, PLATFORM_JOB_KEY, how, [spread_by], salted).select(
        *df.columns
    )


def with_run_url(
    runs: DataFrame, registry: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set the ``run_url`` that is stored with each run.

    A flow's URL is built from its registration and is null without one. A job keeps its reported URL.
    """
    url_columns = ["subscription_id", "resource_group"]
    flow_locations = (
        registry.filter(F.col("platform") == FLOW)
        .select(*PLATFORM_JOB_KEY, *url_columns)
        .dropna(subset=url_columns)
    )
    run_url = F.when(
        F.col("platform") == FLOW, render_template(rules.flow_run_url)
    ).otherwise(fill_null("run_url", ""))
    joined_df = lookup(
        runs,
        first_per_key(flow_locations, PLATFORM_JOB_KEY, url_columns),
        PLATFORM_JOB_KEY,
        "left",
    )
    return joined_df.withColumn("run_url", run_url).drop(*url_columns)


def parse_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Parse distinct requests of one kind into their target table's columns, with a ``reason`` if invalid.

    Defaults apply only to omitted fields; an explicit null or a value of the wrong type becomes null.
    ``given`` lists the fields that are present with either the correct type or an explicit null.
    """
    defaults = {"job_type": kind, "is_tracking": "Y", "incident_creation": 1}
    fields = F.col("fields")
    values, provided_fields = {}, []
    for name, sql_type in TABLES[REQUEST_TABLES[kind]].types.items():
        if name == "request_id":
            continue
        values[name] = (
            as_text(fields[name])
            if sql_type == "string"
            else as_integer(fields[name], sql_type)
        )
        is_valid = (
            values[name].isNotNull() | json_null_to_sql_null(fields[name]).isNull()
        )
        provided_fields.append(
            F.when(F.map_contains_key(fields, name) & is_valid, name)
        )
        if name in defaults:
            values[name] = F.when(
                F.map_contains_key(fields, name), values[name]
            ).otherwise(defaults[name])
    has_required_fields = F.concat(*REQUIRED_FIELDS[kind]).isNotNull()
    distinct_requests = requests.filter(F.col("kind") == kind).distinct()
    return (
        with_parsed_json(distinct_requests, "payload", JSON_OBJECT, "fields")
        .withColumns({**values, "given": F.array_compact(F.array(*provided_fields))})
        .withColumn(
            "reason",
            F.when(fields.isNull(), "bad_json").when(
                ~has_required_fields, "missing_id"
            ),
        )
        .drop("fields")
    )


def build_job_registrations(
    requests: DataFrame, registry: DataFrame, platform: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to append to one platform's registry, and the rejected requests.

    A job may be registered twice, but a request whose id is already in the registry is skipped.
    """
    parsed_df = parse_requests(requests, platform)
    accepted_df = anti_join(
        parsed_df.filter(F.isnull("reason")), registry, ["request_id"]
    )
    return accepted_df.select(
        *get_table_columns(REQUEST_TABLES[platform])
    ), _select_rejected_requests(parsed_df)


def build_product_registrations(
    requests: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the product rows to append and the rejected requests, accepting the earliest request per new name."""
    parsed_df = parse_requests(requests, PRODUCT)
    columns = get_table_columns("product_config")
    valid_df = parsed_df.filter(F.isnull("reason")).select(*columns, "requested_at")
    earliest_requests = first_per_key(
        valid_df, ["data_product"], ["requested_at", "request_id"]
    )
    accepted_df = earliest_requests.join(products, "data_product", "left_anti").select(
        *columns
    )
    name_owners = accepted_df.unionByName(products).select(
        "data_product", F.col("request_id").alias("holder")
    )
    conflict_reason = F.when(
        ~F.col("request_id").eqNullSafe(F.col("holder")), "name_taken"
    )
    joined_df = lookup(
        parsed_df, name_owners, ["data_product"], "left", spread_by=["request_id"]
    )
    return accepted_df, _select_rejected_requests(
        joined_df.withColumn("reason", F.coalesce("reason", conflict_reason))
    )


def get_unknown_requests(
    requests: DataFrame, known_kinds: Collection[str] = tuple(REQUEST_TABLES)
) -> DataFrame:
    """Return the distinct requests whose kind is not in ``known_kinds``, with a rejection reason."""
    unknown_requests = requests.filter(~fill_null("kind", "").isin(*known_kinds))
    return unknown_requests.distinct().withColumn("reason", F.lit("unknown_kind"))


def _select_rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.dropna(subset="reason").select(
        *get_table_columns("refused_requests")
    )
