"""Strict parsing of loosely typed JSON: values of the wrong type become null and are never coerced."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OBJECT = "map<string, variant>"

# Randomly generated per process, so it cannot collide with stored text.
_END_SENTINEL = uuid4().hex
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# The variant types of integer literals; those beyond 64 bits are decimals with scale 0.
_INTEGER_TYPES = ("BIGINT", *(f"DECIMAL({precision},0)" for precision in range(19, 39)))


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` as ``schema`` into ``output_col``; null unless the text is exactly one complete JSON value.

    Spark's parser ignores trailing content after the first value, so the text is parsed as the first
    element of an array whose second element must be a known sentinel.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(f', "{_END_SENTINEL}"]'))
    )
    is_complete = F.try_variant_get("_marked", "$[1]", "string") == _END_SENTINEL
    value = F.when(is_complete, F.try_variant_get("_marked", "$[0]", schema))
    return with_optimizer_barrier(
        df.withColumn("_marked", wrapped).select(*df.columns, value.alias(output_col)),
        output_col,
    )


def object_members(text: Column) -> Column:
    """Split a valid JSON object into top-level members, each with its ``text``, ``quoted_name`` and ``fields``.

    Duplicate keys are preserved. Parsing and reserializing would round high-precision numbers, so a rewrite must
    copy the raw text of the members it keeps.
    """

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        position = state["at"] + F.length(token)
        is_boundary = ((depth == 0) & (token == "{")) | (
            (depth == 1) & token.isin(",", "}")
        )
        boundaries = F.when(is_boundary, F.array_append(state["cuts"], position))
        depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast(
            "int"
        )
        return F.struct(
            (depth + depth_delta).alias("depth"),
            position.alias("at"),
            boundaries.otherwise(state["cuts"]).alias("cuts"),
        )

    def split_members(state: Column) -> Column:
        ends = F.slice(state["cuts"], 2, F.size(state["cuts"]))
        return F.array_compact(
            F.zip_with(
                state["cuts"],
                ends,
                lambda start, end: text.substr(start + 1, end - start - 1),
            )
        )

    def parse_member(member: Column) -> Column:
        parsed = (
            F.try_parse_json(F.concat(F.lit("{"), member, F.lit("}")))
            .try_cast(JSON_OBJECT)
            .alias("fields")
        )
        return F.struct(
            member.alias("text"),
            F.regexp_extract(member, _JSON_STRING, 0).alias("quoted_name"),
            parsed,
        )

    tokens = F.regexp_extract_all(
        text, F.lit(_JSON_STRING + r'|[{}\[\],]|[^"{}\[\],]++'), 0
    )
    initial_state = F.expr(
        "struct(0 AS depth, 0 AS at, CAST(array() AS array<int>) AS cuts)"
    )
    return F.transform(
        F.aggregate(tokens, initial_state, scan_token, split_members), parse_member
    )


def with_optimizer_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Pass expensive columns through a one-row generator, so the optimizer cannot inline them into filters.

    Include every struct column too: Spark can lose the fields of a struct that bypasses the generator.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def json_null_to_sql_null(value: Column) -> Column:
    """Convert JSON null to SQL null, leaving other values unchanged."""
    return F.when(~F.is_variant_null(value), value)


def as_text(value: Column) -> Column:
    """Return the value of a JSON string; null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column, data_type: str = "bigint") -> Column:
    """Cast a JSON integer to the given SQL type; null on overflow or for other types."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def as_id(value: Column) -> Column:
    """Cast a JSON string or integer to a string; null for other types."""
    return _as_text_if_type(value, "STRING", *_INTEGER_TYPES)


def as_scalar_text(value: Column) -> Column:
    """Cast a JSON string, integer or boolean to a string; null for other types."""
    return _as_text_if_type(value, "STRING", "BOOLEAN", *_INTEGER_TYPES)


def _as_text_if_type(value: Column, *types: str) -> Column:
    return F.when(F.schema_of_variant(value).isin(*types), value.try_cast("string"))
