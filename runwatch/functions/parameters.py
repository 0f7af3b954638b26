"""Normalize run parameters of any JSON shape into a map and mask secrets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions.text import first_non_empty
from runwatch.functions.variants import JSON_OBJECT, as_text, json_null_to_sql_null
from runwatch.settings import DEFAULT_RULES, Rules

# Candidate fields for a list item's name and value, in priority order.
NAME_FIELDS = ("name", "key", "parameter_key", "parameterKey")
VALUE_FIELDS = ("value", "default")


def normalize_parameters(raw_params: Column) -> Column:
    """Convert a JSON object, array or scalar to a map of JSON values; null if the input is null."""
    items = F.transform(
        raw_params.try_cast("array<variant>"),
        lambda item: F.struct(
            item.alias("whole"), item.try_cast(JSON_OBJECT).alias("fields")
        ),
    )
    array_map = F.map_from_entries(F.transform(items, _parse_list_entry))
    scalar_map = F.when(
        json_null_to_sql_null(raw_params).isNotNull(),
        F.create_map(F.lit("value"), raw_params),
    )
    return F.coalesce(raw_params.try_cast(JSON_OBJECT), array_map, scalar_map)


def is_secret(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a parameter name contains a secret keyword (case-insensitive)."""
    if not rules.secret_words:
        return F.lit(False)
    return F.lower(name).rlike(
        "|".join(re.escape(word.lower()) for word in rules.secret_words)
    )


def mask_parameters(parameters: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Mask the value of every top-level parameter whose name contains a secret keyword."""
    mask = F.lit(rules.mask).cast("variant")
    return F.transform_values(
        parameters,
        lambda name, value: F.when(is_secret(name, rules), mask).otherwise(value),
    )


def _parse_list_entry(item: Column, index: Column) -> Column:
    fields = item["fields"]
    name = F.coalesce(
        first_non_empty(*(as_text(fields[name]) for name in NAME_FIELDS)),
        F.concat(F.lit("param_"), index.cast("string")),
    )
    value = F.coalesce(
        *(json_null_to_sql_null(fields[name]) for name in VALUE_FIELDS),
        F.when(fields.isNull(), item["whole"]).when(
            F.size(fields) == 1, F.get(F.map_values(fields), 0)
        ),
    )
    return F.struct(name.alias("name"), value.alias("value"))
