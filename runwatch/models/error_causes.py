"""Cluster differently worded failure messages by cause.

Messages come from templates, whose constant tokens are far more frequent than their variable
parts. Clustering therefore takes three steps, none of which compares messages pairwise:

1. Tokenize each line of a message into plain words and any exception names or error numbers.
   The result is the message's ``wording``.
2. Key each line by those names and its most frequent bigram across messages. A wording's
   ``pattern`` is the set of its line keys, excluding boilerplate. A line is boilerplate if it never
   appears alone and follows most headlines (first lines) of multi-line messages, as stack frames do.
3. Merge patterns whose job failures have the same majority error code into one ``cause``, named
   after that code. This groups messages with no words in common, even across languages. Every
   other pattern is its own cause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions.text import extract_error_names, non_empty, fill_null, words
from runwatch.operators.keyed import lookup
from runwatch.schemas import JOB_KEY
from runwatch.sources.scratch import materialize

NO_WORDS = "(no words)"


def assign_error_causes(failures: DataFrame) -> DataFrame:
    """Deduplicate failures by run and message, and assign each a ``pattern`` and ``cause``."""
    deduplicated = (
        failures.filter(F.col("error_message") != "")
        .groupBy(*JOB_KEY, "run_id", "error_message")
        .agg(
            F.max(non_empty("error_code")).alias("error_code"),
            F.min("as_of_date").alias("as_of_date"),
        )
    )
    tokenized = materialize(
        deduplicated.withColumn("wording", _tokenize_lines(F.col("error_message")))
    )
    with_patterns = lookup(
        tokenized, materialize(_extract_patterns(tokenized)), ["wording"], "left"
    ).withColumn("pattern", fill_null("pattern", NO_WORDS))
    return lookup(
        with_patterns, _majority_codes(with_patterns), ["pattern"], "left"
    ).select(
        F.coalesce("code", "pattern").alias("cause"),
        "pattern",
        *JOB_KEY,
        "run_id",
        "as_of_date",
        "error_message",
    )


def summarize_causes(causes: DataFrame) -> DataFrame:
    """Return each cause's pattern, run and job counts, its date range, and its shortest message as an example."""
    return causes.groupBy("cause").agg(
        F.count_distinct("pattern").alias("pattern_count"),
        F.count_distinct("run_id").alias("run_count"),
        F.count_distinct(*JOB_KEY).alias("job_count"),
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
        F.min_by(
            "error_message", F.struct(F.length("error_message"), "error_message")
        ).alias("example"),
    )


def _tokenize_lines(message: Column) -> Column:
    """Tokenize each line of a message into ``words`` and ``names``, dropping empty and duplicate results."""
    lines = F.transform(
        F.split(message, r"\R"),
        lambda line: F.struct(
            words(line).alias("words"), extract_error_names(line).alias("names")
        ),
    )
    return F.array_distinct(
        F.filter(lines, lambda line: F.size(line["words"]) + F.size(line["names"]) > 0)
    )


def _extract_patterns(tokenized: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(1), F.greatest(F.size("line.words") - 1, F.lit(1)))
    bigrams = F.array_distinct(
        F.transform(
            starts, lambda start: F.array_join(F.slice("line.words", start, 2), " ")
        )
    )
    lines = (
        tokenized.groupBy("wording")
        .count()
        .select("*", F.posexplode("wording").alias("place", "line"))
    )
    line_bigrams = (
        lines.groupBy("line")
        .agg(F.sum("count").alias("count"))
        .withColumn("pair", F.explode(bigrams))
    )
    bigram_support = line_bigrams.groupBy("pair").agg(F.sum("count").alias("support"))
    top_bigram = F.max_by("pair", F.struct("support", F.length("pair"), "pair"))
    line_keys = (
        lookup(line_bigrams, bigram_support, ["pair"], spread_by=["line"])
        .groupBy("line")
        .agg(F.trim(F.concat_ws(" ", top_bigram, "line.names")).alias("key"))
    )
    wording_keys = (
        lookup(lines, line_keys, ["line"], spread_by=["wording"])
        .groupBy("wording")
        .agg(
            F.min_by("key", "place").alias("headline"),
            F.collect_set("key").alias("keys"),
        )
    )
    return _select_distinctive_lines(materialize(wording_keys))


def _select_distinctive_lines(wording_keys: DataFrame) -> DataFrame:
    is_single = F.size("keys") == 1
    headline_count = (
        wording_keys.filter(~is_single).select(F.count_distinct("headline")).scalar()
    )
    lines = wording_keys.withColumn("key", F.explode("keys"))
    stats = lines.groupBy("key").agg(
        F.count_distinct("headline").alias("under"), F.bool_or(is_single).alias("alone")
    )
    boilerplate = stats.filter(
        ~F.col("alone") & (F.col("under") > F.greatest(headline_count / 2, F.lit(1)))
    )
    return (
        lookup(lines, boilerplate, ["key"], "left", spread_by=["wording"])
        .filter("under IS NULL OR key = headline")
        .groupBy("wording")
        .agg(F.array_join(F.sort_array(F.collect_set("key")), " / ").alias("pattern"))
    )


def _majority_codes(failures: DataFrame) -> DataFrame:
    code_counts = (
        failures.dropna(subset="error_code").groupBy("pattern", "error_code").count()
    )
    top_codes = code_counts.groupBy("pattern").agg(
        F.max_by("error_code", "count").alias("code"),
        (2 * F.max("count") > F.sum("count")).alias("clear"),
    )
    return top_codes.filter("clear").drop("clear")
