"""Predefined corpus queries. Each applies one operator to a full table in a directory of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Queries that train on labels hold out a fold of the
documents, chosen by the CRC-32 of their id, and flag it so that accuracy can be computed from the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm.decontamination import flag_contaminated
from runwatch.llm.language_id import fit_language_model, identify_language
from runwatch.llm.line_dedup import remove_repeated_runs
from runwatch.llm.piece_codec import encode_pieces
from runwatch.llm.piece_vocabulary import PieceVocabulary
from runwatch.llm.pii import bootstrap_pii_model, find_pii
from runwatch.llm.pii_patterns import PATTERN_KINDS
from runwatch.llm.quality_classifier import fit_quality_model, score_quality
from runwatch.llm.quality_rules import apply_quality_rules
from runwatch.llm.simhash import near_duplicate_groups
from runwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from runwatch.llm.url_filter import ALLOW, BLOCK, classify_urls

# Default URL policy: host and path rules, plus a domain blocklist that applies when no rule matches.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, using a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), *_prediction_columns("quality_score")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report where they overlap."""
    flagged = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "overlaps")


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        PieceVocabulary(model_path),
        verify=True,
    )
    return encoded.select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained on four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the lowest id among its near-duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the default URL policy allows or blocks each page, and why."""
    fields = ("host", "path", "verdict")
    rules = F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for value, name in zip(rule, fields)))
            for rule in URL_RULES
        )
    )
    domains = spark.tvf.explode(F.lit(list(BLOCKED_DOMAINS))).toDF("domain")
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), spark.tvf.inline(rules), domains
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_domain"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans, using a model trained on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scored = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        *_prediction_columns("toxicity_score"),
        "toxic_spans",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("pii_spans", lambda span: span["pattern"])

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(docs, bootstrap_pii_model(docs)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans("pii_spans").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules. ``base_failed`` flags short or repetitive text."""
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document's text by removing runs of lines that occur earlier in the corpus."""
    return remove_repeated_runs(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_removed_lines", "text"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _prediction_columns(score_col: str) -> list[Column]:
    return [
        F.col(score_col).alias("score"),
        (F.col(score_col) >= 0.5).cast("int").alias("predicted"),
    ]
