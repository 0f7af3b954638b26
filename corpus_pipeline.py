"""Corpus preprocessing pipeline: quality filter, line dedup, near dedup, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the table directory. All but the last preserve the
input columns. Null and empty texts, duplicate rows and empty tables are handled as documented by each stage's
operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm.decontamination import drop_contaminated
from runwatch.llm.line_dedup import remove_repeated_runs
from runwatch.llm.piece_codec import encode_pieces
from runwatch.llm.piece_vocabulary import PieceVocabulary
from runwatch.llm.quality_classifier import fit_quality_model, score_quality
from runwatch.llm.queries import read_table
from runwatch.llm.simhash import SimHash, drop_near_duplicates
from runwatch.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents in ``sf_dir`` and keep documents scoring at least 0.5."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(_pack_rows(docs), model)
        .filter("quality_score >= 0.5")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and update ``n_chars``. A fully duplicated document is kept with empty text."""
    deduped_df = remove_repeated_runs(_pack_rows(docs))
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=2))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids`` and the token count ``n_pieces``. Null or empty text yields no tokens."""
    return encode_pieces(docs, PieceVocabulary()).withColumn(
        "n_pieces", F.size("piece_ids")
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared checkpoint dir."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so operators cannot overwrite the original columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
