"""Convert raw documents to training token ids: filter, deduplicate lines and documents, rebalance, and encode.

Each stage takes the session, the previous stage's output, and the directory of the corpus tables. Every stage
except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    jaccard_join,
    line_dedup,
    piece_dropout,
    quality_rules,
    queries,
)
from orderloom.llm.columns import unique_column_name
from orderloom.llm.tables import read_table, materialize_to_disk
from orderloom.llm.tokenizing import vocabulary_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    struct_column = unique_column_name(docs, "document")
    return (
        quality_rules.evaluate_quality(_with_row_struct(docs, struct_column))
        .filter("kept")
        .select(f"{struct_column}.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document, update ``n_chars``, and drop documents with no lines left."""
    struct_column = unique_column_name(docs, "document")
    deduplicated = line_dedup.drop_repeated_lines(
        docs.select("doc_id", "text", _row_struct_without_text().alias(struct_column))
    )
    updated = F.col(struct_column).withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField("n_chars", F.length("text").cast("long"))
    return (
        deduplicated.filter(F.col("n_dropped") < F.col("n_lines"))
        .select(updated.alias(struct_column))
        .select(f"{struct_column}.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample that meets the target token proportions by source, language and topic."""
    struct_column = unique_column_name(docs, "document")
    return (
        queries.sample_balanced_corpus(_with_row_struct(docs, struct_column))
        .filter("selected")
        .select(f"{struct_column}.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with merge dropout, and decode it to verify a lossless round trip."""
    return piece_dropout.encode_documents(docs, vocabulary_path(queries.PIECE_MODEL))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_disk(stage(spark, docs, sf_dir))
    return docs


def _with_row_struct(docs: DataFrame, column_name: str) -> DataFrame:
    """Copy each row into a struct column so that an operator's output columns cannot overwrite its values."""
    return docs.withColumn(column_name, F.struct("*"))


def _row_struct_without_text() -> Column:
    return F.struct("*").withField("text", F.lit(""))
