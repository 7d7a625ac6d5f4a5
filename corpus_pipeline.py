"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the data directory, which
also contains the `labels` and `benchmark` tables.

Every stage processes text without truncation, accepts nulls in any column, and returns an empty
result for empty input. All stages but the last preserve extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.decontamination import decontaminate
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.quality import QualityModel
from tillwise.llm.queries import read, tokenizer_path
from tillwise.llm.tables import temp_column_name, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents and drop documents scoring below 0.7.

    Null text is scored as empty text. A score of exactly 0.7 passes, and duplicate rows are kept or
    dropped together. If no document has a label, all are kept.
    """
    return QualityModel.fit(docs, read(spark, sf_dir, "labels")).keep_good(
        docs, threshold=0.7
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and update `n_chars`.

    Documents left with only blank lines are dropped, unless they were already blank or null. Null
    ids sort last. Duplicate rows are treated as one document and all receive the same result.
    """
    removed_count_col = temp_column_name()
    deduped_df = dedup_lines(docs, count_column=removed_count_col)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col(removed_count_col) > 0, length).otherwise(
            F.col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.where(
        (F.col(removed_count_col) == 0) | F.col("text").rlike(r"\S")
    ).drop(removed_count_col)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Documents
    without words are always kept. Null ids sort last, and all rows with the smallest id are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item.

    A document is dropped if it contains at least 80% of an item's five-word shingles, or 13
    consecutive words from it. The second rule catches partial matches, such as passages left after
    line deduplication. Null and blank texts never match, and duplicate rows are kept or dropped
    together.
    """
    return decontaminate(
        docs, read(spark, sf_dir, "benchmark"), width=5, threshold=0.8, passage=13
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its `doc_id`, `token_ids`, `n_tokens` and `decoded` text.

    Null or blank text yields no tokens. Duplicate rows are preserved and other columns are dropped.
    """
    encoded_df = bpe.encode_and_decode(docs, tokenizer_path())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared storage as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
