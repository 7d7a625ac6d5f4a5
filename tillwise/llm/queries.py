"""Corpus queries that run each operator with production settings, given a session and data dir."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import ConfigurationError
from tillwise.llm import bpe
from tillwise.llm.chat import to_reply_chains, format_reply_trees
from tillwise.llm.decontamination import find_leaks
from tillwise.llm.embedding_dedup import LatticeLshConfig, dedup_embeddings
from tillwise.llm.html_extraction import extract_main_text
from tillwise.llm.jaccard_join import jaccard_join
from tillwise.llm.language_model import PitmanYorModel
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.quality import QualityModel

TOKENIZER_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the production tokenizer's path in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(directory, TOKENIZER_FILE)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count (4-word shingles, Jaccard >= 0.85)."""
    return jaccard_join(read(spark, data_dir, "documents"), width=4, threshold=0.85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.encode_and_decode(
        read(spark, data_dir, "documents"), tokenizer_path()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as marked-up text, with the spans of the assistant's responses."""
    return format_reply_trees(to_reply_chains(read(spark, data_dir, "conversations")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, holding out 25% of the labels to evaluate the classifier."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = QualityModel.fit(
        documents, read(spark, data_dir, "labels").where(~held_out)
    )
    scored = model.score(documents, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the well-known licences that each document names or quotes."""
    return scan_licenses(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contaminated documents and the benchmark items they contain."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and link near-duplicate embeddings within each label at 0.93 cosine similarity."""
    return dedup_embeddings(
        read(spark, data_dir, "embeddings"), LatticeLshConfig(threshold=0.93)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out 20%."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = PitmanYorModel.fit(documents.where(~held_out))
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. CRC-32 lets other engines reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
