"""Finding test items of a benchmark inside training documents, in DataFrame functions alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.containment import (
    find_contained,
    find_matching_shingles,
    build_query_shingle_sets,
)
from tillwise.llm.overlap import to_exact_fraction
from tillwise.llm.tables import stored, exclude_documents


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-5,
) -> DataFrame:
    """List the items that each document contains, by size-partitioned MinHash and an exact check.

    Texts of any length are compared whole, by their words and regardless of case, punctuation and
    layout. An item of fewer than `width` words must occur as it is. Null texts and texts without
    words match nothing. Null ids are reported as null, repeated rows count once, other columns are
    ignored, and no rows on either side give no rows.

    Args:
        documents: Stored rows of `doc_id` and `text`.
        benchmark: Rows of `item_id` and `text`.
        width: The words in a shingle.
        threshold: A document with this share of an item's shingles, or more, contains it.
        miss: The highest probability that a contained item is overlooked.

    Returns:
        One row per match: `doc_id`, `item_id` and `containment`.
    """
    leaks = _find_contained_items(documents, benchmark, width, threshold, miss)
    return leaks.select("doc_id", "item_id", "containment")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-5,
    passage: int = 13,
) -> DataFrame:
    """Keep the documents that hold neither an item nor a passage of one, with columns and repeats.

    Items are those that `find_leaks` finds. A passage is any run of `passage` words of an item,
    however small a share of it that is. All such runs are looked up, so none is overlooked.
    """
    leaks = _find_contained_items(documents, benchmark, width, threshold, miss).select(
        "container"
    )
    return exclude_documents(
        documents, leaks.union(_find_passage_overlaps(documents, benchmark, passage))
    )


def _find_passage_overlaps(
    documents: DataFrame, benchmark: DataFrame, passage: int
) -> DataFrame:
    """The key of a `document` for each run of `passage` words that it shares with an item."""
    items = build_query_shingle_sets(benchmark.select("text"), passage).where(
        F.col("n_words") >= passage
    )
    return find_matching_shingles(documents, stored(items), passage).select("document")


def _find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    miss: float,
) -> DataFrame:
    share = to_exact_fraction(threshold)
    family = F.lit(0).alias("family")
    needle = F.xxhash64("item_id", "text").alias("needle")
    items = stored(
        build_query_shingle_sets(
            benchmark.select(needle, family, "item_id", "text").distinct(), width
        )
    )
    containers = stored(
        find_matching_shingles(documents, items, width)
        .groupBy(F.col("document").alias("container"), "doc_id")
        .agg(F.collect_set("shingle").alias("shingles"))
        .select("*", family)
    )
    return find_contained(containers, items, share, miss)
