"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

Every line gets a MinHash signature of its character shingles. Lines that agree in a band of it are
compared by exact Jaccard similarity, and union-find joins the similar ones. Only hashes are
shuffled, except for the texts of the few lines that share a band with a different line.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged, mix64
from tillwise.llm.collisions import find_shared_keys
from tillwise.llm.components import min_per_component
from tillwise.llm.overlap import to_exact_fraction, jaccard_comparison
from tillwise.llm.tables import document_key, temp_column_name, stored
from tillwise.llm.text import to_code_points, shingles, iter_text_chunks
from tillwise.llm.tiles import connect_groups
from tillwise.plans.joins import join_lookup

_TRIM_CHARS = " \t\r\v\f"


@dataclass(frozen=True)
class LineMatchConfig:
    """When two lines count as the same.

    The defaults compare a pair right at the threshold with probability 0.998.

    Attributes:
        width: The characters in a shingle. Unrelated lines share hardly any run of eight.
        threshold: The least Jaccard similarity of two lines' shingles.
        bands: The bands of a signature. Agreeing in any one leads to a comparison.
        rows: The MinHash values in a band.
    """

    width: int = 8
    threshold: float = 0.8
    bands: int = 16
    rows: int = 5

    def __post_init__(self):
        to_exact_fraction(self.threshold)
        if min(self.width, self.bands, self.rows) < 1:
            raise ValueError("width, bands and rows must be at least 1")

    def recall(self, similarity: float) -> float:
        """The probability that lines of this similarity are compared."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_keys(self, lines: pa.Array) -> np.ndarray:
        """A hash of each band of each line's signature, in one row per line."""
        hashed = shingles(to_code_points(lines), self.width)
        values = hashed.values.astype(np.uint32)
        starts = hashed.offsets[:-1]
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(
            np.uint32
        ) | np.uint32(1)
        permuted = np.zeros_like(values)
        signatures = np.array(
            [
                np.minimum.reduceat(np.multiply(values, by, out=permuted), starts)
                for by in multipliers
            ]
        )
        keys = mix64(np.arange(self.bands))[:, None]
        for minima in signatures.reshape(self.rows, self.bands, len(lines)):
            keys = mix64(keys + minima)
        return keys.T


def dedup_lines(
    documents: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    count_column: str = "lines_removed",
) -> DataFrame:
    """Keep one line of every group of similar lines: the first by `doc_id` and position.

    Lines end at "\\n" and are compared whole, however long, without the white space at their ends.
    A line shorter than a shingle matches only itself. Blank lines always stay, and a null text
    stays null. A document that loses all its lines stays, with a text of no characters. A null
    `doc_id` comes last. Rows that are equal in id and text are one document and get one result.
    No rows give no rows.

    Args:
        documents: Stored rows of `doc_id`, `text` and any other columns.
        matching: When two lines count as the same.
        count_column: The name under which the number of removed lines is added.

    Returns:
        All rows and columns, with the remaining lines in `text`.
    """
    lines = (
        documents.select(document_key().alias("document"), "doc_id", "text")
        .select(
            "document",
            "doc_id",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .withColumn("line", _trim_line(F.col("line")))
        .where(F.col("line") != "")
        .withColumn("node", F.xxhash64("line"))
    )
    occurrences = stored(lines.drop("line"))
    links = _link_similar_lines(
        lines.select("node", "line"), occurrences.count(), matching
    )

    key = temp_column_name()
    numbers = temp_column_name()
    removals = stored(
        _find_duplicate_lines(occurrences, links)
        .groupBy(F.col("document").alias(key))
        .agg(F.collect_set("number").alias(numbers))
    )
    marked = join_lookup(
        documents.withColumn(key, document_key()), removals, key, "left"
    )
    return _remove_lines(marked, numbers, count_column).drop(key, numbers)


def _trim_line(line: Column) -> Column:
    """A line without white space at its ends. Trimming walks the whole line, so it is avoided."""
    has_margin = reduce(
        or_, [line.startswith(space) | line.endswith(space) for space in _TRIM_CHARS]
    )
    return F.when(has_margin, F.btrim(line, F.lit(_TRIM_CHARS))).otherwise(line)


def _link_similar_lines(
    lines: DataFrame, line_count: int, matching: LineMatchConfig
) -> DataFrame:
    """Links that connect the different lines that are similar."""

    def postings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        nodes, first = np.unique(batch["node"].to_numpy(), return_index=True)
        for rows, portion in iter_text_chunks(batch["line"].take(first)):
            yield matching.band_keys(portion).ravel(), nodes[rows].repeat(
                matching.bands
            )

    def sets_of(rows: pa.Table) -> Ragged:
        return shingles(
            to_code_points(rows["line"].combine_chunks()), matching.width
        ).distinct()

    shared = find_shared_keys(lines, postings, line_count * matching.bands)
    buckets = stored(shared.toDF("group", "node"))
    # Near copies agree in most bands; buckets with the same members are compared once.
    memberships = buckets.groupBy("group").agg(F.bit_xor("node").alias("members"))
    different = stored(
        memberships.groupBy("members").agg(F.min("group").alias("group"))
    )
    buckets = stored(buckets.join(different, "group", "left_semi"))

    candidates = stored(buckets.select("node").distinct())
    contents = stored(
        join_lookup(lines, candidates, "node", "left_semi")
        .distinct()
        .withColumns({"size": F.length("line"), "copies": F.lit(1)})
    )
    members = buckets.join(contents.select("node", "size"), "node").withColumn(
        "home", F.lit(True)
    )
    compare = jaccard_comparison(sets_of, to_exact_fraction(matching.threshold))
    return connect_groups(stored(members), contents, compare)


def _find_duplicate_lines(occurrences: DataFrame, links: DataFrame) -> DataFrame:
    """The `document` and `number` of every line that is not the first of its component."""
    place = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document", "number"
    )
    places = occurrences.select("node", place.alias("place"))
    repeated = (
        occurrences.groupBy("node").count().where(F.col("count") > 1).select("node")
    )
    linked = links.select(F.explode(F.array("node", "other")).alias("node"))
    contested = stored(
        places.join(stored(repeated.union(linked).distinct()), "node", "left_semi")
    )
    firsts = stored(contested.groupBy("node").agg(F.min("place").alias("first")))
    kept = stored(
        firsts.join(min_per_component(links, firsts, "first"), "node", "left").select(
            "node", F.coalesce("smallest", "first").alias("kept")
        )
    )
    later = contested.join(kept, "node").where(F.col("place") != F.col("kept"))
    return later.select("place.document", "place.number")


def _remove_lines(documents: DataFrame, numbers: str, count_column: str) -> DataFrame:
    """Take the lines that the column `numbers` lists out of `text`."""

    def rejoined(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(remaining, lambda number: lines[number]), "\n")

    # As the variable of a lambda, the lines cannot be inlined and split again for each number.
    shortened = F.transform(F.array(F.split("text", "\n")), rejoined)[0]
    return documents.withColumns(
        {
            "text": F.when(F.col(numbers).isNotNull(), shortened).otherwise(
                F.col("text")
            ),
            count_column: F.zeroifnull(F.array_size(numbers)).cast("long"),
        }
    )
