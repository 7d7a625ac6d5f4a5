"""Synthetic corpus builders and pure Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.llm.tables import stored
from tillwise.plans.materialize import create_small_df


def create_stored_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame backed by multiple Parquet files."""
    return stored(
        create_small_df(spark, rows, StructType.fromDDL(schema)).repartition(3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_stored_df(spark, enumerate(texts), "doc_id long, text string")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random text that is very unlikely to share word n-grams with any other text."""
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=5)) for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a copy of `text` with `n_edits` words replaced at random."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def letters_of(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingle_set(tokens: Sequence, width: int) -> set[tuple]:
    """Return all shingles of `width` tokens. A shorter, non-empty sequence is a single shingle."""
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_similar_pairs(sets: Sequence[set], threshold: str) -> list[tuple[int, int]]:
    """Return the index pairs of sets with a Jaccard similarity of at least `threshold`."""
    min_similarity = Fraction(threshold)
    return [
        (i, j)
        for i, left in enumerate(sets)
        for j, right in enumerate(sets[:i])
        if not left.isdisjoint(right)
        and len(left & right) >= min_similarity * len(left | right)
    ]


def find_component_roots(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return, for each node, the smallest node in its connected component."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]
