"""MinHash containment search for short texts in long ones, using only DataFrame functions.

A short text (the query, or `needle` in column names) has low Jaccard similarity with a long text
that contains it, so standard LSH banding would miss it. Two techniques compensate for this:

- The long text (the container) is filtered to the shingles that occur in any query. This preserves
  containment scores while raising Jaccard similarity.
- Containers and queries are partitioned by size. Each pair of partitions has a lower bound on the
  similarity of a match, and uses bands that detect that similarity with high probability.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillwise.llm.tables import document_key, stored
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import create_small_df

# A word is a run of letters, marks and digits, so matching ignores whitespace and punctuation.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Use the most selective banding that fits in a signature of this length.
_SIGNATURE_LENGTH = 256
_BANDING_SCHEMA = StructType(
    [StructField(name, IntegerType()) for name in ("family", "tier", "rows", "bands")]
)


def words(text_column: str) -> Column:
    """Tokenize a text column into lowercase words."""
    return F.regexp_extract_all(F.lower(text_column), F.lit(_WORD_PATTERN), 0)


def build_query_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace `text` with `n_words` and its distinct `shingles`, dropping texts without words.

    A text with fewer than `width` words produces a single shingle.
    """
    ngrams = F.slice(
        _runs("words", width), 1, F.greatest(F.size("words") - width + 1, F.lit(1))
    )
    hashes = F.transform(ngrams, lambda ngram: _hash_shingle(ngram, width))
    return (
        texts.withColumn("words", words("text"))
        .withColumns({"n_words": F.size("words"), "shingles": F.array_distinct(hashes)})
        .where(F.col("n_words") > 0)
        .drop("text", "words")
    )


def find_matching_shingles(
    documents: DataFrame, queries: DataFrame, width: int
) -> DataFrame:
    """Return the `document`, `doc_id`, word `position` and hash of each `shingle` also in a query.

    This is the only scan of the texts. It runs in a single codegen stage without a shuffle as long
    as the set of query shingles is small enough to broadcast.
    """
    lengths = queries.select(F.least("n_words", F.lit(width))).distinct().collect()
    hashes = [
        _hash_shingle(F.col("run"), length) for (length,) in lengths or [(width,)]
    ]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    occurrences = (
        documents.select(
            document_key().alias("document"), "doc_id", words("text").alias("words")
        )
        .select(
            "document",
            "doc_id",
            F.posexplode(_runs("words", width)).alias("position", "run"),
        )
        .select("document", "doc_id", "position", shingle.alias("shingle"))
    )
    vocabulary = stored(
        queries.select(F.explode("shingles").alias("shingle")).distinct()
    )
    return join_lookup(occurrences, vocabulary, "shingle", "left_semi")


def choose_lsh_params(similarity: float, max_miss_rate: float) -> tuple[int, int]:
    """Return (rows per band, band count) that meet `max_miss_rate` for pairs at `similarity`."""

    def required_bands(rows_per_band: int) -> int:
        return (
            math.ceil(
                math.log(max_miss_rate) / math.log1p(-(similarity**rows_per_band))
            )
            if similarity < 1
            else 1
        )

    rows_per_band = next(
        (r for r in (4, 3, 2) if r * required_bands(r) <= _SIGNATURE_LENGTH), 1
    )
    return rows_per_band, required_bands(rows_per_band)


def containment_to_jaccard(
    container_size: int, query_size: int, containment: Fraction
) -> float:
    """Convert a containment score to the Jaccard similarity of two sets of the given sizes."""
    overlap = containment * query_size
    return float(overlap / (container_size + query_size - overlap))


def find_contained(
    containers: DataFrame, queries: DataFrame, threshold: Fraction, max_miss_rate: float
) -> DataFrame:
    """Match containers to queries in the same `family` with containment of at least `threshold`.

    Args:
        containers: Materialized rows of a unique long `container`, an int `family` and `shingles`.
        queries: Materialized rows of a unique long `needle`, an int `family` and `shingles`.
        threshold: Minimum fraction of a query's shingles in the container, verified exactly.
        max_miss_rate: Maximum probability that LSH misses a matching pair.

    Returns:
        The other columns of both inputs, the `shared` shingles, `needle_size` and `containment`.
    """
    if not 0 < max_miss_rate < 1:
        raise ValueError("miss must lie between 0 and 1")
    container_plan, query_plan = _plan_banding(
        containers, queries, threshold, max_miss_rate
    )
    index = stored(_explode_bands(queries, "needle", query_plan))
    probes = _explode_bands(containers, "container", container_plan)
    candidates = (
        join_lookup(probes, index, "band").select("container", "needle").distinct()
    )
    query_shingles = queries.drop("family").withColumnRenamed("shingles", "wanted")
    overlap = F.size("shared").cast("long")
    query_size = F.col("needle_size")
    return (
        join_lookup(candidates.join(containers, "container"), query_shingles, "needle")
        .withColumn("shared", F.array_intersect("wanted", "shingles"))
        .withColumn("needle_size", F.size("wanted").cast("long"))
        .where(overlap * threshold.denominator >= query_size * threshold.numerator)
        .withColumn("containment", overlap / query_size)
        .drop("wanted", "shingles")
    )


def _runs(column: str, width: int) -> Column:
    """Build the n-gram struct starting at each word, null-padded at the end of the text."""
    shifted = [
        F.slice(column, i + 1, F.size(column)).alias(f"w{i}") for i in range(width)
    ]
    return F.arrays_zip(*shifted)


def _hash_shingle(ngram: Column, length: int) -> Column:
    return F.xxhash64(*[ngram[f"w{i}"] for i in range(length)])


def _size_tier() -> Column:
    """Return the size tier of a shingle set, defined as the bit length of its size."""
    return F.length(F.bin(F.size("shingles")))


def _plan_banding(
    containers: DataFrame, queries: DataFrame, threshold: Fraction, max_miss_rate: float
) -> list[list[tuple]]:
    """Return the container and query plans as (family, tier, rows per band, band count) tuples."""

    def collect_tiers(shingle_sets: DataFrame, agg_fn) -> list:
        return (
            shingle_sets.groupBy("family", _size_tier())
            .agg(agg_fn(F.size("shingles")))
            .collect()
        )

    plans = ({}, {})
    query_tiers = collect_tiers(queries, F.min)
    for family, container_tier, max_size in collect_tiers(containers, F.max):
        for query_family, query_tier, min_size in query_tiers:
            if family == query_family and max_size >= threshold * min_size:
                rows, bands = choose_lsh_params(
                    containment_to_jaccard(max_size, min_size, threshold), max_miss_rate
                )
                for plan, tier in zip(plans, (container_tier, query_tier)):
                    plan[family, tier, rows] = max(
                        bands, plan.get((family, tier, rows), 0)
                    )
    return [[(*key, bands) for key, bands in plan.items()] for plan in plans]


def _explode_bands(
    shingle_sets: DataFrame, id_column: str, plan: Sequence[tuple]
) -> DataFrame:
    """Return one row per `band` of each set's MinHash signatures."""

    def minhash(permutation: Column) -> Column:
        return F.array_min(
            F.transform("shingles", lambda x: F.xxhash64(permutation, x))
        )

    def hash_band(band_idx: Column) -> Column:
        permutations = F.sequence(
            band_idx * F.col("rows"), (band_idx + 1) * F.col("rows") - 1
        )
        return F.xxhash64("family", band_idx, F.transform(permutations, minhash))

    # Small enough to broadcast: at most four rows for each of a family's 32 tiers.
    plan_df = F.broadcast(
        create_small_df(shingle_sets.sparkSession, plan, _BANDING_SCHEMA)
    )
    band_hashes = F.transform(F.sequence(F.lit(0), F.col("bands") - 1), hash_band)
    sets_with_plan = shingle_sets.withColumn("tier", _size_tier()).join(
        plan_df, ["family", "tier"]
    )
    return sets_with_plan.select(id_column, F.explode(band_hashes).alias("band"))
