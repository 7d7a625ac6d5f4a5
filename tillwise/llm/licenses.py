"""Licence notice detection using only DataFrame functions.

Documents are split into overlapping word windows. Each window's MinHash bands retrieve candidate
templates, which are verified by exact shingle containment. Each match is then split into individual
occurrences of its template, and only overlapping occurrences are ranked against each other.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.llm.containment import (
    find_contained,
    find_matching_shingles,
    build_query_shingle_sets,
)
from tillwise.llm.license_templates import TEMPLATES
from tillwise.llm.overlap import to_exact_fraction
from tillwise.llm.tables import stored
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import create_small_df

_MIN_STRIDE = 16
# A notice may be this many times as long as its template and still fit in one window.
_MAX_LENGTH_RATIO = 1.25
# A match is dropped if a better one covers more than this fraction of its shingle positions.
_PASSAGE_OVERLAP_THRESHOLD = 0.5
_MATCH_COLUMNS = ("document", "doc_id", "needle", "license", "needle_size")


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in licence templates as rows of `license` and `text`."""
    schema = StructType(
        [StructField(name, StringType()) for name in ("license", "text")]
    )
    return create_small_df(spark, TEMPLATES, schema)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    width: int = 3,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """List the licences whose notices each document contains.

    Texts are scanned in full at the word level, ignoring case, punctuation and layout. If several
    templates match one passage, the best is chosen by containment, then length, then the name that
    sorts last. A template with fewer than `width` words must match exactly. Null texts and texts
    without words match nothing. A null id or name is reported as null, duplicate rows count once,
    other columns are ignored, and the result is empty if either input is empty.

    Args:
        documents: Materialized DataFrame with `doc_id` and `text`.
        templates: Rows of `license` and `text`, any number per licence. Defaults to the built-ins.
        width: Number of words per shingle.
        threshold: Minimum fraction of a template's shingles that a window must contain to match.
        miss_probability: Maximum probability that candidate retrieval misses such a match.

    Returns:
        One row per document and licence: `doc_id`, `license`, and the `containment` and zero-based
        `first_word` of the best match, with ties broken by earliest position.
    """
    if templates is None:
        templates = standard_templates(documents.sparkSession)
    min_containment = to_exact_fraction(threshold)
    keyed_templates = templates.select(
        F.xxhash64("license", "text").alias("needle"), "license", "text"
    )
    span = F.greatest(F.col("n_words") * _MAX_LENGTH_RATIO, F.lit(_MIN_STRIDE))
    stride = F.pow(F.lit(2), F.ceil(F.log2(span))).cast("int")
    queries = stored(
        build_query_shingle_sets(keyed_templates.distinct(), width).withColumn(
            "family", stride
        )
    )

    windows = stored(
        _build_sliding_windows(
            find_matching_shingles(documents, queries, width), queries, threshold
        )
    )
    matched_hits = F.filter(
        "hits", lambda hit: F.array_contains("shared", hit["shingle"])
    )
    matches = find_contained(
        windows, queries, min_containment, miss_probability
    ).withColumn("hits", matched_hits)
    matches = stored(
        join_lookup(
            matches, _index_template_shingles(keyed_templates, queries, width), "needle"
        )
    )
    compact = stored(_find_compact_occurrences(matches, min_containment))
    occurrences = stored(
        compact.union(_find_scattered_occurrences(matches, compact, min_containment))
    )
    return _select_best_matches(_drop_dominated_occurrences(occurrences))


def _build_sliding_windows(
    hits: DataFrame, queries: DataFrame, threshold: float
) -> DataFrame:
    """Group shingle hits into sliding windows for each stride (`family`).

    Windows are two strides long, so any span of up to one stride fits within some window.
    Windows with too few matching shingles for even the shortest template are dropped.
    """
    # Safe to collect: strides are powers of two, so there are fewer than 32.
    min_sizes = (
        queries.groupBy("family")
        .agg(F.min(F.size("shingles")).alias("shortest"))
        .collect()
    )
    window_assignments = [
        F.struct(
            F.lit(stride).alias("family"),
            (F.floor(F.col("position") / stride) - lag).alias("window"),
            F.lit(int(threshold * min_size)).alias("needed"),
        )
        for stride, min_size in min_sizes or [(_MIN_STRIDE, 1)]
        for lag in (0, 1)
    ]
    return (
        hits.select("*", F.inline(F.array(*window_assignments)))
        .where(F.col("window") >= 0)
        .groupBy("document", "doc_id", "family", "window", "needed")
        .agg(F.collect_set(F.struct("position", "shingle")).alias("hits"))
        .withColumn("shingles", F.array_distinct("hits.shingle"))
        .where(F.size("shingles") >= F.col("needed"))
        .withColumn("container", F.xxhash64("document", "family", "window"))
        .drop("window", "needed")
    )


def _index_template_shingles(
    templates: DataFrame, queries: DataFrame, width: int
) -> DataFrame:
    """Collect the (position, shingle) pairs of each template (`needle`) into `wording`."""
    texts = templates.select(F.col("needle").alias("doc_id"), "text")
    return stored(
        find_matching_shingles(texts, queries, width)
        .groupBy(F.col("doc_id").alias("needle"))
        .agg(F.collect_set(F.struct("position", "shingle")).alias("wording"))
    )


def _find_compact_occurrences(
    matches: DataFrame, min_containment: Fraction
) -> DataFrame:
    """Group each match's hits into occurrences by the template start position they imply.

    Start positions in a group may differ by the number of extra words allowed in a notice.
    """

    def find_alignments(hit: Column) -> Column:
        def align(entry: Column) -> Column:
            return F.struct(
                hit.alias("hit"), (hit["position"] - entry["position"]).alias("start")
            )

        template_entries = F.filter(
            "wording", lambda entry: entry["shingle"] == hit["shingle"]
        )
        return F.transform(template_entries, align)

    def is_within_tolerance(alignment: Column) -> Column:
        return (alignment["start"] - F.col("start")).between(
            0, F.col("n_words") * (_MAX_LENGTH_RATIO - 1)
        )

    groups = (
        matches.withColumn("placings", F.flatten(F.transform("hits", find_alignments)))
        .withColumn("start", F.explode(F.array_distinct("placings.start")))
        .withColumn("hits", F.filter("placings", is_within_tolerance)["hit"])
    )
    return _score_occurrences(groups, min_containment)


def _find_scattered_occurrences(
    matches: DataFrame, compact: DataFrame, min_containment: Fraction
) -> DataFrame:
    """Find interrupted or reordered notices among window hits not covered by a compact occurrence.

    Hits covered by a much shorter notice are kept, since it may be part of the longer one.
    """
    covered_positions = compact.select(
        "document",
        F.explode("positions").alias("position"),
        F.col("needle_size").alias("taker"),
    )
    groups = (
        matches.select(*_MATCH_COLUMNS, "container", F.inline("hits"))
        .join(
            covered_positions.groupBy("document", "position").agg(
                F.max("taker").alias("taker")
            ),
            ["document", "position"],
            "left",
        )
        .where(
            F.zeroifnull("taker") <= _PASSAGE_OVERLAP_THRESHOLD * F.col("needle_size")
        )
        .groupBy(*_MATCH_COLUMNS, "container")
        .agg(F.collect_list(F.struct("position", "shingle")).alias("hits"))
    )
    return _score_occurrences(groups, min_containment)


def _score_occurrences(groups: DataFrame, min_containment: Fraction) -> DataFrame:
    """Return the score (`merit`) and `positions` of distinct hit groups that meet the threshold."""
    shared_count = F.size(F.array_distinct("hits.shingle")).cast("long")
    template_size = F.col("needle_size")
    score = F.struct(
        (shared_count / template_size).alias("containment"), "needle_size", "license"
    )
    positions = F.sort_array(F.array_distinct("hits.position"))
    return (
        groups.where(
            shared_count * min_containment.denominator
            >= template_size * min_containment.numerator
        )
        .select(*_MATCH_COLUMNS, score.alias("merit"), positions.alias("positions"))
        .distinct()
        .withColumn(
            "occurrence", F.xxhash64("document", "needle", "positions", "merit")
        )
    )


def _drop_dominated_occurrences(occurrences: DataFrame) -> DataFrame:
    """Drop occurrences that are mostly covered by a higher-scoring one.

    The self-join is keyed on word position, so only overlapping occurrences are compared.
    """
    positions = occurrences.select(
        "document",
        F.explode("positions").alias("position"),
        F.struct("occurrence", "merit", F.size("positions").alias("length")).alias(
            "own"
        ),
    )
    dominated = (
        positions.join(
            positions.withColumnRenamed("own", "other"), ["document", "position"]
        )
        .where(F.col("other.merit") > F.col("own.merit"))
        .groupBy("own", "other")
        .count()
        .where(F.col("count") > _PASSAGE_OVERLAP_THRESHOLD * F.col("own.length"))
    )
    return occurrences.join(
        dominated.select("own.occurrence"), "occurrence", "left_anti"
    )


def _select_best_matches(occurrences: DataFrame) -> DataFrame:
    """Select the best occurrence per document and licence, breaking ties by earliest position."""
    sort_key = F.struct("merit", (-F.array_min("positions")).alias("earliness"))
    return (
        occurrences.groupBy("document", "doc_id", "license")
        .agg(F.max(sort_key).alias("match"))
        .select(
            "doc_id",
            "license",
            "match.merit.containment",
            (-F.col("match.earliness")).alias("first_word"),
        )
    )
