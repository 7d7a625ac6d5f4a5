"""An exact self-join of documents in the metric space of Jaccard distance.

Pivots cut a region into Voronoi regions. A document is at home with its nearest pivot, and is
copied into the window of every other region that, by the triangle inequality, may hold a partner.
Regions are cut again until that stops paying, and each home document is then compared exactly with
its region and window. Only the documents within half a link of a pivot, its core, need not be
compared with each other: by the same inequality they all link.

Unrelated texts are all at distance 1 from each other and from every pivot, so each would fall into
every window. The corpus is therefore first taken apart into islands, which by a prefix filter have
no link between them, and a document is measured only against the pivots of its own island.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged
from tillwise.llm.collisions import find_shared_keys
from tillwise.llm.components import (
    connected_components,
    distinct_nodes,
    assign_components,
)
from tillwise.llm.overlap import to_exact_fraction, jaccard_comparison
from tillwise.llm.tables import (
    document_key,
    has_rows,
    stored,
    sum_column,
    exclude_documents,
)
from tillwise.llm.text import Words, shingles, iter_text_chunks
from tillwise.llm.tiles import Tile, connect_groups, link_groups
from tillwise.plans.joins import join_lookup

# A pivot's region ends at this distance. Documents beyond all pivots form the outer region.
_REACH = 0.5
# A region is cut again only if that leaves at most this share of its comparisons.
_WORTH_IT = 0.75
# Widens the windows by more than the error of a distance in floating point.
_SLACK = 1e-9


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pivots: int = 16,
    region_size: int = 256,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of word shingles are similar, and name the linked groups.

    Words are runs of anything but ASCII white space, with A-Z lowered. A text of fewer than `width`
    words is one shingle. A null text, or one without words, has none and links with nothing. Texts
    of any length count in full, and a similarity equal to the threshold links. Repeated rows are
    copies that link with each other. A null `doc_id` links like any other but names no group.
    Other columns are ignored, and no rows give no rows.

    Args:
        documents: Stored rows of `doc_id` and `text`.
        width: The words in a shingle.
        threshold: The least Jaccard similarity of a link.
        pivots: The most pivots that are drawn to cut a region. This cannot change the result.
        region_size: Regions of more sets than this are cut again. This cannot change the result.
        count_links: Whether to return `n_links`. Counting compares all near copies of a text with
            each other, in bounded tiles; groups alone are found in about linear time.

    Returns:
        For each row its `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` that links
        lead to) and `n_links` (the other rows that it links with directly).
    """
    joined = _run_jaccard_join(
        documents, width, to_exact_fraction(threshold), pivots, region_size, count_links
    )
    return joined.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    pivots: int = 16,
    region_size: int = 256,
) -> DataFrame:
    """Keep, with all its columns, the document of smallest `doc_id` in each `jaccard_join` group.

    Rows that share that id all stay, as do documents without words. A null id counts as largest.
    """
    joined = _run_jaccard_join(
        documents,
        width,
        to_exact_fraction(threshold),
        pivots,
        region_size,
        count_links=False,
    )
    copies = joined.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
    return exclude_documents(documents, copies.select("document"))


def _run_jaccard_join(
    documents: DataFrame,
    width: int,
    threshold: Fraction,
    pivots: int,
    region_size: int,
    count_links: bool,
) -> DataFrame:
    if min(width, pivots, region_size) < 1:
        raise ValueError("width, pivots and region_size must be at least 1")
    texts = documents.select(document_key().alias("document"), "doc_id", "text")
    rows = stored(
        _fingerprint_shingle_sets(texts, width, threshold, with_shingles=False)
    )
    nodes = distinct_nodes(rows, "doc_id", "document", "size", "probed")

    wanted = stored(
        _prune_isolated_sets(texts, nodes, width, threshold).select(
            "document", "copies"
        )
    )
    chosen = join_lookup(texts, wanted, "document").select("copies", "text")
    sets = _fingerprint_shingle_sets(chosen, width, threshold, with_shingles=True)
    sets = stored(
        sets.select("node", "copies", "size", "shingles").dropDuplicates(["node"])
    )

    links = _metric_join(
        _partition_by_prefix(sets, threshold),
        sets,
        threshold,
        pivots,
        region_size,
        count_links,
    )
    return assign_components(rows, "doc_id", nodes, links).withColumnRenamed(
        "size", "n_shingles"
    )


def _compute_shingles(texts: pa.Array, width: int) -> Ragged:
    return shingles(Words.of(texts).hashes(), width).distinct()


def _select_probe_shingles(sets: Ragged, threshold: Fraction) -> Ragged:
    """The shingles in a range of hashes that is well over the share that a partner may lack."""
    share = min(1, (1 - threshold) * 5 / 3)
    return sets.where(
        sets.values.view(np.uint64) <= np.uint64(int(share * (2**64 - 1)))
    )


def _fingerprint_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, with_shingles: bool
) -> DataFrame:
    """Replace `text` by a hash of its set (`node`), the set's `size` and how much is `probed`."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, portion in iter_text_chunks(batch["text"]):
                sets = _compute_shingles(portion, width)
                columns = {
                    name: batch[name][rows]
                    for name in batch.schema.names
                    if name != "text"
                }
                columns["node"] = pa.array(sets.sums(), mask=sets.lengths == 0)
                columns["size"], columns["probed"] = (
                    sets.lengths,
                    _select_probe_shingles(sets, threshold).lengths,
                )
                if with_shingles:
                    columns["shingles"] = sets.to_arrow()
                yield pa.record_batch(columns)

    schema = f"{texts.drop('text').schema.toDDL()}, node long, size long, probed long"
    return texts.mapInArrow(describe, schema + ", shingles array<long>" * with_shingles)


def _prune_isolated_sets(
    texts: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Leave out sets that have too many shingles all to themselves to link with any other.

    Shingles outside the probed range are assumed to be shared, so no link can be lost.
    """

    def postings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, portion in iter_text_chunks(batch["text"]):
            sets = _compute_shingles(portion, width)
            probed = _select_probe_shingles(sets, threshold)
            yield probed.values, sets.sums().repeat(probed.lengths)

    expected = sum_column(nodes, F.col("probed") * F.col("copies"))
    shared = find_shared_keys(texts.select("text"), postings, expected)
    counts = shared.groupBy(F.col("owner").alias("node")).agg(
        F.count("*").alias("shared")
    )
    shareable = F.col("size") - F.col("probed") + F.zeroifnull("shared")
    return nodes.join(counts, "node", "left").where(
        _meets_min_overlap(shareable, threshold)
    )


def _meets_min_overlap(shared: Column, threshold: Fraction) -> Column:
    """Whether sharing so many shingles is enough for a set of `size` to have a link."""
    return shared * threshold.denominator >= F.col("size") * threshold.numerator


def _partition_by_prefix(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group the sets so that no link leads from one group to another.

    Shingles that exactly the same sets hold form a `passage`. In any fixed order of passages, the
    first one that two linked sets share is followed, in both, by all that they share. So each set
    is tied to every passage that has enough shingles behind it, and linked sets have one in common.

    Long passages with few holders come first. Stock phrases, and the stray shingles that unrelated
    texts share ever more often as a corpus grows, thus come too late to tie islands together.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    holders = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("passage")
    )
    backwards = Window.partitionBy("node").orderBy(
        F.col("count") / F.col("holders"), "passage"
    )
    ties = stored(
        postings.join(stored(holders.where(F.col("holders") > 1)), "shingle")
        .groupBy("node", "size", "holders", "passage")
        .count()
        .withColumn("behind", F.sum("count").over(backwards))
        .where(_meets_min_overlap(F.col("behind"), threshold))
        .select("node", "size", F.col("passage").alias("other"))
    )
    mutual = stored(
        ties.groupBy("other").count().where(F.col("count") > 1).select("other")
    )
    ties = stored(ties.join(mutual, "other", "left_semi"))
    members = connected_components(ties).join(
        ties.select("node", "size").distinct(), "node"
    )
    return stored(
        members.select(
            F.col("root").alias("group"), "node", "size", F.lit(True).alias("home")
        )
    )


def _metric_join(
    islands: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    pivots: int,
    region_size: int,
    count_links: bool,
) -> DataFrame:
    """The links within the islands, in the form that `tiles.link_groups` gives them."""
    radius = float(1 - threshold)
    drawing = join_lookup(
        islands,
        stored(_compute_group_stats(islands, pivots).select("group", "slots")),
        "group",
    )
    parts = stored(_voronoi_regions(drawing, sets, radius, 0))
    # Any two sets of a core link, and as pivots are out of each other's reach, none of two cores.
    in_core = F.col("home") & (
        F.col("nearest") < min(radius, _REACH - radius) / 2 - _SLACK
    )
    cores = stored(
        parts.where(in_core).join(sets, "node").select("node", "pivot", "copies")
    )
    core_sizes = stored(cores.groupBy("pivot").agg(F.sum("copies").alias("all_copies")))
    core_links = cores.join(core_sizes, "pivot").selectExpr(
        "node", "pivot AS other", "all_copies - copies AS n_links"
    )

    parts = parts.withColumn("home", F.col("home") & ~in_core)
    members = _regions_to_groups(
        parts, stored(parts.where("home").select("region").distinct())
    )
    members = _split_large_regions(members, sets, radius, pivots, region_size)
    contents = sets.join(cores.select("node", "pivot"), "node", "left")
    similar = jaccard_comparison(
        lambda rows: Ragged.from_arrow(rows["shingles"]), threshold
    )

    def compare(
        rows: pa.Table, tiles: list[Tile]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """A set in a core seeks no links, so it is told of those that others find."""
        is_told = rows["pivot"].is_valid().to_numpy()
        for finder, found in similar(rows, tiles):
            yield finder, found
            yield found[is_told[found]], finder[is_told[found]]

    links = (link_groups if count_links else connect_groups)(members, contents, compare)
    return links.unionByName(core_links, allowMissingColumns=True)


def _split_large_regions(
    members: DataFrame, sets: DataFrame, radius: float, pivots: int, region_size: int
) -> DataFrame:
    """Cut all large regions at once, level by level, wherever that saves enough comparisons."""
    finished = []
    for level in count(1):
        crowded = stored(
            _compute_group_stats(members, pivots).where(F.col("members") > region_size)
        )
        if not has_rows(crowded):
            break
        inside = join_lookup(members, crowded.select("group", "slots"), "group")
        sets = stored(
            join_lookup(sets, stored(inside.select("node").distinct()), "node")
        )
        parts = stored(_voronoi_regions(inside, sets, radius, level))
        cuts = stored(
            _compute_group_stats(parts, pivots, "region")
            .where(F.col("work") > 0)
            .groupBy("group")
            .agg(
                F.sum("work").alias("after"), F.collect_list("region").alias("regions")
            )
            .join(crowded, "group")
            .where(F.col("after") <= _WORTH_IT * F.col("work"))
            .select("group", F.explode("regions").alias("region"))
        )
        if not has_rows(cuts):
            break
        finished.append(members.join(cuts, "group", "left_anti"))
        members = _regions_to_groups(parts, cuts)
    return (
        stored(reduce(DataFrame.unionByName, finished, members))
        if finished
        else members
    )


def _compute_group_stats(members: DataFrame, pivots: int, *within: str) -> DataFrame:
    """Each group's `members`, its comparisons (`work`), and the pivots (`slots`) to cut it with."""
    return members.groupBy("group", *within).agg(
        F.count("*").alias("members"),
        (F.count("*") * F.count_if("home").cast("double")).alias("work"),
        F.least(F.floor(F.sqrt(F.count_if("home"))), F.lit(pivots)).alias("slots"),
    )


def _regions_to_groups(parts: DataFrame, regions: DataFrame) -> DataFrame:
    """Make the chosen regions the groups of the next level."""
    chosen = parts.join(regions, "region", "left_semi")
    return stored(chosen.select(F.col("region").alias("group"), "node", "size", "home"))


def _voronoi_regions(
    members: DataFrame, sets: DataFrame, radius: float, level: int
) -> DataFrame:
    """Give each member its `region`, and copy it into the windows of the regions near it.

    If x is at home with pivot p and y lies within `radius` of x, then by the triangle inequality y
    is at most 2 `radius` farther from p than from its own nearest pivot, and at most `radius`
    beyond p's reach. If x is beyond the reach of all pivots, y is at most `radius` short of that.
    """
    distances = _compute_pivot_distances(members, sets, level)
    measured = distances.groupBy("group", "node", "size", "home").agg(
        F.array_sort(F.collect_list(F.struct("distance", "pivot"))).alias("pivots")
    )
    nearest = F.col("pivots")[0]
    radius = radius + _SLACK
    window_edge = F.least(nearest["distance"] + 2 * radius, F.lit(_REACH + radius))
    near = F.filter("pivots", lambda each: each["distance"] <= window_edge)["pivot"]
    outer = F.lit(None).cast("long")
    regions = F.when(
        nearest["distance"] >= _REACH - radius, F.array_append(near, outer)
    )
    own = F.when(nearest["distance"] <= _REACH, nearest["pivot"])
    return measured.withColumn("pivot", F.explode(regions.otherwise(near))).select(
        "group",
        F.xxhash64("group", F.lit(level), "pivot").alias("region"),
        "pivot",
        nearest["distance"].alias("nearest"),
        "node",
        "size",
        (F.col("home") & F.col("pivot").eqNullSafe(own)).alias("home"),
    )


def _compute_pivot_distances(
    members: DataFrame, sets: DataFrame, level: int
) -> DataFrame:
    """Measure every member against up to `slots` pivots that are out of each other's reach."""
    draw = F.xxhash64("node", F.lit(level))
    contents = sets.select("node", "shingles")
    drawn = stored(
        members.where("home")
        .groupBy("group", F.pmod(draw, "slots"))
        .agg(F.min_by("node", draw).alias("node"))
        .join(contents, "node")
        .select(
            "group", F.col("node").alias("pivot"), F.col("shingles").alias("centre")
        )
    )
    shared = F.size(F.array_intersect("shingles", "centre")).alias("shared")
    both = (F.col("size") + F.size("centre")).alias("both")
    pairs = members.join(contents, "node").join(drawn, "group")
    distances = stored(
        pairs.select(*members.columns, "pivot", shared, both)
    ).withColumn("distance", 1 - F.col("shared") / (F.col("both") - F.col("shared")))
    is_shadowed = (F.col("pivot") < F.col("node")) & (F.col("distance") <= _REACH)
    shadowed = distances.where(is_shadowed).select(
        "group", F.col("node").alias("pivot")
    )
    apart = stored(
        drawn.select("group", "pivot").join(shadowed, ["group", "pivot"], "left_anti")
    )
    return distances.join(apart, ["group", "pivot"], "left_semi")
