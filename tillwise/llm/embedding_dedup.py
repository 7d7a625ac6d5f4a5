"""Near-duplicate embeddings by lattice hashing.

In each of several tables, a unit vector is projected at random onto blocks of eight dimensions,
and each block is decoded to its nearest point of the E8 lattice. These points name the vector's
cell. The vector also probes the neighbouring cells whose walls it is closest to, and its cosine
with every vector at home in any of these cells is computed exactly.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import Ragged, mix64
from tillwise.llm.collisions import find_shared_keys
from tillwise.llm.components import distinct_nodes, assign_components
from tillwise.llm.tables import stored
from tillwise.llm.tiles import Comparison, Tile, link_groups

_VECTOR_BATCH_SIZE = 128


def e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to those that share a wall with it."""
    whole = np.array(list(itertools.product((-1.0, 0.0, 1.0), repeat=8)))
    halves = np.array(list(itertools.product((-0.5, 0.5), repeat=8)))
    points = np.concatenate([whole, halves])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Decode along the last axis. E8 is the integer vectors of even sum, and those plus 1/2."""

    def nearest_even(points: np.ndarray) -> np.ndarray:
        whole = np.rint(points)
        errors = points - whole
        worst = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
        return whole + worst * (whole.sum(axis=-1, keepdims=True) % 2) * np.copysign(
            1, errors
        )

    plain = nearest_even(points)
    shifted = nearest_even(points - 0.5) + 0.5
    gain = ((points - plain) ** 2 - (points - shifted) ** 2).sum(axis=-1, keepdims=True)
    return np.where(gain > 0, shifted, plain)


_NEIGHBOURS = e8_neighbours()


@dataclass(frozen=True)
class LatticeLshConfig:
    """The hash tables. The defaults find over 99% of the pairs that lie right at the threshold.

    Attributes:
        threshold: The least cosine of a link. The cells are scaled to it.
        tables: More tables find more of the links.
        blocks: The E8 lattices per table. Each one makes unrelated vectors meet about 50 times
            less often and calls for about twice the tables; add one whenever a label grows so much.
        probes: The neighbouring cells that a vector visits in each table.
        spread: The deviation, per coordinate, between the projections of a pair at the threshold.
        seed: Fixes the projections.
    """

    threshold: float = 0.93
    tables: int = 16
    blocks: int = 3
    probes: int = 3
    spread: float = 0.14
    seed: int = 42

    def __post_init__(self):
        if not -1 < self.threshold < 1:
            raise ValueError("the threshold must lie between -1 and 1")
        if (
            min(self.tables, self.blocks) < 1
            or not 0 <= self.probes <= 240
            or self.spread <= 0
        ):
            raise ValueError(
                "tables, blocks and spread must be positive, and probes 0 to 240"
            )

    def cells(self, units: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Hashes of cells by vector, table and probe. Probe 0 is the vector's own cell."""
        random = np.random.default_rng([self.seed, units.shape[1]])
        shape = (self.tables, self.blocks, 8)
        scale = self.spread / math.sqrt(2 - 2 * self.threshold)
        directions = random.normal(0, scale, (units.shape[1], math.prod(shape)))
        points = (units @ directions).reshape(-1, *shape) + random.uniform(0, 2, shape)
        centres = nearest_e8(points)

        # The hash is linear in the lattice point, so a step to a neighbour adds a constant.
        factors = random.integers(-(2**63), 2**63, shape)
        steps = (factors @ (2 * _NEIGHBOURS.T).astype(np.int64)).reshape(
            self.tables, -1
        )
        own = ((2 * centres).astype(np.int64) * factors).sum(axis=(2, 3))
        own += mix64(labels[:, None] + random.integers(0, 2**63, self.tables))
        closeness = ((points - centres).reshape(-1, 8) @ _NEIGHBOURS.T).reshape(
            *own.shape, -1
        )
        cells = [own]
        for _ in range(self.probes):
            wall = closeness.argmax(axis=2)
            cells.append(own + steps[np.arange(self.tables), wall])
            np.put_along_axis(closeness, wall[..., None], -np.inf, axis=2)
        return mix64(np.stack(cells, axis=2))


def dedup_embeddings(
    embeddings: DataFrame, lattices: LatticeLshConfig = LatticeLshConfig()
) -> DataFrame:
    """Link vectors of the same label whose cosine reaches the threshold, and keep one per group.

    No link is below the threshold; `Lattices` says how few above it are missed. A vector links with
    nothing if its label is null, or if it is null, zero, or has a null or non-finite component.
    Vectors of different lengths are not compared. Repeated rows are copies that link with each
    other. A null `vec_id` links like any other but names no group. Other columns are ignored, and
    no rows give no rows.

    Args:
        embeddings: Rows of `vec_id`, `embedding` and `label`.
        lattices: The threshold and the hash tables.

    Returns:
        For each row its `vec_id`, `n_links` (other rows linked directly), `component_id` (the
        smallest `vec_id` that links lead to) and `kept` (whether that is its own id).
    """
    is_usable = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    # One bit is left free to say whether a vector is at home in a cell.
    node = F.when(is_usable, F.shiftright(F.xxhash64("label", "embedding"), 1)).alias(
        "node"
    )
    rows = stored(
        embeddings.select(
            "vec_id", node, F.xxhash64("label").alias("label"), "embedding"
        )
    )
    nodes = distinct_nodes(rows, "vec_id", "label", "embedding")
    vectors = nodes.drop("first")
    links = link_groups(
        _find_bucket_candidates(vectors, lattices),
        vectors,
        _cosine_comparison(lattices),
    )
    kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    labelled = assign_components(rows.select("vec_id", "node"), "vec_id", nodes, links)
    return labelled.select("vec_id", "n_links", "component_id", kept)


def _find_bucket_candidates(
    vectors: DataFrame, lattices: LatticeLshConfig
) -> DataFrame:
    """The vectors in every cell where one is at home and has company."""

    def postings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cells = _compute_buckets(batch, np.arange(len(batch)), lattices)
        owners = np.broadcast_to(
            2 * batch["node"].to_numpy()[:, None, None], cells.shape
        ).copy()
        owners[:, :, 0] += 1
        yield cells.ravel(), owners.ravel()

    expected = vectors.count() * lattices.tables * (lattices.probes + 1)
    visits = stored(
        find_shared_keys(vectors, postings, expected).select(
            F.col("key").alias("group"),
            F.shiftright("owner", 1).alias("node"),
            (F.col("owner").bitwiseAND(1) == 1).alias("home"),
        )
    )
    inhabited = stored(visits.where("home").select("group").distinct())
    sizes = vectors.select("node", F.size("embedding").alias("size"))
    return stored(visits.join(inhabited, "group", "left_semi").join(sizes, "node"))


def _cosine_comparison(lattices: LatticeLshConfig) -> Comparison:
    """Report a link, for both its vectors, only from the first of the cells in which they meet."""

    def compare(
        rows: pa.Table, tiles: list[Tile]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = Ragged.from_arrow(rows["embedding"])
        nodes = rows["node"].to_numpy()
        groups = rows["group"].to_numpy()
        pairs, is_linked = [], np.zeros(len(rows), bool)
        for seeking, offered in tiles:
            cosines = (
                _l2_normalize(vectors, seeking) @ _l2_normalize(vectors, offered).T
            )
            similar = cosines >= lattices.threshold
            left, right = (similar & (seeking[:, None] != offered)).nonzero()
            if len(left):
                pairs.append((seeking[left], offered[right]))
                is_linked[seeking[left]] = is_linked[offered[right]] = True

        cells = _compute_buckets(rows, np.flatnonzero(is_linked), lattices)
        for host, guest in pairs:
            here = (cells[host[0], :, 0] == groups[host[0]]).argmax()
            for table in range(here):
                met = _probes_home_bucket(
                    cells[:, table], host, guest
                ) | _probes_home_bucket(cells[:, table], guest, host)
                host, guest = host[~met], guest[~met]
                if not len(host):
                    break
            first = (nodes[host] < nodes[guest]) | ~_probes_home_bucket(
                cells[:, here], host, guest
            )
            yield host[first], guest[first]
            yield guest[first], host[first]

    return compare


def _probes_home_bucket(
    cells: np.ndarray, guests: np.ndarray, hosts: np.ndarray
) -> np.ndarray:
    """Whether each guest probes, or shares, its host's own cell in one table."""
    homes = cells[hosts, 0]
    return np.logical_or.reduce([probe[guests] == homes for probe in cells.T])


def _compute_buckets(
    rows: pa.Table | pa.RecordBatch, chosen: np.ndarray, lattices: LatticeLshConfig
) -> np.ndarray:
    """The cells of the chosen rows, and zeros for the others."""
    vectors = Ragged.from_arrow(rows["embedding"])
    labels = rows["label"].to_numpy()
    cells = np.zeros((len(rows), lattices.tables, lattices.probes + 1), np.int64)
    lengths = vectors.lengths[chosen]
    for length in np.unique(lengths):
        alike = chosen[lengths == length]
        for some in np.array_split(alike, math.ceil(len(alike) / _VECTOR_BATCH_SIZE)):
            cells[some] = lattices.cells(_l2_normalize(vectors, some), labels[some])
    return cells


def _l2_normalize(vectors: Ragged, rows: np.ndarray) -> np.ndarray:
    """Vectors of one length, scaled to norm 1 in double precision without overflow."""
    matrix = vectors.take(rows).values.reshape(len(rows), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
