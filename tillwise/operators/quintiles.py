"""Quintile scores of recency, frequency and spend.

A customer with rank r among n is in quintile max(1, ceil(5 (r - 1) / (n - 1))). That is equivalent
to counting how many of four cut points they exceed, where cut point j is the value at zero-based
position floor((n - 1) j / 5). Once the cut points are known, scoring is a projection.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double
from tillwise.operators.cuts import find_buckets_at_positions
from tillwise.plans.materialize import create_small_df
from tillwise.plans.ranking import GroupKey, rank_rows
from tillwise.schemas import DIMENSIONS, schema

QUINTILES = 5

_INNER_EDGES = range(1, QUINTILES)
_SORT_COLUMNS = (*DIMENSIONS, "customer_id")
_CUT_COLUMNS = {
    f"{column}_{edge}": column for column in _SORT_COLUMNS for edge in _INNER_EDGES
}


def score_customers(
    measures: DataFrame, group_by: Sequence[str] = (), tolerance: float = 0
) -> DataFrame:
    """Add scores from 1 (worst) to 5 and the `rfm_code` that concatenates them.

    Ties in recency or spend get the same score. Ties in frequency, which are very common, are
    broken by customer id to keep the quintiles balanced.

    Args:
        measures: Materialized RFM metrics per customer.
        group_by: Low-cardinality columns, such as a month, within which customers are compared.
        tolerance: Maximum rank error of a cut point, as a fraction of customers. 0 is exact.
    """
    cut_predicates = {
        name: [f"{name} > {name}_{edge}" for edge in _INNER_EDGES]
        for name in DIMENSIONS
    }
    cut_predicates["frequency"] = [
        f"if(frequency = frequency_{edge}, customer_id > customer_id_{edge}, {is_higher})"
        for edge, is_higher in zip(_INNER_EDGES, cut_predicates["frequency"])
    ]
    return _with_scores(
        _with_cut_points(measures, group_by, tolerance), cut_predicates
    ).drop(*_CUT_COLUMNS)


def score_customers_approximately(measures: DataFrame) -> DataFrame:
    """Score customers in fewer passes, using cut points with a rank error of at most 0.1%."""
    return score_customers(measures, tolerance=0.001)


def compute_quintile_edges(measures: DataFrame) -> DataFrame:
    """Compute the minimum, the four linearly interpolated quintile boundaries and the maximum."""
    # Scale positions by five so that they remain integers.
    scaled_position = (F.col("population") - 1) * F.col("edge")
    weight = QUINTILES - F.abs((F.col("position") - 1) * QUINTILES - scaled_position)
    ranked = rank_rows(_unpivot_metrics(measures), _SORT_COLUMNS, ["measure"])
    edges = F.explode(F.sequence(F.lit(0), F.lit(QUINTILES)))
    neighbours = ranked.withColumn("edge", edges).where(weight > 0)
    value = as_double(F.sum(F.coalesce(*DIMENSIONS) * weight) / QUINTILES)
    return neighbours.groupBy("measure", "edge").agg(value.alias("value"))


def _unpivot_metrics(measures: DataFrame) -> DataFrame:
    """Unpivot to one row per customer and non-null `measure`.

    The other two metrics are set to null so that a single sort ranks all three.
    """
    measure = F.col("measure")
    unpivoted = measures.withColumn(
        "measure", F.explode(F.lit(list(DIMENSIONS)))
    ).select(
        measure,
        *[F.when(measure == name, F.col(name)).alias(name) for name in DIMENSIONS],
        "customer_id",
    )
    return unpivoted.dropna("all", subset=DIMENSIONS)


def _cut_positions(size: int) -> list[int]:
    return [(size - 1) * edge // QUINTILES for edge in _INNER_EDGES]


def _compute_cut_points(
    measures: DataFrame, group_by: Sequence[str], tolerance: float
) -> dict[GroupKey, dict]:
    """Compute the `_CUT_COLUMNS` values per group. The ids break ties at frequency cut points."""
    cut_points = defaultdict(dict)
    buckets_by_key = find_buckets_at_positions(
        measures, group_by, _cut_positions, tolerance
    )
    for (*group, measure), buckets in buckets_by_key.items():
        for edge, bucket in zip(_INNER_EDGES, buckets):
            value = bucket.most_spend if measure == "monetary" else bucket.step
            cut_points[tuple(group)][f"{measure}_{edge}"] = value
            if measure == "frequency":
                cut_points[tuple(group)][f"customer_id_{edge}"] = bucket.most_id
    return cut_points


def _with_cut_points(
    measures: DataFrame, group_by: Sequence[str], tolerance: float
) -> DataFrame:
    """Add the `_CUT_COLUMNS` as literals or, when grouped, with a broadcast join on `group_by`."""
    cut_points = _compute_cut_points(measures, group_by, tolerance)
    if not group_by:
        return measures.withColumns(
            {name: F.lit(cut_points[()].get(name)) for name in _CUT_COLUMNS}
        )
    types = {
        name: measures.schema[column].dataType for name, column in _CUT_COLUMNS.items()
    }
    cut_schema = schema(measures.select(*group_by).schema, **types)
    rows = [
        (*group, *map(group_cuts.get, _CUT_COLUMNS))
        for group, group_cuts in cut_points.items()
    ]
    return measures.join(
        F.broadcast(create_small_df(measures.sparkSession, rows, cut_schema)),
        [*group_by],
    )


def _with_scores(
    customers: DataFrame, cut_predicates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add the scores and `rfm_code`, given SQL predicates for exceeding each cut point."""

    def build_quintile_sql(name: str) -> str:
        return " + ".join(
            [
                f"nvl2({name}, 1, NULL)",
                *[f"int({predicate})" for predicate in cut_predicates[name]],
            ]
        )

    scores = {
        "r_score": F.expr(f"{QUINTILES + 1} - ({build_quintile_sql('recency')})"),
        "f_score": F.expr(build_quintile_sql("frequency")),
        "m_score": F.expr(build_quintile_sql("monetary")),
    }
    rfm_code = F.expr("string(100 * r_score + 10 * f_score + m_score)")
    return customers.withColumns(scores).withColumn("rfm_code", rfm_code)
