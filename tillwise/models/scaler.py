"""Standard scaling for the recency, frequency and monetary metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import as_double, clamped_mean
from tillwise.schemas import DIMENSIONS

Point = tuple[float, ...]

Z_SCORE_COLUMNS = tuple(f"z_{name}" for name in DIMENSIONS)


@dataclass(frozen=True)
class Scaler:
    """The scale and mean of each metric, in the order recency, frequency, monetary."""

    scales: Point
    means: Point = (0.0, 0.0, 0.0)

    @classmethod
    def fit(cls, customers: DataFrame) -> "Scaler":
        """Compute means and population standard deviations. A constant metric gets a scale of 1."""
        columns = [as_double(name) for name in DIMENSIONS]
        agg_exprs = F.array(*map(F.stddev_pop, columns)), F.array(
            *map(clamped_mean, columns)
        )
        stddevs, means = customers.agg(*agg_exprs).first()
        return cls(
            tuple(std or 1.0 for std in stddevs), tuple(mean or 0.0 for mean in means)
        )

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add `z_recency`, `z_frequency` and `z_monetary`."""
        z_scores = self.standardise([as_double(name) for name in DIMENSIONS])
        return customers.withColumns(dict(zip(Z_SCORE_COLUMNS, z_scores)))

    def standardise(self, point: Sequence) -> tuple:
        """Convert a point from original units to z-scores."""
        return tuple(
            (x - mean) / scale for x, mean, scale in zip(point, self.means, self.scales)
        )

    def squared_distances(self, centres: Sequence[Sequence[float | str]]) -> Column:
        """Return an array of squared scaled distances from a customer to each centre.

        Centres are in original units, and their coordinates are numbers or SQL expressions.
        """

        def build_distance_sql(centre: Sequence[float | str]) -> str:
            return " + ".join(
                f"power((double({name}) - {_sql(coordinate)}) / {_sql(scale)}, 2)"
                for name, coordinate, scale in zip(DIMENSIONS, centre, self.scales)
            )

        return F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
            "array<double>"
        )


def filter_clusterable(customers: DataFrame) -> DataFrame:
    """Keep customers with a non-null recency, which clustering requires."""
    return customers.where(F.col("recency").isNotNull())


def _sql(value: float | str) -> str:
    return value if isinstance(value, str) else f"{float(value)!r}D"
