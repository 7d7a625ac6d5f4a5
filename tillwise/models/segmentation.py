"""The segment model: a scaler, centres and names that can be saved and applied to new data."""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files, schemas
from tillwise.functions.numbers import ratio
from tillwise.models import kmeans
from tillwise.models.scaler import Z_SCORE_COLUMNS, Scaler, filter_clusterable
from tillwise.models.silhouette import compute_silhouette_scores
from tillwise.operators.segments import name_clusters
from tillwise.plans.materialize import create_small_df
from tillwise.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class SegmentModel:
    """Named centres in original units. Until a refit, only behaviour changes reassign customers."""

    scaler: Scaler
    centres: kmeans.Centres
    names: tuple[str, ...]

    @classmethod
    def fit(cls, customers: DataFrame, settings: Settings = DEFAULTS) -> "SegmentModel":
        """Cluster materialized `customers`, number clusters by descending spend, and name them."""
        scaler = Scaler.fit(filter_clusterable(customers))
        k = settings.clusters
        clustering = kmeans.fit(customers, scaler, [k], settings.starts, settings.seed)[
            k
        ]
        clusters = sorted(
            zip(clustering.centres, clustering.means), key=lambda pair: -pair[0][-1]
        )
        profile = create_small_df(
            customers.sparkSession,
            [(cluster, *mean) for cluster, (_, mean) in enumerate(clusters)],
            schemas.schema(cluster=schemas.INT, **_dimension_fields("avg")),
        )
        segment_rows = sorted(name_clusters(profile, settings.lost_rule).collect())
        centres = tuple(centre for centre, _ in clusters)
        return cls(scaler, centres, tuple(row.segment for row in segment_rows))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by `save`."""
        params = files.read_json(spark, path)
        scaler = Scaler(
            tuple(params["scaler"]["scales"]), tuple(params["scaler"]["means"])
        )
        return cls(scaler, tuple(map(tuple, params["centres"])), tuple(params["names"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaler, centres and names to one JSON file."""
        files.write_json(spark, path, asdict(self))

    def moved_to(self, centres: kmeans.Centres) -> "SegmentModel":
        """Return a copy of the model with new centres, such as those from `kmeans.refit`."""
        return replace(self, centres=centres)

    def segment(self) -> Column:
        """Return the segment name of a customer's nearest centre; null if recency is null."""
        return self._name_of(
            kmeans.nearest(self.scaler.squared_distances(self.centres))
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the `cluster` and `segment` of the nearest centre, and the `distance` to it."""
        distances_df = customers.withColumn(
            "_squares", self.scaler.squared_distances(self.centres)
        )
        cluster = kmeans.nearest("_squares")
        return distances_df.withColumns(
            {
                "cluster": cluster,
                "segment": self._name_of(cluster),
                "distance": F.sqrt(F.array_min("_squares")),
            }
        ).drop("_squares")

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster, with its segment name, its centre and the scales."""
        rows = [
            (cluster, name, *centre, *self.scaler.scales)
            for cluster, (name, centre) in enumerate(zip(self.names, self.centres))
        ]
        fields = _dimension_fields("centre") | _dimension_fields("scale")
        return create_small_df(
            spark,
            rows,
            schemas.schema(cluster=schemas.INT, segment=schemas.TEXT, **fields),
        )

    def separation(self, customers: DataFrame) -> DataFrame:
        """Return the customer count and mean silhouette per segment and overall (`scope` "all")."""
        points = self.scaler.transform(self.assign(filter_clusterable(customers)))
        scores = compute_silhouette_scores(
            points.withColumn("clustering", F.lit(0)), Z_SCORE_COLUMNS
        )
        scope = F.coalesce(self._name_of(F.col("cluster")), F.lit("all")).alias("scope")
        # A zero-count placeholder row keeps the overall scope in the result for empty input.
        placeholder = customers.sparkSession.sql("SELECT 'all', 0L, NULL")
        by_scope = (
            scores.select(scope, "customers", "silhouette")
            .union(placeholder)
            .groupBy("scope")
        )
        count = F.sum("customers")
        weighted_sum = F.sum(F.col("customers") * F.col("silhouette"))
        return by_scope.agg(
            count.alias("customers"), ratio(weighted_sum, count).alias("silhouette")
        )

    def _name_of(self, cluster: Column) -> Column:
        return F.get(F.lit(list(self.names)).cast("array<string>"), cluster)


def compare_cluster_counts(
    customers: DataFrame, cluster_counts: Iterable[int], settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each `k` and return its standardised centres, cluster sizes, inertia and silhouette.

    A k that would put every distinct point in its own cluster is skipped.
    """
    spark = customers.sparkSession
    points = filter_clusterable(customers)
    scaler = Scaler.fit(points)
    all_fits = kmeans.fit(
        points, scaler, cluster_counts, settings.starts, settings.seed
    )
    fits = {k: fit for k, fit in all_fits.items() if fit.inertia > 0}
    clusters = create_small_df(
        spark,
        [
            (k, cluster, *scaler.standardise(centre), fit.sizes[cluster], fit.inertia)
            for k, fit in fits.items()
            for cluster, centre in enumerate(fit.centres)
        ],
        schemas.schema(
            k=schemas.INT,
            cluster=schemas.INT,
            **_dimension_fields("z"),
            customers=schemas.LONG,
            inertia=schemas.DOUBLE,
        ),
    )
    labelled = kmeans.assign_each(
        points, scaler, [fit.centres for fit in fits.values()]
    )
    labelled = labelled.withColumn("clustering", F.size("centres"))
    overall_scores = compute_silhouette_scores(
        scaler.transform(labelled), Z_SCORE_COLUMNS
    ).where(F.col("cluster").isNull())
    return clusters.join(
        overall_scores.select(F.col("clustering").alias("k"), "silhouette"), "k"
    )


def _dimension_fields(prefix: str) -> dict:
    return {f"{prefix}_{name}": schemas.DOUBLE for name in schemas.DIMENSIONS}
