"""Customer segmentation queries: model fitting, assignment, evaluation and campaign targeting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.jobs.segmentation import MODEL_FILE
from tillwise.models import kmeans
from tillwise.models.scaler import Z_SCORE_COLUMNS, Scaler, filter_clusterable
from tillwise.models.segmentation import SegmentModel, compare_cluster_counts
from tillwise.operators import campaigns, churn_rule, cleaning, history, rfm, segments
from tillwise.queries import common
from tillwise.queries.common import FROZEN_SEGMENTS, query
from tillwise.schemas import DIMENSIONS, METRICS

CLUSTER_COUNTS = range(2, 9)


@query
def scaled_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the RFM metrics to the z-scores used as clustering features."""
    customers = filter_clusterable(common.measures(spark, data_dir))
    return (
        Scaler.fit(customers)
        .transform(customers)
        .select("customer_id", *Z_SCORE_COLUMNS)
    )


@query
def segment_model_freeze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the extract, save it and report cluster sizes before and after the feed."""
    store = common.create_result_store(spark)
    training_metrics = common.measures(spark, data_dir)
    SegmentModel.fit(training_metrics).save(spark, store.path(MODEL_FILE))

    model = SegmentModel.load(spark, store.path(MODEL_FILE))
    updated_metrics = rfm.compute_customer_metrics(
        common.transactions_with_feed(spark, data_dir)
    )
    assignments = {
        "customers_fitted": model.assign(training_metrics),
        "customers_later": store.publish(
            "segments", model.assign(updated_metrics.select(METRICS.names))
        ),
    }
    clusters = model.describe(spark)
    for count_column, customers in assignments.items():
        sizes = customers.groupBy("cluster").agg(F.count("*").alias(count_column))
        clusters = clusters.join(sizes, "cluster", "left").fillna({count_column: 0})
    return clusters


@query
def frozen_segment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each customer's nearest frozen centroid and the distance to it."""
    return common.create_result_store(spark).publish(
        "segments", common.assign_frozen_segments(spark, data_dir)
    )


@query
def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each frozen cluster and derive a segment name from its current ranks."""
    profile = segments.profile_clusters(common.assign_frozen_segments(spark, data_dir))
    return segments.name_clusters(profile)


@query
def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer count, revenue and mean RFM metrics by segment."""
    return segments.summarise(common.assign_frozen_segments(spark, data_dir))


@query
def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores, overall and per segment."""
    return FROZEN_SEGMENTS.separation(common.measures(spark, data_dir))


@query
def segment_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clusterings for k=2 to k=8 to check that k=4 is still appropriate."""
    return compare_cluster_counts(common.measures(spark, data_dir), CLUSTER_COUNTS)


@query
def segment_centre_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the frozen centroids on current customers, preserving cluster IDs."""
    frozen = FROZEN_SEGMENTS
    refit = kmeans.refit(
        common.measures(spark, data_dir), frozen.scaler, frozen.centres
    )
    return (
        frozen.moved_to(refit.centres)
        .describe(spark)
        .select(
            "cluster",
            *[f"centre_{name}" for name in DIMENSIONS],
            F.get(F.lit(list(refit.sizes)), F.col("cluster"))
            .cast("long")
            .alias("customers"),
            F.lit(refit.iterations).alias("rounds"),
        )
    )


@query
def segment_refit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute segment changes after the feed to customer behaviour or to a model refit."""
    frozen = FROZEN_SEGMENTS
    updated_metrics = filter_clusterable(
        rfm.compute_customer_metrics(common.transactions_with_feed(spark, data_dir))
    )
    refitted = frozen.moved_to(
        kmeans.refit(updated_metrics, frozen.scaler, frozen.centres).centres
    )
    segment_columns = {
        "segment_frozen": frozen.segment(),
        "segment_refit": refitted.segment(),
    }
    return segments.compute_segment_drift(
        common.assign_frozen_segments(spark, data_dir),
        updated_metrics.withColumns(segment_columns),
    )


@query
def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month migration of customers and spend between the frozen segments."""
    metrics = history.compute_monthly_metrics(common.transactions(spark, data_dir))
    return history.segment_migration(
        metrics.withColumn("segment", FROZEN_SEGMENTS.segment())
    )


@query
def segment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each segment's outcomes over the next 90 days to inform budget allocation."""
    customers = FROZEN_SEGMENTS.assign(common.measures(spark, data_dir))
    feed_lines = cleaning.deduplicate_feed(common.invoice_feed(spark, data_dir))
    return segments.summarise_outcomes(churn_rule.with_outcome(customers, feed_lines))


@query
def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank At Risk customers by historical spend to prioritise the win-back budget."""
    return campaigns.win_back_list(common.assign_frozen_segments(spark, data_dir))


@query
def segment_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified sample of 500 customers per segment for the recency vs. spend plot."""
    return segments.sample_by_segment(common.assign_frozen_segments(spark, data_dir))
