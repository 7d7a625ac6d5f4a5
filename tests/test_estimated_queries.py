"""Validate model, sketch and sampling queries against brute-force results and holdout data."""

from functools import cache

import numpy as np
import pytest

from tests import brute_force
from tests.builders import write_synthetic_shop
from tests.compare import assert_same_rows, connect
from tillwise.operators.churn import FEATURES
from tillwise.queries import (
    churn_sql,
    cleaning_sql,
    common_sql,
    incremental_sql,
    jobs_sql,
    segments_sql,
)
from tillwise.queries.catalog import all_queries
from tillwise.queries.common import FROZEN_SEGMENTS
from tillwise.schemas import DIMENSIONS

MEASURES = list(DIMENSIONS)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("busy_shop")
    write_synthetic_shop(spark, data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def sample_shop(data_root):
    """Dataset for out-of-time validation; how well the forest generalizes varies by dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def run(spark, shop):
    return cache(lambda name: _run_query(spark, name, shop))


@pytest.fixture(scope="module")
def sql(shop):
    with connect(shop) as connection:
        yield lambda statement: connection.sql(statement).df()


@pytest.fixture(scope="module")
def predictions(run, sql):
    features = sql(churn_sql.CHURN_FEATURES)[["customer_id", *FEATURES]]
    return (
        run("churn_job")
        .merge(features)
        .merge(run("churn_split").drop(columns="churned"))
    )


def _run_query(spark, name, data_dir):
    return all_queries()[name](spark, data_dir).toArrow().to_pandas()


def _to_feature_matrix(customers):
    return customers.dropna(subset="recency")[MEASURES].to_numpy(float)


def _assign_clusters(points, centroids, scales):
    return brute_force.distances(points / scales, np.divide(centroids, scales)).argmin(
        axis=1
    )


def _auc_gain_over_recency(customers, labels):
    model_auc = brute_force.auc(labels, customers.churn_probability)
    return model_auc - brute_force.auc(labels, -customers.r_score)


def test_segment_inertia_is_close_to_reference_kmeans(run):
    customers = run("segmentation_job").dropna(subset="recency")
    points = _to_feature_matrix(customers)
    labels = customers.cluster.to_numpy(int)
    scaled = points / points.std(axis=0)
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (_assign_clusters(scaled, centroids, 1) == labels).mean() >= 0.99
    assert brute_force.inertia(
        scaled, centroids
    ) <= 1.03 * brute_force.best_kmeans_inertia(scaled, 4)
    assert (
        len(customers.groupby(["cluster", "segment"]))
        == customers.segment.nunique()
        == 4
    )


def test_silhouette_scores_match_pairwise_computation(run, sql):
    customers = sql(segments_sql.FROZEN_SEGMENT_ASSIGNMENT).dropna()
    scaled = _to_feature_matrix(customers) / FROZEN_SEGMENTS.scaler.scales
    scores = customers.assign(
        value=brute_force.silhouette(scaled, customers.cluster.to_numpy(int))
    )
    expected = {**scores.groupby("segment").value.mean(), "all": scores.value.mean()}
    actual = run("segment_silhouette").set_index("scope").silhouette
    assert actual.to_dict() == pytest.approx(expected, abs=0.005)


def test_k_sweep_inertia_is_close_to_reference_kmeans(run, sql):
    points = sql(segments_sql.SCALED_RFM).filter(like="z_").to_numpy()
    sweep = run("segment_k_sweep").groupby("k")
    assert sweep.size().to_dict() == {k: k for k in range(2, 9)}
    for k, clusters in sweep:
        inertia = brute_force.inertia(points, clusters.filter(like="z_").to_numpy())
        assert np.allclose(clusters.inertia, inertia)
        assert inertia <= 1.03 * brute_force.best_kmeans_inertia(points, k)


def test_scatter_sample_is_customer_subset_with_weights_summing_to_segment_size(
    run, sql
):
    sample = run("segment_scatter_sample")
    customers = sql(segments_sql.FROZEN_SEGMENT_ASSIGNMENT)
    sizes = customers.groupby("segment").size()
    assert sample.customer_id.is_unique and len(sample.merge(customers)) == len(sample)
    assert sample.groupby("segment").size().equals(sizes.clip(upper=500))
    assert np.allclose(sample.groupby("segment").weight.sum(), sizes)


def test_approximate_rfm_scores_are_within_tolerance(run, sql):
    joined = (
        run("approx_rfm_scores")
        .merge(sql(jobs_sql.RFM_JOB), "outer", "customer_id")
        .fillna(0)
    )
    for name in ("r_score", "f_score", "m_score"):
        errors = (joined[f"{name}_x"] - joined[f"{name}_y"]).abs()
        assert errors.max() <= 1 and errors.mean() < 0.01


def test_approximate_customer_counts_and_order_quantiles_are_within_tolerance(run, sql):
    lines = sql(cleaning_sql.CLEAN_TRANSACTIONS)
    for as_of_date, *estimates in run("approx_active_customers").itertuples(
        index=False
    ):
        age = (np.datetime64(as_of_date) - lines.invoice_ts.dt.normalize()).dt.days
        expected = [
            lines.customer_id[age.between(0, days - 1)].nunique()
            for days in (1, 30, 90)
        ]
        assert estimates == pytest.approx(expected, rel=0.05)

    order_totals = lines.groupby("invoice_id").line_total.sum()
    overall = run("approx_order_value_quantiles").set_index("scope").loc["all"]
    for quantile in (0.5, 0.9, 0.99):
        low, high = order_totals.quantile([quantile - 0.001, quantile + 0.001])
        assert low <= overall[f"p{quantile * 100:.0f}"] <= high


def test_frozen_model_reports_cluster_sizes_before_and_after_upsert(run, sql):
    model = run("segment_model_freeze").sort_values("cluster")
    centroids, scales = (
        model.filter(like=prefix).to_numpy() for prefix in ("centre_", "scale_")
    )
    training = _to_feature_matrix(sql(jobs_sql.RFM_JOB))
    updated = _to_feature_matrix(sql(incremental_sql.RFM_INCREMENTAL_UPSERT))
    assert np.allclose(scales, training.std(axis=0))
    for counts, points in [
        (model.customers_fitted, training),
        (model.customers_later, updated),
    ]:
        assert (
            counts.tolist()
            == np.bincount(_assign_clusters(points, centroids, scales[0])).tolist()
        )


def test_refitted_centroids_and_drift_match_brute_force(run, sql):
    scales = np.array(FROZEN_SEGMENTS.scaler.scales)
    initial = np.array(FROZEN_SEGMENTS.centres)
    before = sql(segments_sql.FROZEN_SEGMENT_ASSIGNMENT)
    centroids, iterations = brute_force.lloyd(
        _to_feature_matrix(before) / scales, initial / scales, 1e-4
    )
    sizes = np.bincount(
        _assign_clusters(_to_feature_matrix(before), centroids * scales, scales)
    )
    expected = [(i, *centroids[i] * scales, sizes[i], iterations) for i in range(4)]
    assert_same_rows(run("segment_centre_refit").itertuples(index=False), expected)

    after = sql(incremental_sql.RFM_INCREMENTAL_UPSERT).dropna(subset="recency")
    centroids, _ = brute_force.lloyd(
        _to_feature_matrix(after) / scales, initial / scales, 1e-4
    )
    names = np.array(FROZEN_SEGMENTS.names)
    transitions = after.assign(
        before=after.customer_id.map(before.set_index("customer_id").segment).fillna(
            "New"
        ),
        frozen=names[_assign_clusters(_to_feature_matrix(after), initial, scales)],
        refit=names[
            _assign_clusters(_to_feature_matrix(after), centroids * scales, scales)
        ],
    ).value_counts(["before", "frozen", "refit"])
    expected = [(*transition, count) for transition, count in transitions.items()]
    assert_same_rows(run("segment_refit_drift").itertuples(index=False), expected)


def test_churn_reports_are_consistent_with_predictions(run, predictions):
    test = predictions[predictions.split == "test"]
    metrics = run("churn_roc_auc").iloc[0]
    assert metrics.roc_auc == pytest.approx(
        brute_force.auc(test.churned, test.churn_probability)
    )
    assert metrics.baseline_auc == pytest.approx(
        brute_force.auc(test.churned, -test.r_score)
    )
    assert _auc_gain_over_recency(test, test.churned) >= -0.03

    accuracy = run("churn_classification_report").set_index("label").f1["accuracy"]
    assert accuracy == pytest.approx((test.churned == test.churn_prediction).mean())
    by_risk = predictions.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    top_risks = run("top_churn_risks").sort_values("risk_rank")
    assert top_risks.customer_id.tolist() == by_risk.customer_id.head(20).tolist()
    assert (
        run("churn_feature_importance").set_index("importance_rank").feature[1]
        == "r_score"
    )


def test_rescoring_preserves_probability_when_features_are_unchanged(run, predictions):
    rescored = run("churn_rescore_saved_model").dropna()
    decimals = {"avg_line_value": 8}
    matched = rescored.round(decimals).merge(
        predictions.round(decimals), on=list(FEATURES)
    )
    assert (
        len(matched) > 100
        and (matched.churn_probability_x == matched.churn_probability_y).all()
    )


def test_saved_model_auc_is_within_tolerance_of_recency_baseline(spark, sample_shop):
    rescored = _run_query(spark, "churn_rescore_saved_model", sample_shop).dropna()
    assert _auc_gain_over_recency(rescored, rescored.churned) >= -0.05


def test_drift_compares_features_before_and_after_feed(run, predictions):
    drift = run("churn_feature_drift").set_index("feature")
    names = [*FEATURES, *MEASURES]
    rescored = run("churn_rescore_saved_model").dropna()[list(FEATURES)]
    assert drift.mean_before.to_dict() == pytest.approx(
        predictions[names].mean().to_dict()
    )
    assert drift.mean_after[list(FEATURES)].tolist() == pytest.approx(
        rescored.mean().tolist()
    )
    assert (
        drift.stability_index.idxmax() == "recency"
        and drift.stability_index.max() > 0.1
    )


def test_incremental_refresh_matches_full_recompute_with_frozen_models(run, sql):
    updated = run("incremental_refresh_job")
    columns = ["customer_id", *MEASURES, "rfm_code"]
    for expected in (
        sql(incremental_sql.RFM_INCREMENTAL_UPSERT)[columns].astype({"recency": float}),
        run("churn_rescore_saved_model")[
            ["customer_id", "churned", "churn_probability"]
        ],
    ):
        row_iters = (
            df[expected.columns].fillna(-1).itertuples(False)
            for df in (updated, expected)
        )
        assert_same_rows(*row_iters)
    sizes = run("segment_model_freeze").set_index("segment").customers_later
    assert updated.segment.value_counts().to_dict() == sizes[sizes > 0].to_dict()
    first_ts = (
        sql(incremental_sql.TRANSACTIONS_MERGE)
        .groupby("customer_id")
        .invoice_ts.min()
        .dropna()
    )
    cohorts = updated.set_index("customer_id").cohort_month.dropna()
    assert cohorts.to_dict() == first_ts.dt.strftime("%Y-%m").to_dict()


def test_forecast_auc_and_decile_gains_on_holdout_set(run):
    test = run("churn_forecast_backtest").query("split == 'test'")
    assert _auc_gain_over_recency(test, test.churned) >= -0.06

    gains = run("churn_forecast_gains").sort_values("risk_group")
    by_risk = test.sort_values(
        ["churn_probability", "customer_id"], ascending=[False, True]
    )
    deciles = by_risk.groupby(np.ceil(10 * np.arange(1, len(test) + 1) / len(test)))
    assert gains.observed_rate.tolist() == pytest.approx(
        deciles.churned.mean().tolist()
    )


def test_forecast_meets_recency_baseline_on_out_of_time_data(spark, sample_shop):
    future_buyers_sql = f"""SELECT customer_id FROM invoice_feed WHERE {common_sql.IS_VALID}
        AND invoice_ts - (SELECT max(invoice_ts) FROM clean)
            BETWEEN INTERVAL 1 MICROSECOND AND INTERVAL 90 DAY"""
    with connect(sample_shop) as connection:
        buyers = connection.sql(
            common_sql.build_statement(common_sql.CLEAN, future_buyers_sql)
        ).df()
        active = connection.sql(jobs_sql.RFM_JOB).df().query("recency <= 90")
    forecast = _run_query(spark, "churn_forecast_active", sample_shop)
    forecast = forecast.merge(active[["customer_id", "r_score"]], how="outer")
    assert np.allclose(
        forecast.spend_at_risk, forecast.monetary * forecast.churn_probability
    )
    assert (
        _auc_gain_over_recency(forecast, ~forecast.customer_id.isin(buyers.customer_id))
        >= 0
    )


def test_full_refresh_scores_all_exported_customers(run, sql):
    customers = run("full_refresh_job")
    lines = sql(jobs_sql.PREPROCESS_JOB)
    assert sorted(customers.customer_id) == sorted(set(lines.customer_id))
    assert customers.monetary.sum() == pytest.approx(lines.line_total.sum())
    for name in ("rfm_code", "churned", "segment", "churn_probability"):
        assert (customers[name].isna() == customers.recency.isna()).all()


def test_dashboard_metrics_match_stage_outputs(run):
    metrics = run("dashboard_job").set_index(["panel", "item"]).value
    spend = run("segmentation_job").groupby("segment").monetary
    assert metrics.index.is_unique
    assert metrics["segment_customers"].to_dict() == spend.size().to_dict()
    assert metrics["segment_spend"].to_dict() == pytest.approx(spend.mean().to_dict())
    assert metrics["churn", "churn_rate"] == pytest.approx(
        run("churn_job").churned.mean()
    )
    importances = run("churn_feature_importance").set_index("feature").importance
    assert metrics["importance"].to_dict() == importances.to_dict()
