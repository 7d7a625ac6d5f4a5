"""Tests for the batch stages and the CLI, using the small shop dataset."""

import json
import shutil
from decimal import Decimal

import pytest

from tests.builders import HEADER, SMALL_SHOP_CSV, day, feed, posted, build_small_shop
from tests.compare import assert_same_rows
from tillwise import cli
from tillwise.errors import UnreadableInputError
from tillwise.jobs import churn, cohort, dashboard, refresh, segmentation
from tillwise.jobs.preprocess import Source
from tillwise.operators.cleaning import clean_lines, combine_with_feed
from tillwise.operators.rfm import build_rfm_table
from tillwise.plans.materialize import create_small_df
from tillwise.queries.common import FROZEN_SEGMENTS
from tillwise.sources.results import (
    ALL_TABLES,
    PREDICTIONS,
    RETENTION,
    RFM,
    SEGMENTS,
    TRANSACTIONS,
    ResultStore,
)


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("exports")
    (input_dir / "desk.csv").write_text(
        f"{HEADER}\n{SMALL_SHOP_CSV}-- end of page --\n"
    )
    return input_dir


@pytest.fixture(scope="module")
def refreshed(run, exports, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed") / "results"
    assert run("refresh", "--input", exports, "--output", output_dir) == 0
    return output_dir


def _copy_folder(source, target, exclude=()):
    return shutil.copytree(
        source, target / "copy", ignore=shutil.ignore_patterns(*exclude)
    )


def _read_report(output_dir, stage):
    return json.loads((output_dir / "reports" / f"{stage}.json").read_text())


def test_each_stage_reports_metrics(refreshed):
    cleaning = _read_report(refreshed, "preprocess")
    scores = _read_report(refreshed, "rfm")
    segments = _read_report(refreshed, "segmentation")
    risk = _read_report(refreshed, "churn")
    assert [cleaning[f"{kind}_rows"] for kind in ("original", "removed", "final")] == [
        18,
        5,
        13,
    ]
    assert cleaning["malformed_records"] == 1
    assert (scores["snapshot_date"], scores["customers"]) == ("2021-07-01", 7)
    assert [row["customer_id"] for row in scores["first_customers"]] == [1, 2, 3, 4, 5]
    assert (
        0 < segments["silhouette"] < 1 and segments["cluster_names"]["0"] == "Champions"
    )
    assert sum(row["customers"] for row in segments["segments"]) == 7
    assert (risk["last_date"], risk["churn_rate"]) == ("2021-06-30", 2 / 7)
    assert len(risk["classification_report"]) == 5 and 0 <= risk["roc_auc"] <= 1


def test_retention_matrix_is_single_csv_with_blank_cells(refreshed):
    (file,) = (refreshed / "retention").glob("*/*.csv")
    assert file.read_text().splitlines()[:3] == [
        "cohort_month,m0,m1,m3,m4,m5",
        "2021-01,100.0,33.3,33.3,,33.3",
        "2021-02,100.0,,,100.0,",
    ]


@pytest.mark.parametrize(
    ("command", "without", "needed"),
    [
        ("rfm", "transactions", "preprocess"),
        ("segmentation", "rfm", "rfm"),
        ("churn", "transactions", "preprocess"),
        ("churn", "rfm", "rfm"),
        ("cohort", "transactions", "preprocess"),
        ("dashboard", "transactions", "preprocess"),
    ],
)
def test_missing_dependency_error_reports_upstream_stage(
    run, refreshed, tmp_path, capsys, command, without, needed
):
    assert run(command, "--output", _copy_folder(refreshed, tmp_path, [without])) == 1
    assert f"Run the {needed} stage first" in capsys.readouterr().err


def test_refresh_error_reports_failed_stage(run, tmp_path, capsys):
    assert run("refresh", "--input", tmp_path / "in", "--output", tmp_path / "out") == 1
    assert "Stage preprocess failed: Input not found" in capsys.readouterr().err

    (tmp_path / "in").mkdir()
    # Simulate a corrupt gzip file by writing plain text with a .gz extension.
    (tmp_path / "in" / "desk.csv.gz").write_text(SMALL_SHOP_CSV)
    assert (
        run("preprocess", "--input", tmp_path / "in", "--output", tmp_path / "out") == 1
    )
    assert "Cannot read" in capsys.readouterr().err


def test_resumed_refresh_reruns_only_incomplete_stages(
    spark, exports, refreshed, tmp_path
):
    output_dir = _copy_folder(refreshed, tmp_path, ["predictions"])
    (version,) = (output_dir / "segments").iterdir()
    (output_dir / "_releases" / version.name.partition("-")[2]).unlink()
    rfm_mtimes = {
        file: file.stat().st_mtime_ns for file in (output_dir / "rfm").rglob("*")
    }
    store = ResultStore(spark, str(output_dir))

    reports = refresh.run(store, Source(str(exports)), resume=True)

    assert list(reports) == ["segmentation", "churn"]
    assert rfm_mtimes == {
        file: file.stat().st_mtime_ns for file in (output_dir / "rfm").rglob("*")
    }
    for table in ALL_TABLES:
        assert_same_rows(
            store.read(table), ResultStore(spark, str(refreshed)).read(table)
        )
    reused = (
        refresh.build_inventory(store, reports)
        .where("reused")
        .select("result_name", "row_count")
    )
    assert_same_rows(reused, [("transactions", 13), ("rfm", 7), ("retention", 5)])


def test_dashboard_skips_panels_with_missing_results(spark, refreshed, tmp_path):
    store = ResultStore(spark, str(_copy_folder(refreshed, tmp_path, ["importance"])))
    report = dashboard.run(store)
    metrics = {
        (row.panel, row.item): row.value
        for row in store.read(dashboard.FIGURES).collect()
    }

    assert [notice["stage"] for notice in report["missing"]] == ["churn"]
    assert str(report["first_date"]) == "2021-01-10"
    assert metrics["overview", "revenue"] == 475 and metrics["month", "2021-03"] == 0
    assert (
        metrics["retention", "2021-01/3"] == 33.3
        and ("churn", "churn_rate") not in metrics
    )


def test_dashboard_lists_countries_and_ranks_churn_risks(spark, refreshed, tmp_path):
    store = ResultStore(spark, str(_copy_folder(refreshed, tmp_path)))
    risks = [(1, 0.5), (2, 0.9004), (3, 0.9001), (4, 0.9004), (5, None), (6, 0.0)]
    rows = [(customer_id, 1, 1, Decimal(1), 0, 0, risk) for customer_id, risk in risks]
    store.write(PREDICTIONS, create_small_df(spark, rows, PREDICTIONS.schema))
    dashboard.run(store)
    metrics = store.read(dashboard.FIGURES)

    assert_same_rows(
        metrics.where("panel = 'country'"), [("country", "UK", 460.0, None)]
    )
    expected = [
        ("1", 0.9, 2),
        ("2", 0.9, 4),
        ("3", 0.9, 3),
        ("4", 0.5, 1),
        ("5", 0.0, 6),
    ]
    assert_same_rows(metrics.where("panel = 'risk'").drop("panel"), expected)


@pytest.mark.parametrize(
    ("without", "needed"), [("segments.json", "segmentation"), ("churn", "churn")]
)
def test_update_reports_upstream_stage_when_model_is_missing(
    spark, run, refreshed, tmp_path, capsys, without, needed
):
    feed(spark, [posted(1)]).write.parquet(str(tmp_path / "posts"))
    output_dir = _copy_folder(refreshed, tmp_path, [without])
    assert run("update", "--input", tmp_path / "posts", "--output", output_dir) == 1
    assert f"Run the {needed} stage first" in capsys.readouterr().err


def test_returns_are_matched_and_reported(run, exports, tmp_path):
    assert run("returns", "--input", exports, "--output", tmp_path) == 0
    expected = {
        "sales": 12,
        "cancelled_sales": 1,
        "matched_units": 1,
        "unmatched_units": 0,
    }
    assert _read_report(tmp_path, "returns") == expected


def test_dashboard_fails_on_corrupt_result_table(spark, refreshed, tmp_path):
    output_dir = _copy_folder(refreshed, tmp_path, [".*.crc"])
    for file in (output_dir / "segments").glob("*/*.parquet"):
        file.write_text("made-up damage in place of a table")
    with pytest.raises(UnreadableInputError):
        dashboard.run(ResultStore(spark, str(output_dir)))


def test_saved_models_are_applied_without_retraining(spark, run, refreshed, tmp_path):
    output_dir = _copy_folder(refreshed, tmp_path)
    model_file = tmp_path / "frozen.json"
    FROZEN_SEGMENTS.save(spark, str(model_file))

    assert (
        run("segmentation", "--output", output_dir, "--frozen-model", model_file) == 0
    )
    assert run("rescore", "--output", output_dir) == 0

    segments = ResultStore(spark, str(output_dir)).read(SEGMENTS)
    assert_same_rows(
        segments.groupBy("segment").count(), [("Promising", 6), ("Lost", 1)]
    )
    original, rescored = (
        spark.read.parquet(f"{output_dir}/{name}/*").select(
            "customer_id", "churn_probability"
        )
        for name in ("predictions", "rescored_predictions")
    )
    assert_same_rows(rescored, original)


def test_new_transactions_invalidate_rfm_table(
    run, exports, refreshed, tmp_path, capsys
):
    output_dir = _copy_folder(refreshed, tmp_path)
    assert (
        run(
            "preprocess",
            "--input",
            exports,
            "--output",
            output_dir,
            "--min-country-lines=1",
        )
        == 0
    )
    assert "final_rows: 14" in capsys.readouterr().out
    assert run("churn", "--output", output_dir) == 1
    assert "Run the rfm stage first" in capsys.readouterr().err


def test_rejects_invalid_settings(run, tmp_path, capsys):
    assert run("churn", "--output", tmp_path, "--test-share=1.5") == 1
    assert "test_share" in capsys.readouterr().err


def test_feed_supports_batch_merge_and_streaming(
    spark, run, refreshed, tmp_path, capsys
):
    output_dir = _copy_folder(refreshed, tmp_path)
    extract_dir = tmp_path / "extract"
    feed_dir = tmp_path / "posts"
    build_small_shop(spark).write.parquet(str(extract_dir))
    feed(spark, [posted(1, customer=9, at=day(0))] * 2).write.parquet(str(feed_dir))

    assert (
        run(
            "merge",
            "--extract",
            extract_dir,
            "--input",
            feed_dir,
            "--output",
            output_dir,
        )
        == 0
    )
    assert "transactions: 14\ncustomers: 8" in capsys.readouterr().out
    assert run("stream", "segments", "--input", feed_dir, "--output", output_dir) == 0
    assert "rows: 8" in capsys.readouterr().out


def test_query_command_saves_and_prints_results(run, data_root, tmp_path, capsys):
    input_dir = data_root / "sf0.001"
    assert (
        run("query", "top_countries", "--input", input_dir, "--output", tmp_path) == 0
    )
    assert "revenue_rank" in capsys.readouterr().out
    assert list((tmp_path / "queries" / "top_countries").glob("*/*.parquet"))
