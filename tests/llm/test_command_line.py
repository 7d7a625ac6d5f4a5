"""Test the corpus query CLI and the query plans it executes."""

import pytest

from tillwise.llm.__main__ import main


@pytest.mark.parametrize(
    "name", ["formatted_chats", "license_notices", "benchmark_leaks"]
)
def test_dataframe_only_operators_avoid_python_udfs_and_cross_joins(
    spark, data_root, tmp_path, monkeypatch, capsys, name
):
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )
    output = str(tmp_path / "result")

    assert (
        main([name, "--input", str(data_root / "sf0.001"), "--output", output], spark)
        == 0
    )

    plans = capsys.readouterr().out
    assert "FileScan" in plans and spark.read.parquet(output).count() > 0
    assert not [
        node
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "Loop")
        if node in plans
    ]


def test_missing_input_is_reported(spark, tmp_path, capsys):
    assert (
        main(
            ["page_texts", "--input", str(tmp_path), "--output", f"{tmp_path}/out"],
            spark,
        )
        == 1
    )
    assert "PATH_NOT_FOUND" in capsys.readouterr().err
