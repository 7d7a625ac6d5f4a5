"""Compare each query that has reference SQL against that SQL, and check its physical plans."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql, connect
from tillwise.queries.catalog import all_queries

# Synthetic dirty data: more nulls, duplicates and edge-case values than typical data has.
_EDGE_CASE_REPLACE_SQL = """REPLACE (
    CASE customer_id % 97 WHEN 0 THEN -customer_id
         WHEN 1 THEN 9223372036854775807 - customer_id % 1000 ELSE customer_id END AS customer_id,
    CASE hash(invoice_id, 1) % 200 WHEN 0 THEN NULL WHEN 1 THEN TIMESTAMP '2023-03-12 02:30:00'
         WHEN 2 THEN TIMESTAMP '2023-11-30 23:59:59.999999' ELSE invoice_ts END AS invoice_ts,
    CASE hash(invoice_id, 2) % 200 WHEN 0 THEN NULL WHEN 1 THEN ''
         WHEN 2 THEN 'it''s \\ "' || hash(product_id) % 40 ELSE country END AS country,
    CASE hash(invoice_id, 3) % 100 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE invoice_id END
        AS invoice_id,
    CASE hash(product_id) % 50 WHEN 0 THEN NULL WHEN 1 THEN '📦' ELSE product_id END
        AS product_id)"""
_EDGE_CASE_TABLES = {
    "invoice_lines": f"SELECT * {_EDGE_CASE_REPLACE_SQL} FROM invoice_lines",
    "invoice_feed": f"""SELECT * {_EDGE_CASE_REPLACE_SQL}
        FROM (FROM invoice_feed UNION ALL FROM invoice_feed WHERE line_id % 20 = 0)""",
    "events": """SELECT * REPLACE (
        event_id // 3 AS event_id, if(event_id % 11 = 0, NULL, ts) AS ts,
        coalesce(['nan', 'inf', '-1'][event_id % 40]::DOUBLE, value) AS value) FROM events""",
    "lineitem": """SELECT * REPLACE (
        coalesce(['nan', '1e10', '0.00004', '0.1234'][l_orderkey % 40]::DOUBLE, l_quantity)
            AS l_quantity,
        nullif(l_partkey, 7) AS l_partkey) FROM lineitem""",
    "orders": "SELECT * REPLACE (if(o_custkey = 3, NULL, o_orderdate) AS o_orderdate) FROM orders",
    **{
        name: f"FROM {name}"
        for name in ("invoice_exports", "part", "customer", "nation")
    },
}
_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _get_reference_sql(query_name: str) -> str | None:
    return getattr(
        import_module(f"{all_queries()[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@pytest.fixture(scope="module")
def odd_tables(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd_tables")
    with connect(data_root / "sf0.01") as connection:
        for table_name, select_sql in _EDGE_CASE_TABLES.items():
            connection.execute(
                f"COPY ({select_sql}) TO '{output_dir / table_name}.parquet'"
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if _get_reference_sql(name)]
)
def test_query_matches_reference_sql(spark, odd_tables, name, monkeypatch, capsys):
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    result_df = all_queries()[name](spark, odd_tables)

    assert_matches_sql(result_df, _get_reference_sql(name), odd_tables)
    result_df.explain()
    plans = capsys.readouterr().out
    assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plans]
