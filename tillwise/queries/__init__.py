"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory holds Parquet tables such as `invoice_lines.parquet` and `invoice_feed.parquet`.
Queries that write tables use a new directory under `spark.checkpoint.dir`; run the jobs directly
to choose the output path. Each `*_sql` module provides DuckDB reference SQL for the matching query
module, which the tests use to verify results.
"""
