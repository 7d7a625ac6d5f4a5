"""Run a corpus operator with its production settings, and write its result as Parquet."""

import argparse
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillwise.errors import TillwiseError
from tillwise.llm import queries
from tillwise.session import build_session

_QUERIES = (
    queries.near_duplicate_groups,
    queries.token_digests,
    queries.formatted_chats,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.license_notices,
    queries.benchmark_leaks,
    queries.embedding_groups,
    queries.language_model_scores,
    queries.page_texts,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one query. Return exit code 0 on success, or print the error and return 1."""
    parser = argparse.ArgumentParser(prog="tillwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--input", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    try:
        args.query(spark or build_session(), args.input).write.parquet(args.output)
    except (
        TillwiseError,
        ValueError,
        OSError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        print(f"tillwise.llm {args.name}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
