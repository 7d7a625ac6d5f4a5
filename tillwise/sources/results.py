"""Versioned storage for the result tables shared between batch stages."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise import files, schemas
from tillwise.errors import MissingInputError, MissingResultError, UnreadableInputError
from tillwise.sources.tables import conform_to_schema
from tillwise.sources.versions import Release, current_version, releasing

log = logging.getLogger(__name__)

# These options make the CSV round trip lossless.
_CSV = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}
# An empty field is always read as null. With the default `nullValue`, a quoted "" would be too.
_READ_OPTIONS = {
    "parquet": {},
    "csv": dict(
        _CSV, multiLine=True, mode="FAILFAST", enforceSchema=False, nullValue="\0"
    ),
}
_MANIFEST = "_manifest.json"

FORMATS = tuple(_WRITE_OPTIONS)


@dataclass(frozen=True)
class ResultTable:
    """A result table definition, including the stage that writes it and its upstream tables."""

    name: str
    stage: str
    schema: StructType
    inputs: tuple["ResultTable", ...] = ()
    fixed_format: str | None = None


TRANSACTIONS = ResultTable("transactions", "preprocess", schemas.TRANSACTIONS)
RFM = ResultTable("rfm", "rfm", schemas.RFM, (TRANSACTIONS,))
SEGMENTS = ResultTable("segments", "segmentation", schemas.SEGMENTS, (RFM,))
PREDICTIONS = ResultTable(
    "predictions", "churn", schemas.PREDICTIONS, (TRANSACTIONS, RFM)
)
IMPORTANCE = ResultTable("importance", "churn", schemas.IMPORTANCE, (TRANSACTIONS, RFM))
RETENTION = ResultTable(
    "retention",
    "cohort",
    schemas.schema(cohort_month=schemas.TEXT),
    (TRANSACTIONS,),
    "csv",
)
ALL_TABLES = (TRANSACTIONS, RFM, SEGMENTS, PREDICTIONS, IMPORTANCE, RETENTION)


class ResultStore:
    """Reads and writes result tables, each in its own subdirectory of `root`.

    Each write creates a new table version, and the previous one stays current until the commit.
    A version's manifest records its format, schema and upstream table versions, so a restarted
    run can detect stale results.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ValueError(f"file_format must be one of {FORMATS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.file_format = file_format
        self._release: Release | None = None

    def path(self, name: str) -> str:
        """Return the base path of the named table or model."""
        return f"{self.root}/{name}"

    def location(self, table: ResultTable) -> str:
        """Return the directory of the table's current version.

        Raises:
            MissingResultError: No version has been committed.
        """
        pending_token = self._release.token if self._release else ""
        if version_dir := current_version(
            self.spark, self.root, table.name, pending_token
        ):
            return version_dir
        raise MissingResultError(
            f"{table.name} table", self.path(table.name), table.stage
        )

    @contextmanager
    def all_or_nothing(self) -> Iterator["ResultStore"]:
        """Yield a store whose writes are isolated until they commit atomically on exit."""
        if self._release:
            yield self
            return
        with releasing(self.spark, self.root) as release:
            staging_store = copy(self)
            staging_store._release = release
            yield staging_store

    def write(self, table: ResultTable, rows: DataFrame, **origin: Any) -> DataFrame:
        """Replace `table` and return the saved rows. Columns outside its schema are saved too.

        `origin` records what the rows depend on besides the upstream tables, such as settings.
        """
        rows = conform_to_schema(rows, table.schema, f"the {table.name} table")
        file_format = table.fixed_format or self.file_format
        with self._new_version(table, file_format, rows.schema, origin) as version_dir:
            rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
                version_dir
            )
        return self._scan(file_format, rows.schema, [version_dir])

    def link(self, table: ResultTable, paths: Sequence[str], **origin: Any) -> None:
        """Point `table` at immutable Parquet directories under the root, without copying data."""
        parts = [path.removeprefix(f"{self.root}/") for path in paths]
        with self._new_version(table, "parquet", table.schema, origin, parts):
            log.info("%s now consists of %d folders", table.name, len(parts))

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table that no stage depends on, such as a quarantine, and return its rows."""
        return self.write(ResultTable(name, name, rows.schema), rows)

    def read(self, table: ResultTable) -> DataFrame:
        """Read `table` and conform it to its declared schema.

        Raises:
            MissingResultError: The table is missing or only partially written.
            UnreadableInputError: Its manifest is corrupt or lacks a declared column.
        """
        path = self.location(table)
        try:
            manifest = files.read_json(self.spark, f"{path}/{_MANIFEST}")
        except MissingInputError:
            raise UnreadableInputError(
                f"Cannot read {path}: its manifest is gone."
            ) from None
        paths = (
            [path]
            if manifest["parts"] is None
            else list(map(self.path, manifest["parts"]))
        )
        rows = self._scan(
            manifest["format"], StructType.fromJson(manifest["schema"]), paths
        )
        return conform_to_schema(rows, table.schema, path)

    def is_current(self, table: ResultTable, **origin: Any) -> bool:
        """Check that `table` was committed with this `origin` and the current upstream versions."""
        manifest = self._manifest(table)
        has_same_inputs = manifest.get("inputs") == self._input_versions(table)
        return has_same_inputs and manifest.get("origin") == _serialise_origin(origin)

    def write_report(self, stage: str, report: dict[str, Any]) -> dict[str, Any]:
        """Log a stage's metrics, save them as JSON under the root, and return them."""
        log.info("%s: %s", stage, report)
        files.write_json(self.spark, self.path(f"reports/{stage}.json"), report)
        return report

    @contextmanager
    def _new_version(
        self,
        table: ResultTable,
        file_format: str,
        schema: StructType,
        origin: Mapping[str, Any],
        parts: Sequence[str] | None = None,
    ) -> Iterator[str]:
        """Yield the directory for a new version and write its manifest on successful exit."""
        with self.all_or_nothing() as staging_store:
            version_dir = staging_store._release.new_version(table.name)
            manifest = {
                "version": version_dir.rpartition("/")[2],
                "origin": _serialise_origin(origin),
                "inputs": self._input_versions(table),
                "format": file_format,
                "schema": schema.jsonValue(),
                "parts": parts,
            }
            yield version_dir
            files.write_json(self.spark, f"{version_dir}/{_MANIFEST}", manifest)

    def _scan(
        self, file_format: str, schema: StructType, paths: list[str]
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).options(
            **_READ_OPTIONS[file_format]
        )
        return reader.schema(schema).load(paths)

    def _manifest(self, table: ResultTable) -> dict[str, Any]:
        """Return the table's manifest, or an empty dict if it is missing or corrupt."""
        try:
            return files.read_json(self.spark, f"{self.location(table)}/{_MANIFEST}")
        except (MissingInputError, UnreadableInputError):
            return {}

    def _input_versions(self, table: ResultTable) -> dict[str, str | None]:
        return {
            upstream.name: self._manifest(upstream).get("version")
            for upstream in table.inputs
        }


def _serialise_origin(origin: Mapping[str, Any]) -> dict[str, str]:
    return {name: repr(value) for name, value in origin.items()}
