"""Atomic, versioned writes of tables and models, without renames or deletes.

Every write goes to a new numbered subdirectory and becomes visible only once its release's commit
marker exists. The marker is an empty file, so it cannot be partially written, and one marker can
atomically publish new versions of several tables under the same root. Readers see the previous
versions until the commit, and keep seeing them if the writer fails.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwise import files
from tillwise.errors import OccupiedFolderError

_VERSION_PATTERN = re.compile(r"v(\d+)-([0-9a-f]{32})")


@dataclass(frozen=True)
class Release:
    """A set of new table or model versions under `root` that are committed atomically."""

    spark: SparkSession
    root: str
    token: str

    def new_version(self, name: str) -> str:
        """Return an unused path for the next version of `name`.

        Raises:
            OccupiedFolderError: The directory contains entries that are not versions.
        """
        base_dir = f"{self.root}/{name}"
        entries = [
            entry
            for entry in files.list_names(self.spark, base_dir)
            if entry[0] not in "._"
        ]
        versions = list(map(_VERSION_PATTERN.fullmatch, entries))
        if not all(versions):
            raise OccupiedFolderError(
                f"Will not write into {base_dir}: it holds other files."
            )
        next_version = 1 + max((int(version[1]) for version in versions), default=0)
        return f"{base_dir}/v{next_version:06d}-{self.token}"


@contextmanager
def releasing(spark: SparkSession, root: str) -> Iterator[Release]:
    """Yield a new release and commit its versions if the block succeeds."""
    release = Release(spark, root, uuid.uuid4().hex)
    yield release
    files.touch(spark, f"{root}/_releases/{release.token}")


def current_version(
    spark: SparkSession, root: str, name: str, pending_token: str = ""
) -> str | None:
    """Return the path of the latest version that is committed or has `pending_token`, if any."""
    versions = filter(
        None, map(_VERSION_PATTERN.fullmatch, files.list_names(spark, f"{root}/{name}"))
    )
    for version in sorted(versions, key=lambda version: -int(version[1])):
        if version[2] == pending_token or files.exists(
            spark, f"{root}/_releases/{version[2]}"
        ):
            return f"{root}/{name}/{version[0]}"
    return None
