"""Versioned output directories with atomic commits.

A job writes its tables to a new numbered subdirectory, then creates an empty commit marker in
``_committed``. Readers see only committed versions, so an interrupted job leaves the previous output
intact and never exposes a partial write. Markers are grouped 1,000 per directory, so finding the latest
takes two small listings regardless of how long a stream has run. The ``_current`` file points
external tools to the latest subdirectory.

A run deletes only versions it wrote itself. Use ``superseded`` to list those left by earlier runs.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fraudsieve.sources.files import Files

COMMIT_MARKERS_DIR = "_committed"
CURRENT_VERSION_POINTER = "_current"
MARKERS_PER_FOLDER = 1000

_VERSION_NAME_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{12}")


@dataclass(frozen=True)
class Version:
    """A committed write. The tag identifies the load, micro-batch or run that produced it."""

    number: int
    path: str
    tag: str


class VersionedFolder:
    """A directory of versions. Use ``latest()`` for overwrite semantics or ``read_all()`` for append semantics."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark)
        self._written: set[str] = set()

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first. Older marker directories are listed lazily."""
        for marker_dir in reversed(
            self.files.names(f"{self.root}/{COMMIT_MARKERS_DIR}")
        ):
            for marker in reversed(
                self.files.names(f"{self.root}/{COMMIT_MARKERS_DIR}/{marker_dir}")
            ):
                name, _, tag = marker.partition("=")
                yield Version(
                    int(name.split("-")[0]), f"{self.root}/{name}", unquote(tag)
                )

    def versions(self) -> list[Version]:
        """Return committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def latest(self) -> Version:
        latest_version = self.newest()
        if latest_version is None:
            raise FileNotFoundError(f"Nothing has been written to {self.root}")
        return latest_version

    def tagged(self, tag: str) -> Version | None:
        """Return the latest committed version with the given tag, or None."""
        return next(
            (version for version in self.newest_first() if version.tag == tag), None
        )

    @contextmanager
    def new_version(self, tag: str = "") -> Iterator[Version]:
        """Yield a new, empty version. Commit it if the block succeeds, or delete it if the block raises."""
        latest_version = self.newest()
        number = latest_version.number + 1 if latest_version else 1
        name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        version = Version(number, f"{self.root}/{name}", tag)
        self._written.add(version.path)
        try:
            yield version
        except Exception:
            self.discard([version])
            raise
        marker = f"{number // MARKERS_PER_FOLDER:07d}/{name}={quote(tag, safe='')}"
        self.files.write_bytes(f"{self.root}/{COMMIT_MARKERS_DIR}/{marker}", b"")
        self.files.rewrite_bytes(
            f"{self.root}/{CURRENT_VERSION_POINTER}", f"{name}\n".encode()
        )

    def discard(self, versions: Iterable[Version]) -> None:
        """Delete the given versions' data files if this instance wrote them. Commit markers are retained."""
        for path in self._written.intersection(version.path for version in versions):
            self.files.remove_folder(path)
            self._written.remove(path)

    def superseded(self, keep: int = 1) -> list[str]:
        """List version paths other than the latest ``keep`` and in-progress writes. Assumes overwrite semantics."""
        retained = list(itertools.islice(self.newest_first(), max(keep, 1)))
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.files.names(self.root))
        )
        paths = [
            f"{self.root}/{match[0]}"
            for match in matches
            if retained and int(match[1]) <= retained[0].number
        ]
        return [
            path for path in paths if path not in {version.path for version in retained}
        ]

    def read_latest(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.latest().path}/{table}")

    def read(
        self, table: str, schema: str | StructType, versions: Iterable[Version]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{version.path}/{table}" for version in versions)
        )

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read a table across all committed versions. The result is empty before the first commit."""
        return self.read(table, schema, self.versions())
