"""Append-only streaming tables with atomic multi-table writes and incremental compaction."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.sources.versions import Version, VersionedFolder

MERGE_SPANS = (256, 16)


class CompactedVersions:
    """Tiered compaction: every 16th version includes the rows of the previous 15, and every 256th the previous 255.

    A reader opens one directory per 256 micro-batches plus at most 30 more, and each row is written at most three
    times. Superseded directories are deleted one compaction later, giving active readers time to finish.
    """

    def __init__(
        self, spark: SparkSession, root: str, spans: Sequence[int] = MERGE_SPANS
    ) -> None:
        self.folder = VersionedFolder(spark, root)
        self._spans = spans
        self._merged: list[Version] = []

    def _span(self, version: Version) -> int:
        return next((span for span in self._spans if version.number % span == 0), 1)

    def _unmerged(self, versions_desc: Iterable[Version]) -> list[Version]:
        live_versions: list[Version] = []
        for version in versions_desc:
            if not live_versions or version.number <= live_versions[
                -1
            ].number - self._span(live_versions[-1]):
                live_versions.append(version)
        return live_versions

    def live(self) -> list[Version]:
        """Return the versions that together contain every row exactly once, newest first."""
        return self._unmerged(self.folder.newest_first())

    @contextmanager
    def new_version(self, tag: str) -> Iterator[tuple[Version, list[Version]]]:
        """Yield a new empty version and the earlier versions that the caller must compact into it."""
        with self.folder.new_version(tag) as version:
            to_compact = self._unmerged(
                itertools.islice(self.folder.newest_first(), self._span(version) - 1)
            )
            yield version, to_compact
        if to_compact:
            self.folder.discard(self._merged)
            self._merged = to_compact


def union_compacted_versions(
    df: DataFrame,
    to_compact: list[Version],
    read_versions: Callable[[list[Version]], DataFrame],
) -> DataFrame:
    """Union the new rows with the versions being compacted, if any, and rebalance for evenly sized files."""
    return (
        read_versions(to_compact).unionByName(df).hint("rebalance")
        if to_compact
        else df
    )


class AppendOnlyTables:
    """Fixed-schema tables whose appends are committed together as a single version."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        spans: Sequence[int] = MERGE_SPANS,
    ) -> None:
        self._versions = CompactedVersions(spark, root, spans)
        self._schemas = schemas
        self.folder = self._versions.folder

    def _read(self, table_name: str, versions: Iterable[Version]) -> DataFrame:
        return self.folder.read(table_name, self._schemas[table_name], versions)

    def read(self, table_name: str) -> DataFrame:
        return self._read(table_name, self._versions.live())

    def append(
        self,
        tables: Mapping[str, DataFrame],
        tag: str,
        run_writes: Callable[[list[Callable]], object],
    ) -> None:
        """Append to all tables atomically. ``run_writes`` receives the write callables and executes them."""
        with self._versions.new_version(tag) as (version, to_compact):
            tables = {
                name: union_compacted_versions(
                    df, to_compact, partial(self._read, name)
                )
                for name, df in tables.items()
            }
            run_writes(
                [
                    partial(df.write.parquet, f"{version.path}/{name}")
                    for name, df in tables.items()
                ]
            )
