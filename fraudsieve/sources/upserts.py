"""A persistent upsert table with one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraudsieve.operators.ordering import latest_per_key
from fraudsieve.sources.versions import Version, VersionedFolder

_LOAD_NO = "_load_no"


class UpsertTable:
    """A merge-on-read table. Loads are stored as deltas, so write cost scales with the load, not the table.

    Every ``rewrite_every``-th load compacts the table into a full snapshot, bounding read amplification.
    Superseded versions are deleted at the next compaction, if this instance wrote them. For each key,
    the row with the highest values in the ``newest`` columns is kept, with ties going to the later load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
        rewrite_every: int = 16,
    ) -> None:
        self.folder = VersionedFolder(spark, root)
        self._reader_schema = f"{schema}, {_LOAD_NO} bigint"
        self._keys = list(keys)
        self._order = [*newest, _LOAD_NO]
        self._rewrite_every = rewrite_every
        self._superseded: list[Version] = []

    def loads(self) -> list[str]:
        """Return the IDs of all applied loads, in commit order."""
        return [version.tag for version in self.folder.versions()]

    def upsert(self, df: DataFrame, load_id: str) -> bool:
        """Idempotently upsert a load with at most one row per key. Return False if it was already applied."""
        if load_id in self.loads():
            return False
        self.apply(df, load_id)
        return True

    def apply(self, df: DataFrame, load_id: str) -> None:
        """Apply a load that is known to be new, skipping the check against previous load IDs."""
        active_versions = self._live()
        with self.folder.new_version(load_id) as version:
            existing_df = self._read(list(active_versions.values()))
            updates_df = df.withColumn(_LOAD_NO, lit(version.number)).to(
                existing_df.schema
            )
            should_compact = len(active_versions) >= self._rewrite_every
            if should_compact:
                merged_df = latest_per_key(
                    existing_df.unionByName(updates_df), self._keys, self._order
                )
                merged_df.write.parquet(f"{version.path}/whole")
            else:
                updates_df.write.parquet(f"{version.path}/changes")
        if should_compact:
            self.folder.discard(self._superseded)
            self._superseded = list(active_versions)

    def read(self) -> DataFrame:
        active_paths = list(self._live().values())
        df = self._read(active_paths)
        return (
            latest_per_key(df, self._keys, self._order) if len(active_paths) > 1 else df
        ).drop(_LOAD_NO)

    def _live(self) -> dict[Version, str]:
        """Return the latest snapshot and all subsequent deltas, mapped to their data paths."""
        active_versions = {}
        for version in self.folder.newest_first():
            if self.folder.files.exists(f"{version.path}/whole"):
                return active_versions | {version: f"{version.path}/whole"}
            active_versions[version] = f"{version.path}/changes"
        return active_versions

    def _read(self, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.schema(self._reader_schema).parquet(*paths)
