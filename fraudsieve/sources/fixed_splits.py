"""Publish the current train and test sets at two fixed paths, for tools that do not support versioned output.

    <location>/train.csv/train-000000.csv ...        <location>/test.csv/test-000000.csv ...

The directories contain only CSV files with headers. New data is first written to a sibling staging directory, with
a plan mapping each part file to its target. Both directories are then hidden, their files are overwritten, and they
are restored. Readers see the old splits, the new splits or, during the swap, neither, but never a mix.

Files are never deleted from the directories. Their names are stable across runs, and files no longer needed when
the data shrinks contain only the header. The swap takes one rename per file, so it suits file systems with native
renames; on an object store, read the versioned output instead.
"""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.runtime import run_concurrently
from fraudsieve.sources.files import Files

SPLITS = ("train", "test")
MAX_CONCURRENT_RENAMES = 16

_STAGING_DIR_PATTERN = re.compile(r"_staged-[0-9a-f]{32}")
_DRAFT = "draft.json"
_PLAN = "plan.json"
_FINISHED = "finished.json"


def _encode_csv_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue().encode()


class FixedSplits:
    """Manages the fixed train and test paths under a location. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._files = Files(spark)

    def path(self, split: str) -> str:
        return f"{self._location}/{split}.csv"

    def replace(self, df: DataFrame) -> None:
        """Overwrite both splits with the rows of ``df``, partitioned by its ``split`` column.

        An interruption during staging changes nothing. An interrupted swap is completed by ``recover`` or the
        next call. If either path contains files that this class did not write, nothing is overwritten.
        """
        self.recover()
        min_file_counts = {split: self._file_count(split) for split in SPLITS}
        staging_dir = f"{self._location}/_staged-{uuid.uuid4().hex}"
        try:
            self._stage(df, staging_dir, min_file_counts)
        except BaseException:
            self._files.remove_folder(staging_dir)
            raise
        self._files.rename(f"{staging_dir}/{_DRAFT}", f"{staging_dir}/{_PLAN}")
        self._switch(staging_dir)
        self._files.remove_folder(staging_dir)

    def recover(self) -> bool:
        """Complete the swap for any run interrupted after staging. Return whether anything was recovered."""
        pending_dirs = [
            staging_dir
            for staging_dir in self.leftovers()
            if self._files.exists(f"{staging_dir}/{_PLAN}")
        ]
        for staging_dir in pending_dirs:
            self._switch(staging_dir)
        return bool(pending_dirs)

    def leftovers(self) -> list[str]:
        """List the staging directories left by interrupted runs. They are safe to delete after ``recover``."""
        return [
            f"{self._location}/{name}"
            for name in self._files.names(self._location)
            if _STAGING_DIR_PATTERN.fullmatch(name)
        ]

    def _hidden(self, split: str) -> str:
        return f"{self._location}/_switching-{split}"

    def _file_count(self, split: str) -> int:
        """Return the minimum number of files a new run must write for the split."""
        visible_files = [
            name
            for name in self._files.names(self.path(split))
            if not name.startswith(("_", "."))
        ]
        matches = [
            re.fullmatch(rf"{split}-(\d{{6,}})\.csv", name) for name in visible_files
        ]
        if not all(matches):
            unexpected_file = visible_files[matches.index(None)]
            raise FileExistsError(
                f"{self.path(split)} has {unexpected_file}, which this job did not write; move it away first"
            )
        return max((int(match[1]) for match in matches), default=0) + 1

    def _stage(
        self, df: DataFrame, staging_dir: str, min_file_counts: dict[str, int]
    ) -> None:
        df.write.partitionBy("split").csv(
            staging_dir, header=True, escape='"', compression="none"
        )
        header = _encode_csv_header(df.drop("split").columns)
        plan = {}
        for split in SPLITS:
            partition_dir = f"{staging_dir}/split={split}"
            part_files = [
                name
                for name in self._files.names(partition_dir)
                if name.startswith("part-")
            ]
            header_only_files = [
                f"header-{index}.csv"
                for index in range(len(part_files), min_file_counts[split])
            ]
            writes = [
                partial(self._files.write_bytes, f"{partition_dir}/{name}", header)
                for name in header_only_files
            ]
            run_concurrently(self._spark, writes, MAX_CONCURRENT_RENAMES)
            plan[split] = part_files + header_only_files
        self._files.write_json(f"{staging_dir}/{_DRAFT}", plan)

    def _switch(self, staging_dir: str) -> None:
        """Swap the staged files into place. Each step checks the current state, so it is safe to retry at any point."""
        fs = self._files
        plan = self._files.read_json(f"{staging_dir}/{_PLAN}")
        for split in SPLITS:
            if fs.exists(self.path(split)):
                fs.rename(self.path(split), self._hidden(split))
            fs.make_folder(self._hidden(split))
        for split in SPLITS:
            partition_dir = f"{staging_dir}/split={split}"
            pending_files = set(fs.names(partition_dir))
            moves = [
                partial(
                    fs.rewrite_from,
                    f"{self._hidden(split)}/{split}-{index:06d}.csv",
                    f"{partition_dir}/{name}",
                )
                for index, name in enumerate(plan[split])
                if name in pending_files
            ]
            run_concurrently(self._spark, moves, MAX_CONCURRENT_RENAMES)
        for split in SPLITS:
            fs.rename(self._hidden(split), self.path(split))
        fs.rename(f"{staging_dir}/{_PLAN}", f"{staging_dir}/{_FINISHED}")
