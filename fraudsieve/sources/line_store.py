"""Storage for ingested CSV lines: the typed transaction table and the quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudsieve.functions.sqltext import quoted
from fraudsieve.layout import Layout
from fraudsieve.operators.csv_lines import (
    ACCEPTED,
    LINEAGE_COLUMNS,
    QUARANTINED,
    count_per_file,
    classify_lines,
)
from fraudsieve.operators.lookups import look_up
from fraudsieve.operators.metrics import sums
from fraudsieve.runtime import write_parquet
from fraudsieve.sources.appends import (
    MERGE_SPANS,
    CompactedVersions,
    union_compacted_versions,
)
from fraudsieve.sources.versions import Version

FILE_COUNT_COLUMNS = (
    "total_records",
    "fraud_cases",
    "normal_cases",
    "quarantined_lines",
)


class LineStore:
    """Stores CSV lines, committing each load's lines and per-file counts atomically.

    Each load is parsed once and partitioned by status (accepted, quarantined or header), so a reader filtering
    on one status skips the other files. Loads are compacted periodically, so readers open few directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout,
        spans: Sequence[int] = MERGE_SPANS,
    ) -> None:
        self._loads = CompactedVersions(spark, root, spans)
        self.folder = self._loads.folder
        self._layout = layout

    def append(self, lines_df: DataFrame, load_id: str = "") -> None:
        classified_df = classify_lines(lines_df, self._layout).withColumn(
            "line_no", col("line_no").cast("bigint")
        )
        with self._loads.new_version(load_id) as (version, to_compact):
            output_df = union_compacted_versions(classified_df, to_compact, self._read)
            output_df.withColumn("kind", col("status")).write.partitionBy(
                "kind"
            ).parquet(f"{version.path}/lines")
            write_parquet(
                count_per_file(self._read([version]), self._layout),
                f"{version.path}/files",
            )

    def load_new_files(self, lines_df: DataFrame) -> None:
        """Append the lines of whole files, skipping files that have already been loaded."""
        if self.folder.newest():
            loaded_files_df = self.file_counts().select("file_name")
            lines_df = look_up(
                lines_df,
                loaded_files_df,
                ["file_name"],
                salt_by="line_id",
                how="left_anti",
            )
        self.append(lines_df)

    def lines(self) -> DataFrame:
        """Return all loaded lines with their ``status``."""
        return self._read(self._loads.live())

    def transactions(self) -> DataFrame:
        """Return the accepted lines as typed rows."""
        typed_cols = map(quoted, (*self._layout.features, self._layout.label))
        return (
            self.lines()
            .filter(col("status") == ACCEPTED)
            .select(*LINEAGE_COLUMNS, *typed_cols)
        )

    def quarantine(self) -> DataFrame:
        return (
            self.lines()
            .filter(col("status") == QUARANTINED)
            .select(*LINEAGE_COLUMNS, "line_text", "reason")
        )

    def file_counts(self) -> DataFrame:
        schema = "file_name string, " + ", ".join(
            f"{name} bigint" for name in FILE_COUNT_COLUMNS
        )
        return (
            self.folder.read("files", schema, self._loads.live())
            .groupBy("file_name")
            .agg(*sums(*FILE_COUNT_COLUMNS))
        )

    def _read(self, versions: list[Version]) -> DataFrame:
        features_ddl = ", ".join(
            f"{quoted(name)} double" for name in self._layout.features
        )
        schema = (
            "line_id bigint, file_name string, line_no bigint, status string, reason string, line_text string, "
            f"{features_ddl}, {quoted(self._layout.label)} int"
        )
        reader = self.folder.spark.read.schema(schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{version.path}/lines" for version in versions))
