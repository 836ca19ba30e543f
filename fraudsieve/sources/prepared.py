"""Read and write prepared train and test splits and their scaling metadata.

Each preparation run writes one version of the output directory:

    splits/split=train/   splits/split=test/   quarantine/   splits.json   report.json

``splits.json`` stores the feature order, means and standard deviations.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from fraudsieve.functions.sqltext import quoted
from fraudsieve.functions.vectors import pack
from fraudsieve.layout import scaled_names
from fraudsieve.operators.preparation import Preparation, Splits
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.runtime import repartition_if_small
from fraudsieve.sources.files import Files
from fraudsieve.sources.fixed_splits import SPLITS, FixedSplits
from fraudsieve.sources.plain_splits import PlainCsvSplits
from fraudsieve.sources.versions import COMMIT_MARKERS_DIR, VersionedFolder

FORMATS = ("parquet", "csv")


def write_splits(preparation: Preparation, path: str, file_format: str) -> None:
    """Write both splits in one pass. CSV output has a header and contains only the scaled features and label."""
    if file_format not in FORMATS:
        raise ValueError(f"Splits are written as one of {FORMATS}, not '{file_format}'")
    splits_df = replace(
        preparation, rows=repartition_if_small(preparation.rows)
    ).table()
    if file_format == "csv":
        splits_df.drop(preparation.layout.key).write.partitionBy("split").csv(
            f"{path}/splits", header=True
        )
    else:
        splits_df.write.partitionBy("split").parquet(f"{path}/splits")
    _write_split_metadata(preparation, path, file_format)


def _write_split_metadata(
    preparation: Preparation, path: str, file_format: str
) -> None:
    metadata = {
        "format": file_format,
        "key": preparation.rows.schema[preparation.layout.key].jsonValue(),
        "scaling": asdict(preparation.scaling),
        "train_balance": asdict(preparation.split.train_balance),
    }
    Files(preparation.rows.sparkSession).write_json(f"{path}/splits.json", metadata)


@dataclass(frozen=True)
class PreparedFiles:
    """The output files of a completed preparation run."""

    spark: SparkSession
    path: str

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> PreparedFiles:
        return cls(spark, VersionedFolder(spark, location).latest().path)

    def report(self) -> dict[str, Any]:
        """Return the input class counts, quarantined row count and split sizes."""
        return Files(self.spark).read_json(f"{self.path}/report.json")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/quarantine")

    def table(self) -> DataFrame:
        """Read both splits as written: the key (Parquet only), ``split``, the scaled features and ``label``."""
        metadata = self._description
        key_fields = [metadata["key"]] if metadata["format"] == "parquet" else []
        schema = StructType.fromJson({"fields": key_fields}).add("split", StringType())
        for name in scaled_names(metadata["scaling"]["features"]):
            schema.add(name, DoubleType())
        reader = self.spark.read.format(metadata["format"]).schema(
            schema.add("label", IntegerType())
        )
        if metadata["format"] == "csv":
            reader = reader.options(header=True, mode="FAILFAST")
        return reader.load(f"{self.path}/splits").selectExpr(*map(quoted, schema.names))

    def vectors(self, split: str) -> DataFrame:
        """Return a split's ``features``, ``label`` and ``row_id`` (Parquet only), scanning only its partition."""
        metadata = self._description
        key_cols = (
            [col(quoted(metadata["key"]["name"])).alias("row_id")]
            if metadata["format"] == "parquet"
            else []
        )
        features = pack(scaled_names(metadata["scaling"]["features"])).alias("features")
        return (
            self.table()
            .filter(col("split") == split)
            .select(*key_cols, features, "label")
        )

    def splits(self, with_test: bool = True) -> Splits:
        """Load the examples for each split. CSV files have no key, so ``PlainCsvSplits`` assigns their row IDs."""
        metadata = self._description
        scaling = Scaling(**metadata["scaling"])
        balance = ClassBalance(**metadata["train_balance"])
        if metadata["format"] == "parquet":
            train_df, test_df = map(self.vectors, SPLITS)
            return Splits(
                train_df, test_df if with_test else test_df.limit(0), scaling, balance
            )
        # Spark writes no files for an empty split.
        if not balance.rows:
            empty_df = self.vectors("train").select(
                lit(0).cast("bigint").alias("row_id"), "*"
            )
            return Splits(empty_df, empty_df, scaling, balance)
        source = PlainCsvSplits(
            self.spark, *(f"{self.path}/splits/split={split}" for split in SPLITS)
        )
        return replace(
            source.splits(with_test and Files(self.spark).exists(source.test_path)),
            scaling=scaling,
        )

    def export(self, output_dir: str) -> FixedSplits:
        """Export the splits to ``train.csv`` and ``test.csv`` in ``output_dir``, overwriting any previous export."""
        columns = [
            "split",
            *scaled_names(self._description["scaling"]["features"]),
            "label",
        ]
        fixed_splits = FixedSplits(self.spark, output_dir)
        fixed_splits.replace(self.table().select(*map(quoted, columns)))
        return fixed_splits

    @cached_property
    def _description(self) -> dict[str, Any]:
        return Files(self.spark).read_json(f"{self.path}/splits.json")


def open_prepared(
    spark: SparkSession, location: str, test_path: str | None = None
) -> PreparedFiles | PlainCsvSplits:
    """Open ``train.csv`` and ``test.csv`` at ``location``, falling back to its latest prepared version.

    If neither exists, treat ``location`` itself as the training data and ``test_path`` as the test data.
    """
    fs = Files(spark)
    fixed_splits = FixedSplits(spark, location)
    if fs.exists(fixed_splits.path("train")):
        return PlainCsvSplits(
            spark, fixed_splits.path("train"), test_path or fixed_splits.path("test")
        )
    if fs.exists(f"{location}/{COMMIT_MARKERS_DIR}"):
        return PreparedFiles.latest(spark, location)
    return PlainCsvSplits(spark, location, test_path)
