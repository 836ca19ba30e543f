"""Save and load models.

A saved model is a directory containing ``model.json`` (model kind, feature order, scaling and notes) and
a Parquet table of its nodes or units. Publishing commits that directory to a ``VersionedFolder``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fraudsieve.layout import FEATURES
from fraudsieve.models.dense import DenseModel
from fraudsieve.models.forest import MAX_NODES, Forest
from fraudsieve.operators.scaling import Scaling
from fraudsieve.runtime import collect_if_small
from fraudsieve.sources.files import Files
from fraudsieve.sources.tables import read_at
from fraudsieve.sources.versions import COMMIT_MARKERS_DIR, Version, VersionedFolder

MAX_UNITS = 10_000
METADATA_FILE = "model.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model exists at the given location."""


@dataclass(frozen=True)
class SavedModel:
    """A model with its input scaling (None if unknown) and training notes."""

    model: Forest | DenseModel
    scaling: Scaling | None = None
    notes: dict[str, Any] = field(default_factory=dict)


def save_model(spark: SparkSession, saved: SavedModel, path: str) -> None:
    """Write a model to a new directory. Metadata is written last, so a partial write cannot be loaded."""
    spark.createDataFrame(saved.model.to_table()).coalesce(1).write.parquet(
        f"{path}/parameters"
    )
    scaling = asdict(saved.scaling) if saved.scaling else None
    metadata = {
        "kind": saved.model.kind,
        "width": saved.model.width,
        "scaling": scaling,
        "notes": saved.notes,
    }
    Files(spark).write_json(f"{path}/{METADATA_FILE}", metadata)


def publish_model(
    spark: SparkSession, saved: SavedModel, location: str, tag: str = ""
) -> Version:
    """Publish a new model version, atomically replacing the one ``load_model`` returns for ``location``."""
    with VersionedFolder(spark, location).new_version(tag) as version:
        save_model(spark, saved, version.path)
    return version


def _resolve_model_metadata(
    spark: SparkSession, location: str
) -> tuple[str, dict[str, Any] | None]:
    """Return the current model's directory and its metadata (None if it has no metadata file)."""
    fs = Files(spark)
    if fs.exists(f"{location}/{COMMIT_MARKERS_DIR}"):
        location = VersionedFolder(spark, location).latest().path
    metadata_path = f"{location}/{METADATA_FILE}"
    return location, fs.read_json(metadata_path) if fs.exists(metadata_path) else None


def load_model(spark: SparkSession, location: str) -> SavedModel:
    """Load a published or saved model. A location without metadata is read as a forest node table."""
    path, metadata = _resolve_model_metadata(spark, location)
    if metadata is None:
        return SavedModel(load_forest(spark, path))
    if metadata["kind"] == Forest.kind:
        model = load_forest(spark, f"{path}/parameters", metadata["width"])
    else:
        model = load_dense(spark, f"{path}/parameters", metadata["kind"])
    scaling = Scaling(**metadata["scaling"]) if metadata["scaling"] else None
    return SavedModel(model, scaling, metadata["notes"])


def load_notes(spark: SparkSession, location: str) -> dict[str, Any]:
    """Return the current model's notes without loading the model, or an empty dict if there is no model."""
    _, metadata = _resolve_model_metadata(spark, location)
    return metadata["notes"] if metadata else {}


def load_forest(
    spark: SparkSession, path: str, num_features: int = len(FEATURES)
) -> Forest:
    """Load a forest from a table of nodes."""
    return Forest(
        _collect_parameters(
            _read(spark, path, "forest_nodes"), MAX_NODES, f"forest at {path}"
        ),
        num_features,
    )


def load_dense(spark: SparkSession, path: str, model_name: str) -> DenseModel:
    """Load the named model from a table of dense units."""
    units_df = _read(spark, path, "dense_units").filter(col("model_name") == model_name)
    return DenseModel.from_table(
        _collect_parameters(units_df, MAX_UNITS, f"model '{model_name}' at {path}")
    )


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    if not Files(spark).exists(path):
        raise ModelNotFoundError(
            f"There is no model at {path}; train and publish one first"
        )
    return read_at(spark, path, table_name)


def _collect_parameters(
    parameters_df: DataFrame, max_rows: int, model_description: str
) -> pa.Table:
    table = collect_if_small(parameters_df, max_rows)
    if table is None:
        raise ValueError(
            f"The {model_description} has over {max_rows} rows, too many to send to every task"
        )
    if not table.num_rows:
        raise ModelNotFoundError(
            f"There is no {model_description}; train and publish one first"
        )
    return table
