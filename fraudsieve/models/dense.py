"""Dense-layer models: logistic regression (one layer) and neural networks (multiple layers)."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from fraudsieve.functions.decisions import sigmoid
from fraudsieve.functions.sqltext import literal, quoted, total
from fraudsieve.functions.vectors import with_codegen_barrier
from fraudsieve.kernels.dense import HEADROOM, Layers
from fraudsieve.kernels.lists import RowFunction
from fraudsieve.models.scorer import Scorer, apply_to_vectors

UNIT_SCHEMA = pa.schema(
    [
        ("unit_id", pa.int64()),
        ("model_name", pa.string()),
        ("layer_no", pa.int32()),
        ("unit_no", pa.int32()),
        ("bias", pa.float64()),
        ("weights", pa.list_(pa.float64())),
    ]
)


class DenseModel(Scorer):
    """A model of kind ``logistic`` or ``network``, stored as a table with one row per unit."""

    def __init__(self, layers: Layers) -> None:
        self.layers = layers
        self.width = layers.sizes[0]
        self.kind = "logistic" if len(layers.sizes) == 2 else "network"

    @classmethod
    def from_table(cls, units: pa.Table) -> DenseModel:
        """Build a model from a table of its units. The rows may be in any order."""
        sorted_units = units.sort_by(
            [("layer_no", "ascending"), ("unit_no", "ascending")]
        ).to_pylist()
        sizes = [len(sorted_units[0]["weights"])]
        params = []
        for layer_no, layer_units in groupby(
            sorted_units, key=lambda unit: unit["layer_no"]
        ):
            layer = [[*unit["weights"], unit["bias"]] for unit in layer_units]
            if any(len(unit) != sizes[-1] + 1 for unit in layer):
                raise ValueError(
                    f"Every unit of layer {layer_no} needs {sizes[-1]} weights"
                )
            sizes.append(len(layer))
            params.append(np.array(layer, dtype=float).T.ravel())
        if sizes[-1] != 1:
            raise ValueError(f"The last layer needs one unit, but has {sizes[-1]}")
        return cls(Layers(tuple(sizes), np.concatenate(params)))

    def to_table(self) -> pa.Table:
        units = [
            {
                "model_name": self.kind,
                "layer_no": layer_no,
                "unit_no": unit_no,
                "bias": bias,
                "weights": unit_weights,
            }
            for layer_no, (weights, biases) in enumerate(self.layers.split(), 1)
            for unit_no, (unit_weights, bias) in enumerate(
                zip(weights.T.tolist(), biases, strict=True), 1
            )
        ]
        return pa.Table.from_pylist(
            [{"unit_id": unit_id, **unit} for unit_id, unit in enumerate(units, 1)],
            UNIT_SCHEMA,
        )

    def row_function(self) -> RowFunction:
        return self.layers.probability

    def margin(self, vector_col: str) -> Column:
        """Return the logit (pre-sigmoid output). Logistic models use a SQL expression and need no Python worker."""
        if self.kind != "logistic":
            return apply_to_vectors(vector_col, self.width, self.layers.margin)
        *weights, bias = self.layers.values / HEADROOM
        terms = [
            f"{quoted(vector_col)}[{index}] * {literal(weight)}"
            for index, weight in enumerate(weights)
        ]
        return with_codegen_barrier(
            expr(f"array(({total(terms)} + {literal(bias)}) * {literal(HEADROOM)})")
        )[0]

    def probability(self, vector_col: str) -> Column:
        return sigmoid(self.margin(vector_col))
