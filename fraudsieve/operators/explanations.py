"""Explain forest predictions by decomposing the fraud probability into per-feature contributions.

At each step along a decision path, the change in fraud rate from parent to child is attributed to the parent's
split feature. The contributions along a path sum to the leaf's rate minus the root's, so their means across
trees sum to the predicted probability minus the forest's base probability.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    get,
    lit,
    posexplode,
    struct,
    transform,
)

from fraudsieve.functions.decisions import DECISION_THRESHOLD
from fraudsieve.functions.sqltext import quoted
from fraudsieve.kernels.lists import as_lists, as_matrix
from fraudsieve.models.forest import Forest
from fraudsieve.operators.records import valid_records


def explain_records(
    records: DataFrame, forest: Forest, key_col: str, above: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute an array of feature ``contributions`` for each valid record whose probability exceeds ``above``.

    Returns the key column, ``features``, ``fraud_probability``, ``contributions`` and ``base_probability``. Each task
    scores its records and explains only the flagged ones, which avoids a shuffle and keeps the output small.
    """
    predictor = forest.row_function()
    num_features = forest.width
    valid_df = valid_records(records, num_features).select(
        quoted(key_col), col("features").cast("array<double>")
    )

    def explain_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = as_matrix(batch["features"], num_features)
        probability = predictor(vectors)
        flagged = probability > above
        scored = batch.filter(flagged).append_column(
            "fraud_probability", pa.array(probability[flagged])
        )
        return scored.append_column(
            "contributions", as_lists(predictor.contributions(vectors[flagged]))
        )

    placeholder_cols = lit(None).cast("double").alias("fraud_probability"), col(
        "features"
    ).alias("contributions")
    explained = valid_df.mapInArrow(
        lambda batches: map(explain_batch, batches),
        valid_df.select("*", *placeholder_cols).schema,
    )
    return explained.withColumn("base_probability", lit(predictor.base_probability()))


def explode_contributions(explained: DataFrame, key_col: str) -> DataFrame:
    """Explode contributions into one row per explained record and 1-based ``feature_pos``."""
    exploded = explained.select(
        "*", posexplode("contributions").alias("index", "contribution")
    )
    return exploded.select(
        quoted(key_col),
        (col("index") + 1).alias("feature_pos"),
        get("features", "index").alias("feature_value"),
        "contribution",
        "base_probability",
        "fraud_probability",
    )


def with_reasons(
    explained: DataFrame, feature_names: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Add ``reasons``: the top positive feature contributions in descending order, breaking ties by feature order."""
    entries = transform(
        "contributions",
        lambda contribution, index: struct(
            (-contribution).alias("loss"), index.alias("index")
        ),
    )
    top_entries = F.slice(
        array_sort(F.filter(entries, lambda entry: entry["loss"] < 0)), 1, top_n
    )
    reasons = transform(
        top_entries,
        lambda entry: struct(
            get(lit(list(feature_names)), entry["index"]).alias("feature"),
            get("features", entry["index"]).alias("value"),
            (-entry["loss"]).alias("contribution"),
        ),
    )
    return explained.withColumn("reasons", reasons)
