"""Feature profiling: data quality checks, class separability and out-of-range detection."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    isnan,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from fraudsieve.functions.sqltext import as_double, literal
from fraudsieve.functions.vectors import is_finite
from fraudsieve.layout import Layout
from fraudsieve.operators.metrics import class_aggregates
from fraudsieve.operators.ordering import compute_range_boundaries, running_totals
from fraudsieve.operators.scaling import (
    feature_statistics,
    explode_features,
    mean_and_deviation,
    moment_aggregates,
)
from fraudsieve.runtime import create_local_df


def feature_quality(df: DataFrame, layout: Layout) -> DataFrame:
    """Count null, NaN, infinite and finite values per feature, with the min and max of the finite values."""
    value = col("value")
    conditions = {
        "null_rows": value.isNull(),
        "nan_rows": isnan(value),
        "infinite_rows": F.abs(value) == math.inf,
        "finite_rows": is_finite(value),
    }
    finite_value = when(is_finite(value), value)
    stats_df = (
        explode_features(df, layout.vector())
        .groupBy("feature_pos")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )
    features_df = create_local_df(
        df.sparkSession,
        enumerate(layout.features, 1),
        "feature_pos int, feature string",
    )
    return features_df.join(stats_df, "feature_pos", "left").fillna(0, list(conditions))


def compare_with_prepared(
    vectors_df: DataFrame, usable_df: DataFrame, layout: Layout
) -> DataFrame:
    """Compare valid ``features`` vectors with each feature's standardized range in ``usable_df``.

    Scoring cannot distinguish unscaled vectors from suspicious ones; many out-of-range values indicate unscaled input.
    """
    ranges: list[tuple] = [
        (position, None, None) for position in range(1, layout.width + 1)
    ]
    for row in feature_statistics(usable_df, layout.vector()).collect():
        scaled_bounds = [
            (x - row.mean_value) / row.std_value if row.std_value else 0.0
            for x in (row.lowest, row.highest)
        ]
        ranges[row.feature_pos - 1] = (row.feature_pos, *scaled_bounds)

    def get_bound(index: int, default: float):
        literals = ", ".join(
            literal(default if bounds[index] is None else bounds[index])
            for bounds in ranges
        )
        return expr(f"element_at(array({literals}), feature_pos)")

    range_checks = {
        "below_range": col("value") < get_bound(1, -math.inf),
        "above_range": col("value") > get_bound(2, math.inf),
    }
    observed_df = (
        explode_features(vectors_df, col("features"))
        .groupBy("feature_pos")
        .agg(
            *moment_aggregates(),
            *(
                count_if(condition).alias(name)
                for name, condition in range_checks.items()
            ),
        )
        .select("*", *mean_and_deviation())
        .select(
            "feature_pos",
            col("row_count").alias("record_count"),
            col("mean_value").alias("record_mean"),
            when(col("row_count") > 1, col("std_value")).alias("record_std"),
            *range_checks,
        )
    )
    ranges_df = create_local_df(
        usable_df.sparkSession,
        ranges,
        "feature_pos int, prepared_min double, prepared_max double",
    )
    return ranges_df.join(observed_df, "feature_pos", "left").fillna(
        0, ["record_count", *range_checks]
    )


def best_gini_splits(examples: DataFrame) -> DataFrame:
    """Find each feature's exact best split threshold under balanced class weights, choosing the lowest on a tie.

    If ``a`` and ``b`` are the fractions of fraud and normal rows in the left child, the Gini gain is
    ``(a - b)^2 / (2 (a + b) (2 - a - b))``. It is computed from integer counts so that equal gains compare equal.
    """
    values_df = explode_features(examples, col("features"), "label")
    counts_df = values_df.groupBy("feature_pos", "value").agg(*class_aggregates())
    totals_df = running_totals(
        counts_df,
        ["feature_pos"],
        "value",
        ["frauds", "normals"],
        compute_range_boundaries(values_df, "value"),
    )

    total_frauds = col("frauds_in_all").cast("double")
    total_normals = col("normals_in_all").cast("double")
    a = col("frauds_so_far") * total_normals
    b = col("normals_so_far") * total_frauds
    gain = try_divide(
        (a - b) * (a - b), 2 * (a + b) * (2 * total_frauds * total_normals - (a + b))
    )
    candidates_df = totals_df.filter(
        col("next_value").isNotNull() & (total_frauds > 0) & (total_normals > 0)
    ).select(
        "feature_pos",
        (col("value") / 2 + col("next_value") / 2).alias("split_at"),
        gain.alias("gini_gain"),
        (col("frauds_so_far") + col("normals_so_far")).alias("left_rows"),
        col("frauds_so_far").alias("left_frauds"),
    )
    best_split = max_by(struct("*"), struct("gini_gain", -col("left_rows"))).alias(
        "best"
    )
    return candidates_df.groupBy("feature_pos").agg(best_split).select("best.*")


def describe_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each column's position, row count, min, max and sum of squares. The last three are null on empty input."""
    templates = {
        "min_value": "min({0})",
        "max_value": "max({0})",
        "sum_of_squares": "sum({0} * {0})",
    }
    columns = list(map(as_double, column_names))
    agg_exprs = (
        f"array({', '.join(map(template.format, columns))}) AS {stat}"
        for stat, template in templates.items()
    )
    stats_df = df.selectExpr("count(*) AS row_count", *agg_exprs)
    return stats_df.select(
        "*", posexplode(lit(list(column_names))).alias("index", "column_name")
    ).select(
        (col("index") + 1).alias("column_pos"),
        "column_name",
        "row_count",
        *(get(stat, "index").alias(stat) for stat in templates),
    )
