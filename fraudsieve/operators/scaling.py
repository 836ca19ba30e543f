"""Standardization: ``(value - mean) / sample standard deviation``, or 0 for a constant feature."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    desc,
    first,
    lag,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from fraudsieve.functions.sqltext import as_double, literal, quoted
from fraudsieve.functions.vectors import is_valid_vector, pack
from fraudsieve.layout import scaled_names
from fraudsieve.operators.lookups import look_up
from fraudsieve.runtime import create_local_df

# Centering the sums this many standard deviations from the mean loses 3 of the variance's 16 significant digits.
OUTLIER_DEVIATIONS = 32


def explode_features(
    df: DataFrame, vector: Column, *keep_cols: str | Column
) -> DataFrame:
    """Explode a vector to one row per element, with ``feature_pos`` (1-based), ``value`` and ``keep_cols``."""
    exploded_df = df.select(
        *keep_cols, posexplode(vector).alias("feature_pos", "value")
    )
    return exploded_df.withColumn("feature_pos", col("feature_pos") + 1)


def moment_aggregates() -> list[Column]:
    """Return the aggregates of ``value`` that ``mean_and_deviation`` finalizes and ``running_moments`` merges."""
    return [
        F.count("*").alias("row_count"),
        avg("value").alias("mean"),
        (var_pop("value") * F.count("*")).alias("squared_deviations"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    ]


def mean_and_deviation() -> list[Column]:
    """Compute ``mean_value`` and ``std_value`` from moments.

    Constant features are detected by min == max, since merging partial sums can leave a tiny nonzero variance.
    """
    is_constant = col("lowest") == col("highest")
    std = sqrt(try_divide(col("squared_deviations"), col("row_count") - 1))
    return [
        when(is_constant, col("lowest")).otherwise(col("mean")).alias("mean_value"),
        when(is_constant, 0.0).otherwise(std).alias("std_value"),
    ]


def feature_statistics(df: DataFrame, vector: Column) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each vector position in a single pass."""
    moments_df = (
        explode_features(df, vector).groupBy("feature_pos").agg(*moment_aggregates())
    )
    return moments_df.select(
        "feature_pos", "row_count", *mean_and_deviation(), "lowest", "highest"
    )


def running_moments(moments_df: DataFrame, period_col: str) -> DataFrame:
    """Merge each feature's per-period moments into cumulative statistics through each period.

    Each period contributes its squared deviations plus a correction for the difference between its mean and the
    previous running mean (Chan, Golub and LeVeque, 1979). All terms are non-negative, which avoids cancellation.
    """
    period_window = Window.partitionBy("feature_pos").orderBy(period_col)
    running_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    period_count = col("new_rows")
    offset = col("offset")
    running_count = col("row_count")
    means_df = (
        moments_df.withColumnRenamed("row_count", "new_rows")
        .withColumn("origin", first("mean").over(running_window))
        .withColumn("offset", col("mean") - col("origin"))
        .withColumn("row_count", F.sum(period_count).over(running_window))
        .withColumn(
            "running_offset",
            F.sum(period_count * offset).over(running_window) / running_count,
        )
    )
    delta = offset - lag("running_offset", 1, 0.0).over(period_window)
    increment = col("squared_deviations") + delta * delta * period_count * (
        (running_count - period_count) / running_count
    )
    merged_df = means_df.withColumn("added", increment).select(
        period_col,
        "feature_pos",
        "new_rows",
        "row_count",
        (col("origin") + col("running_offset")).alias("mean"),
        F.sum("added").over(running_window).alias("squared_deviations"),
        F.min("lowest").over(running_window).alias("lowest"),
        F.max("highest").over(running_window).alias("highest"),
    )
    return merged_df.select(
        period_col, "feature_pos", "new_rows", "row_count", *mean_and_deviation()
    )


@dataclass(frozen=True)
class Scaling:
    """Fitted means and standard deviations, in feature order. Each is None if the input was empty."""

    features: Sequence[str]
    row_count: int
    means: Sequence[float | None]
    deviations: Sequence[float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Fit on rows whose features are all finite.

        Sums the offsets and squared offsets from a reference row. Plain sums add little overhead to the scan and
        are exactly 0 for a constant feature. If the reference row is an outlier, they are recomputed around the means.
        """
        origin = cls.origin(df, features)
        if origin is None:
            return cls(
                list(features), 0, [None] * len(features), [None] * len(features)
            )
        return cls.from_sums(
            df, features, origin, *cls._sum_around(origin, df, features)
        )

    @staticmethod
    def origin(df: DataFrame, features: Sequence[str]) -> list[float] | None:
        first_row = df.select(pack(features)).first()
        return first_row and first_row[0]

    @staticmethod
    def terms(origin: Sequence[float], features: Sequence[str]) -> list[str]:
        """Return the SQL expressions to sum: all offsets from the origin, followed by their squares."""
        offsets = [
            f"({as_double(name)} - {literal(value)})"
            for name, value in zip(features, origin, strict=True)
        ]
        return [*offsets, *(f"{offset} * {offset}" for offset in offsets)]

    @classmethod
    def from_sums(
        cls,
        df: DataFrame,
        features: Sequence[str],
        origin: Sequence[float],
        count: int,
        sums: Sequence[float],
    ) -> Scaling:
        """Build a ``Scaling`` from the sums of ``terms``. Rescans ``df`` only if the origin is an outlier."""
        scaling = cls._finish(origin, features, count, sums)
        stats = zip(origin, scaling.means, scaling.deviations, strict=True)
        if any(
            abs(value - mean) > OUTLIER_DEVIATIONS * std for value, mean, std in stats
        ):
            return cls._finish(
                scaling.means, features, *cls._sum_around(scaling.means, df, features)
            )
        return scaling

    @classmethod
    def _sum_around(
        cls, origin: Sequence[float], df: DataFrame, features: Sequence[str]
    ) -> tuple[int, list[float]]:
        sums_sql = ", ".join(f"sum({term})" for term in cls.terms(origin, features))
        return df.selectExpr("count(*)", f"array({sums_sql})").first()

    @classmethod
    def _finish(
        cls,
        origin: Sequence[float],
        features: Sequence[str],
        count: int,
        sums: Sequence[float],
    ) -> Scaling:
        means, stds = [], []
        for value, offset_sum, sum_of_squares in zip(
            origin, sums[: len(features)], sums[len(features) :], strict=True
        ):
            means.append(value + offset_sum / count)
            stds.append(
                math.sqrt(
                    max(0.0, sum_of_squares - offset_sum / count * offset_sum)
                    / max(count - 1, 1)
                )
            )
        return cls(list(features), count, means, stds)

    def _standardized(self, input_exprs: Sequence[str]) -> list[str]:
        return [
            f"({expr} - {literal(mean)}) / {literal(std)}" if std else "0D"
            for expr, mean, std in zip(
                input_exprs, self.means, self.deviations, strict=True
            )
        ]

    def columns(self) -> list[str]:
        """Return ``selectExpr`` expressions that produce a ``<name>_scaled`` column for each raw feature column."""
        exprs = self._standardized([as_double(name) for name in self.features])
        return [
            f"{expr} AS {quoted(name)}"
            for expr, name in zip(exprs, scaled_names(self.features), strict=True)
        ]

    def vector(self) -> Column:
        """Build the standardized vector from the raw feature columns."""
        return F.expr(
            f"array({', '.join(self._standardized([as_double(name) for name in self.features]))})"
        )

    def vector_from(self, vector_col: str) -> Column:
        """Standardize a column of raw vectors, which must have one element per feature."""
        elements = [
            f"{quoted(vector_col)}[{index}]" for index in range(len(self.features))
        ]
        return F.expr(f"array({', '.join(self._standardized(elements))})")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        stats = zip(self.features, self.means, self.deviations, strict=True)
        return create_local_df(
            spark,
            [
                (pos, name, self.row_count, mean, std)
                for pos, (name, mean, std) in enumerate(stats, 1)
            ],
            "feature_pos int, feature string, row_count bigint, mean_value double, std_value double",
        )


def most_common_width(df: DataFrame, vector: Column) -> int:
    """Return the most common length of the non-empty vectors (the smallest on a tie), or 0 if there are none."""
    lengths_df = df.select(array_size(vector).alias("width")).filter(col("width") > 0)
    most_common = (
        lengths_df.groupBy("width").count().orderBy(desc("count"), "width").first()
    )
    return most_common.width if most_common else 0


def standardize_elements(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Standardize vectors of the most common length, returning one row per key and position.

    Vectors with a different length or a non-finite element are dropped.
    """
    vector = col(vector_col).cast("array<double>")
    valid_df = df.filter(is_valid_vector(vector, most_common_width(df, vector)))
    stats_df = feature_statistics(valid_df, vector).select(
        "feature_pos", "mean_value", "std_value"
    )
    joined_df = look_up(
        explode_features(valid_df, vector, key_col),
        stats_df,
        ["feature_pos"],
        salt_by=key_col,
    )
    scaled = try_divide(col("value") - col("mean_value"), col("std_value"))
    return joined_df.select(
        key_col, "feature_pos", coalesce(scaled, lit(0.0)).alias("scaled_value")
    )
