"""Measure feature drift between scoring inputs and the prepared data with the population stability index (PSI).

Each feature is binned at the exact quantiles of its standardized baseline, and each period's bin proportions
are compared with the baseline's. By convention, a PSI below 0.1 is stable and one above 0.25 calls
for a refit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from fraudsieve.functions.sqltext import literal, quoted, total
from fraudsieve.operators.records import valid_records
from fraudsieve.operators.scaling import Scaling, explode_features
from fraudsieve.operators.selection import select_ranks

BINS = 10
# Pseudocount added to every bin, so that empty bins have a finite logarithm.
SMOOTHING = 0.5
REFIT_PSI_THRESHOLD = 0.25


def _feature_lookup_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(map(literal, values))})[feature_pos - 1]"


@dataclass(frozen=True)
class Baseline:
    """Ascending bin edges (``cuts``) per feature and the row count at or below each. An empty baseline has no edges."""

    features: Sequence[str]
    row_count: int
    cuts: Sequence[Sequence[float]]
    rows_at_most: Sequence[Sequence[int]]

    @classmethod
    def fit(cls, df: DataFrame, scaling: Scaling, num_bins: int = BINS) -> Baseline:
        """Bin the rows that the scaling was fitted on. Edge ``k`` is the value at rank ``ceil(k * n / num_bins)``."""
        row_count = scaling.row_count
        ranks = [
            math.ceil(Fraction(k * row_count, num_bins))
            for k in range(1, num_bins)
            if row_count
        ]
        quantiles = select_ranks(
            df, scaling.vector(), len(scaling.features), row_count, ranks
        )
        edges = [[quantile.value for quantile in feature] for feature in quantiles]
        return cls(
            scaling.features,
            row_count,
            edges,
            [[quantile.rows_at_most for quantile in feature] for feature in quantiles],
        )

    def stability(self, records: DataFrame, period_col: str) -> DataFrame:
        """Compute the ``record_count`` and ``psi`` of valid records, grouped by ``period_col`` and ``feature_pos``.

        Bins include their upper edge, and duplicate edges produce empty bins. Only one aggregation is used,
        so ``records`` may be a streaming DataFrame. The result is empty if the baseline is empty.
        """
        valid_df = valid_records(records, len(self.features)).filter(
            lit(self.row_count > 0)
        )
        feature_values = explode_features(valid_df, col("features"), quoted(period_col))
        edge_conditions = {
            f"at_most_{index}": f"value <= {_feature_lookup_sql(edges)}"
            for index, edges in enumerate(zip(*self.cuts))
        }
        counts_df = feature_values.groupBy(quoted(period_col), "feature_pos").agg(
            count("*").alias("record_count"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in edge_conditions.items()
            ),
        )

        def build_proportions_sql(
            cumulative_counts: Sequence[str], row_count: str
        ) -> list[str]:
            denominator = (
                f"({row_count} + {literal(SMOOTHING * (len(cumulative_counts) + 1))})"
            )
            count_pairs = pairwise(["0", *cumulative_counts, row_count])
            return [
                f"(({upper} - {lower} + {literal(SMOOTHING)}) / {denominator})"
                for lower, upper in count_pairs
            ]

        observed = build_proportions_sql(list(edge_conditions), "record_count")
        expected = build_proportions_sql(
            list(map(_feature_lookup_sql, zip(*self.rows_at_most))),
            literal(self.row_count),
        )
        terms = [
            f"({obs} - {exp}) * ln({obs} / {exp})"
            for obs, exp in zip(observed, expected, strict=True)
        ]
        return counts_df.selectExpr(
            quoted(period_col), "feature_pos", "record_count", f"{total(terms)} AS psi"
        )

    def summarize(
        self, psi_df: DataFrame, period_col: str, threshold: float = REFIT_PSI_THRESHOLD
    ) -> DataFrame:
        """Return each period's ``highest_psi`` and its ``drifted_features`` above the threshold, by descending PSI."""
        feature = element_at(lit(list(self.features)), col("feature_pos")).alias(
            "feature"
        )
        drifted = collect_list(
            when(col("psi") > threshold, struct(-col("psi"), "feature_pos", feature))
        )
        return psi_df.groupBy(quoted(period_col)).agg(
            F.max("record_count").alias("record_count"),
            F.max("psi").alias("highest_psi"),
            sort_array(drifted)["feature"].alias("drifted_features"),
        )
