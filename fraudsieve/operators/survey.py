"""The first pass of data preparation, which collects the statistics needed before the splits can be written.

Class counts and scaling sums are collected as observed metrics during the scan. The scan outputs only invalid rows
and rows whose hash is near the split cutoff (about 5 * sqrt(n) of n rows). It therefore needs no shuffle, and
because its tasks run in the result stage, a retried task is counted only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count, count_if, expr, when

from fraudsieve.functions.hashing import seeded_hash
from fraudsieve.functions.vectors import with_codegen_barrier
from fraudsieve.layout import Layout
from fraudsieve.operators.splitting import OUTER_CELLS, count_cells
from fraudsieve.operators.weights import class_report
from fraudsieve.runtime import checkpoint_to_scratch, scratch_scope
from fraudsieve.sources.files import Files

NOT_FINITE = "a feature is null, NaN or infinite"
NOT_LABELLED = "class is not 0 or 1"


def rejection_reason(layout: Layout) -> Column:
    """Return the reason a row is invalid, or null for a valid row."""
    return when(~layout.scorable(), NOT_FINITE).when(
        ~layout.labelled().eqNullSafe(True), NOT_LABELLED
    )


class FirstPassStats:
    """A ``first_pass`` for ``exact_split`` that also collects ``classes``, and ``sums`` of ``terms`` over valid rows.

    If ``quarantine`` is the path of a new table, invalid rows are written there with all their columns and a
    ``reason``. ``terms`` must be empty if the input has no rows.
    """

    def __init__(
        self,
        df: DataFrame,
        layout: Layout,
        seed: int,
        terms: Sequence[str],
        quarantine: str | None = None,
    ) -> None:
        self._table = df
        self._layout = layout
        self._seed = seed
        self._terms = terms
        self._quarantine = quarantine
        self.classes: dict[str, int | float | None] = {}
        self.sums: list[float] = []

    def __call__(self, bucket_fn: Callable[[Column], Column]) -> pa.Table:
        layout = self._layout
        label = self._layout.label_column()
        bucket = col("_cell")
        key_hash = seeded_hash(layout.key_column(), self._seed)
        # Invalid rows get a null hash, and therefore a null bucket.
        bucketed_df = self._table.withColumn(
            "_cell", when(layout.usable(), key_hash)
        ).withColumn("_cell", bucket_fn(bucket))

        observation, (terms_df, sum_aggs) = Observation(), self._summing(bucketed_df)
        observed_df = terms_df.observe(
            observation,
            array(count("*"), count_if(label == 1), count_if(label == 0)).alias(
                "classes"
            ),
            array(*(count_if(bucket == outer) for outer in OUTER_CELLS)).alias("rows"),
            array(
                *(count_if((bucket == outer) & (label == 1)) for outer in OUTER_CELLS)
            ).alias("frauds"),
            *sum_aggs,
        ).drop("_terms")
        is_near_cutoff = ~bucket.isin(*OUTER_CELLS)
        if self._quarantine:
            inner_counts = self._count_beside_quarantine(
                observed_df.filter(bucket.isNull() | is_near_cutoff),
                key_hash,
                bucket_fn,
            )
        else:
            with scratch_scope(observed_df.sparkSession):
                near_cutoff_df = checkpoint_to_scratch(
                    observed_df.filter(is_near_cutoff).select(
                        key_hash.alias("hash"), label.alias("label")
                    ),
                    "near-cut",
                )
                inner_counts = count_cells(near_cutoff_df, bucket_fn)

        metrics = observation.get
        self.classes, self.sums = class_report(*metrics["classes"]), list(
            metrics.get("sums", [])
        )
        outer_counts = pa.table(
            [list(OUTER_CELLS), list(metrics["rows"]), list(metrics["frauds"])],
            schema=inner_counts.schema,
        )
        return pa.concat_tables([inner_counts, outer_counts])

    def _summing(self, bucketed_df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Pack the terms, if any, into one vector column, and return the DataFrame with the ``sums`` aggregate.

        Spark interprets observed aggregates without codegen, so one per term would cost more than the scan itself.
        """
        if not self._terms:
            return bucketed_df, []
        terms = expr(
            f"if(_cell IS NULL, array_repeat(0D, {len(self._terms)}), array({', '.join(self._terms)}))"
        )
        sums = vector_to_array(Summarizer.sum(col("_terms"))).alias("sums")
        return bucketed_df.withColumn(
            "_terms", array_to_vector(with_codegen_barrier(terms))
        ), [sums]

    def _count_beside_quarantine(
        self, df: DataFrame, key_hash: Column, bucket_fn: Callable[[Column], Column]
    ) -> pa.Table:
        """Quarantine invalid rows, and return the bucket counts of the rows near the cutoff.

        A single write puts each group in its own partition. The invalid partition becomes the quarantine table,
        and the other is deleted after counting.
        """
        spark = df.sparkSession
        staging_path = f"{self._quarantine}-and-near-cut"
        with_reason_df = df.withColumn("reason", rejection_reason(self._layout))
        staged_df = with_reason_df.withColumn(
            "_cell", when(col("_cell").isNull(), "none").otherwise("near")
        )
        staged_df.write.partitionBy("_cell").parquet(staging_path)

        near_cutoff_df = (
            spark.read.schema(staged_df.schema)
            .parquet(staging_path)
            .filter(col("_cell") == "near")
        )
        bucket_counts = count_cells(
            near_cutoff_df.select(
                key_hash.alias("hash"), self._layout.label_column().alias("label")
            ),
            bucket_fn,
        )
        fs = Files(spark)
        if fs.exists(f"{staging_path}/_cell=none"):
            fs.rename(f"{staging_path}/_cell=none", self._quarantine)
        else:
            near_cutoff_df.drop("_cell").limit(0).write.parquet(self._quarantine)
        fs.remove_folder(staging_path)
        return bucket_counts
