"""Prepare standardized train and test examples from a raw labelled table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, count_if, lit

from fraudsieve.functions.sqltext import quoted
from fraudsieve.layout import Layout
from fraudsieve.operators.scaling import Scaling
from fraudsieve.operators.splitting import SEED, TRAIN_FRACTION, ExactSplit, exact_split
from fraudsieve.operators.survey import FirstPassStats
from fraudsieve.operators.weights import ClassBalance


@dataclass(frozen=True)
class Splits:
    """Train and test examples (``row_id``, ``features``, ``label``), with their scaling and training class counts."""

    train: DataFrame
    test: DataFrame
    scaling: Scaling
    train_balance: ClassBalance


def filter_usable_rows(df: DataFrame, layout: Layout) -> DataFrame:
    """The rows with finite features and a class of 0 or 1."""
    return df.filter(layout.usable())


def split_usable(
    df: DataFrame,
    layout: Layout,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> ExactSplit:
    """Split the usable rows exactly. The search starts from the total row count, which Parquet provides without a scan."""
    usable_df = filter_usable_rows(df, layout)
    return exact_split(
        usable_df,
        layout.key_column(),
        layout.label_column(),
        df.count(),
        train_fraction,
        seed,
    )


def examples(
    df: DataFrame, layout: Layout, vector: Column, *extra_cols: str | Column
) -> DataFrame:
    """Project rows to the training schema: ``row_id``, ``features``, ``label`` and any extra columns."""
    label = layout.label_column().cast("int")
    return df.select(
        layout.key_column().alias("row_id"),
        vector.alias("features"),
        label.alias("label"),
        *extra_cols,
    )


@dataclass(frozen=True)
class Preparation:
    """The usable raw rows, their fitted scaling and train/test split, and the full table's class counts."""

    rows: DataFrame
    layout: Layout
    scaling: Scaling
    split: ExactSplit
    classes: dict[str, int | float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        layout: Layout,
        scale_on_train: bool = False,
        train_fraction: float = TRAIN_FRACTION,
        seed: int = SEED,
        quarantine: str | None = None,
    ) -> Preparation:
        """Compute the train/test split and fit the scaling.

        By default the scaling is fitted on all usable rows, in the same pass as the split. With
        ``scale_on_train`` it is fitted on the training split only, to avoid data leakage.

        The first pass also writes unusable rows to ``quarantine``, if that names a new table.
        """
        usable_df = filter_usable_rows(df, layout)
        key = layout.key_column()
        origin = None if scale_on_train else Scaling.origin(usable_df, layout.features)
        stats = FirstPassStats(
            df,
            layout,
            seed,
            Scaling.terms(origin, layout.features) if origin else [],
            quarantine,
        )
        split = exact_split(
            usable_df,
            key,
            layout.label_column(),
            df.count(),
            train_fraction,
            seed,
            first_pass=stats,
        )
        if origin:
            scaling = Scaling.from_sums(
                usable_df, layout.features, origin, split.row_count, stats.sums
            )
        else:
            scaling = Scaling.fit(
                usable_df.filter(split.is_train(key)), layout.features
            )
        return cls(usable_df, layout, scaling, split, stats.classes)

    def side(self) -> Column:
        return self.split.side(self.layout.key_column()).alias("split")

    def raw(self, train: bool) -> DataFrame:
        """Return the unscaled rows of the train or test split."""
        is_train = self.split.is_train(self.layout.key_column())
        return self.rows.filter(is_train if train else ~is_train)

    def table(self) -> DataFrame:
        """Return a wide table with the key, ``split``, one column per standardized feature, and ``label``."""
        return self.rows.select("*", self.side()).selectExpr(
            quoted(self.layout.key),
            "split",
            *self.scaling.columns(),
            f"int({quoted(self.layout.label)}) AS label",
        )

    def examples(self) -> DataFrame:
        """Return the standardized examples of both splits, with a ``split`` column."""
        return examples(self.rows, self.layout, self.scaling.vector(), self.side())

    def splits(self) -> Splits:
        vector = self.scaling.vector()
        train_df, test_df = (
            examples(self.raw(is_train), self.layout, vector)
            for is_train in (True, False)
        )
        return Splits(train_df, test_df, self.scaling, self.split.train_balance)


def first_example(df: DataFrame) -> DataFrame:
    """Return the example with the smallest id, which is stored with a model as its input example."""
    return df.orderBy("row_id").limit(1).select("row_id", "features")


def summarize_splits(splits: Mapping[str, DataFrame], num_features: int) -> DataFrame:
    """Compute row, feature and fraud counts and the sum of squared feature values per split, including empty splits."""
    squared_norm = aggregate("features", lit(0.0), lambda acc, x: acc + x * x)

    def summarize_split(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("split"),
            count("*").alias("row_count"),
            lit(num_features).alias("feature_count"),
            count_if(col("label") == 1).alias("fraud_count"),
            coalesce(F.sum(squared_norm), lit(0.0)).alias("sum_of_squares"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize_split(name, df) for name, df in splits.items()),
    )
