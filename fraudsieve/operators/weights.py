"""Class counts, and row weights that correct for class imbalance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when


def class_report(
    total: int, frauds: int, normals: int
) -> dict[str, int | float | None]:
    """Build the same statistics as ``count_classes`` from precomputed counts."""
    counts = {"total_records": total, "fraud_cases": frauds, "normal_cases": normals}
    return counts | {
        "other_cases": total - frauds - normals,
        "fraud_share": frauds / total if total else None,
    }


def count_classes(df: DataFrame, label: Column) -> DataFrame:
    """Return one row with the total, fraud, normal and other (invalid or null label) counts, and the fraud rate."""
    total = count("*")
    frauds = count_if(label == 1)
    normals = count_if(label == 0)
    return df.agg(
        total.alias("total_records"),
        frauds.alias("fraud_cases"),
        normals.alias("normal_cases"),
        (total - frauds - normals).alias("other_cases"),
        try_divide(frauds, total).alias("fraud_share"),
    )


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per class in a training set."""

    normals: int
    frauds: int

    @classmethod
    def of(cls, examples_df: DataFrame) -> ClassBalance:
        counts = count_classes(examples_df, col("label")).first()
        if counts.other_cases:
            raise ValueError(
                f"Labels must be 0 or 1, but {counts.other_cases} rows have another or none"
            )
        return cls(counts.normal_cases, counts.fraud_cases)

    def __add__(self, other: ClassBalance) -> ClassBalance:
        return ClassBalance(self.normals + other.normals, self.frauds + other.frauds)

    @property
    def rows(self) -> int:
        return self.normals + self.frauds

    @property
    def has_both(self) -> bool:
        return self.normals > 0 and self.frauds > 0

    def require_both(self) -> ClassBalance:
        if not self.has_both:
            raise ValueError(
                f"Training needs both classes, but has {self.frauds} fraudulent and {self.normals} normal rows"
            )
        return self

    def balanced(self) -> tuple[float, float]:
        """Return (normal, fraud) weights that give each class half the total weight."""
        return self.rows / (2 * max(self.normals, 1)), self.rows / (
            2 * max(self.frauds, 1)
        )

    def positive_only(self) -> tuple[float, float]:
        """Return (normal, fraud) weights that scale the fraud class to match the normal class's total weight."""
        return 1.0, self.normals / max(self.frauds, 1)


def weight_by_class(weights: tuple[float, float]) -> Column:
    """Return each row's weight from the (normal, fraud) class weights."""
    return when(col("label") == 1, weights[1]).otherwise(weights[0])
