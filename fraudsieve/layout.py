"""Table layouts that identify the key, label and feature columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from fraudsieve.functions.sqltext import quoted
from fraudsieve.functions.vectors import all_finite, pack

MEASURES = tuple(f"v{i}" for i in range(1, 29))
FEATURES = ("elapsed_s", *MEASURES, "amount")


def scaled_names(features: Iterable[str]) -> list[str]:
    """Return the column names of the standardized features."""
    return [f"{name}_scaled" for name in features]


@dataclass(frozen=True)
class Layout:
    """Column names for a unique key, a label (1 fraud, 0 normal) and numeric features in model input order."""

    key: str
    label: str
    features: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, label: str, ignore: Iterable[str] = ()
    ) -> Layout:
        """Infer a layout in which every column except the key, the label and those in ``ignore`` is a feature."""
        missing = {key, label} - set(df.columns)
        if missing:
            raise ValueError(f"The table has no column {sorted(missing)}")
        excluded = {key, label, *ignore}
        fields = [field for field in df.schema if field.name not in excluded]
        non_numeric = [
            field.name
            for field in fields
            if not isinstance(field.dataType, NumericType)
        ]
        if non_numeric:
            raise ValueError(
                f"Features must be numeric, but these are not: {non_numeric}"
            )
        return cls(key, label, tuple(field.name for field in fields))

    @property
    def width(self) -> int:
        return len(self.features)

    def key_column(self) -> Column:
        return col(quoted(self.key))

    def label_column(self) -> Column:
        return col(quoted(self.label))

    def vector(self) -> Column:
        """Return the unscaled features as a single array column."""
        return pack(self.features)

    def scorable(self) -> Column:
        """True where every feature is finite; never null."""
        return all_finite(self.features)

    def labelled(self) -> Column:
        """True where the label is 0 or 1; null where the label is null."""
        return self.label_column().isin(0, 1)

    def usable(self) -> Column:
        """True for rows that are valid for training."""
        return self.labelled() & self.scorable()


TRANSACTIONS = Layout("txn_id", "fraud_class", FEATURES)
LOADED_LINES = Layout("line_id", "fraud_class", FEATURES)

# Source CSV files name the first feature "Time", and the splits prepared from them keep that name.
CSV_DELIVERY = Layout("line_id", "fraud_class", ("time", *MEASURES, "amount"))
