"""Column expressions for computing decisions and losses from model output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, greatest, lit, log1p, try_divide, when

DECISION_THRESHOLD = 0.5
REPORTED_DECIMALS = 4


def is_flagged(probability: Column, model_kind: Column) -> Column:
    """Check whether a probability is classified as fraud. The 0.5 threshold is inclusive only for ``network``."""
    return (probability > DECISION_THRESHOLD) | (
        (probability == DECISION_THRESHOLD) & (model_kind == "network")
    )


def prediction_name(flagged: Column) -> Column:
    """Map a fraud flag to ``FRAUD`` or ``LEGITIMATE``, or to null if the flag is null."""
    return when(flagged, "FRAUD").when(~flagged, "LEGITIMATE")


def round_probability(probability: Column) -> Column:
    """Round a probability for reporting. Decisions always use the unrounded value."""
    return F.round(probability, REPORTED_DECIMALS)


def decision_columns(probability: Column, flagged: Column) -> list[Column]:
    """Build the ``prediction``, ``fraud_probability`` and ``is_fraud`` columns, all null for a null probability."""
    return [
        prediction_name(flagged).alias("prediction"),
        round_probability(probability).alias("fraud_probability"),
        flagged.alias("is_fraud"),
    ]


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflowing on any finite input."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
