"""Deterministic hash-based sampling. Results depend only on the row key, not on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

HASH_DIGITS = 32


def seeded_hash(key: Column, seed: int | str) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``. Its lexicographic order matches its numeric order."""
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def fold_number(key: Column, num_folds: int) -> Column:
    """Return the zero-based cross-validation fold for a row key."""
    # A single hex digit distributes rows uniformly only when the number of folds divides 16.
    num_digits = 1 if 16 % num_folds == 0 else 7
    return (
        conv(substring(seeded_hash(key, "fold"), 1, num_digits), 16, 10).cast("int")
        % num_folds
    )
