"""Join a large table to a lookup table that is usually, but not always, small enough to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from fraudsieve.runtime import collect_if_small, checkpoint_to_scratch

MAX_BROADCAST_ROWS = 200_000
SALT_BUCKETS = 32


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a narrow lookup table, avoiding skew from hot keys.

    The lookup table is broadcast if it is small enough. Otherwise the join is salted with the hash of
    ``salt_by``, a high-cardinality column of ``df``. Either way the lookup table is materialized first, so all
    tasks and retries see the same data. ``how`` must not be a join type that preserves unmatched lookup rows.
    """
    collected = collect_if_small(lookup_df, max_broadcast_rows)
    if collected is not None:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(collected, lookup_df.schema)),
            list(join_keys),
            how,
        )
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), lit(SALT_BUCKETS)))
    replicated_df = checkpoint_to_scratch(lookup_df, "look-up").withColumn(
        "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
