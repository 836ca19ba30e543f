"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Shards fill a prime-sized lookup table round-robin, each following a slot permutation derived only from its name.
Slot counts are therefore balanced to within one, and adding or removing a shard moves few other rows.
The table size is configurable. The table is broadcast, and all per-row work stays in the JVM.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from fraudsieve.llm.frames import AliasedTable

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 22

Shards = Sequence[str] | Mapping[str, float]


def shard_names(num_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(num_shards)]


def _permutation_params(shard_name: str, slots: int) -> tuple[int, int]:
    """Return the offset and step of a shard's permutation. The slot count is prime, so any step visits every slot."""
    digest = hashlib.sha256(shard_name.encode()).digest()
    return (
        int.from_bytes(digest[:8]) % slots,
        int.from_bytes(digest[8:16]) % (slots - 1) + 1,
    )


def fill_slots(shards: Shards, slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. Weighted shards receive slots in proportion to their weights."""
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(weights) == len(shards) <= slots or min(weights.values()) <= 0:
        raise ValueError(
            "Shards need distinct names, positive weights and at least one slot each"
        )

    max_weight = max(weights.values())
    cursors = {name: _permutation_params(name, slots) for name in sorted(weights)}
    credit = dict.fromkeys(cursors, 0.0)
    assignments: list[str | None] = [None] * slots
    free_slots = slots
    while free_slots:
        for name, (slot, step) in cursors.items():
            credit[name] += weights[name] / max_weight
            if free_slots and credit[name] >= 1:
                while assignments[slot] is not None:
                    slot = (slot + step) % slots
                assignments[slot], cursors[name] = name, (slot, step)
                credit[name] -= 1
                free_slots -= 1
    return assignments


def build_lookup_table(
    spark: SparkSession, shards: Shards, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build a DataFrame that maps each ``slot`` to its ``shard``."""
    assignments = fill_slots(shards, slots)
    shard_indices = {name: index for index, name in enumerate(sorted(shards))}
    # Encode the assignments as a single literal so that building the table does not start a Python worker.
    index_array = split(
        lit(",".join(str(shard_indices[name]) for name in assignments)), ","
    )
    slots_df = spark.range(1, numPartitions=1).select(
        posexplode(index_array).alias("slot", "number")
    )
    return slots_df.select(
        "slot", get(lit(list(shard_indices)), col("number").cast("int")).alias("shard")
    )


def assign_shards(
    df: DataFrame, shards: Shards, key_col: str = "doc_id", slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns without a shuffle.

    Rows with equal keys, including duplicate rows and null keys, always map to the same shard. Keys are
    hashed as strings, so assignments are stable across key type changes. Other columns have no effect.
    """
    table = AliasedTable(df)
    slot = pmod(xxhash64(table[key_col].cast("string")), lit(slots)).cast("int")
    lookup_df = broadcast(build_lookup_table(df.sparkSession, shards, slots))
    return table.restore(
        table.rows.withColumn("slot", slot).join(lookup_df, "slot"), "slot", "shard"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Shards,
    key_col: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Write ``df`` to the new directory ``path`` as Parquet partitioned by shard, and read it back.

    Large shards, such as those caused by a hot key, are split across tasks and files. Rows within a file
    are sorted by slot, which scatters adjacent keys. Empty input creates no partition directories.
    """
    sharded_df = assign_shards(df, shards, key_col, slots)
    sharded_df.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
