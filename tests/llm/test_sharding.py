from collections import Counter

import pytest

from fraudsieve.llm import sharding
from tests.llm import made_up
from tests.plans import get_query_plan, steps


def test_slot_assignment_is_balanced_and_independent_of_shard_order():
    names = sharding.shard_names(7)
    shard_by_slot = sharding.fill_slots(names, 1009)
    assert set(Counter(shard_by_slot).values()) == {
        144,
        145,
    } and shard_by_slot == sharding.fill_slots(names[::-1], 1009)


def test_slots_are_assigned_round_robin_in_preference_order():
    names, num_slots = ["a", "b", "c"], 13
    permutation_params = [
        sharding._permutation_params(name, num_slots) for name in names
    ]
    permutations = [
        [(offset + i * step) % num_slots for i in range(num_slots)]
        for offset, step in permutation_params
    ]
    expected = {}
    for i in range(num_slots):
        expected[next(slot for slot in permutations[i % 3] if slot not in expected)] = (
            names[i % 3]
        )
    assert all(
        sorted(permutation) == list(range(num_slots)) for permutation in permutations
    )
    assert dict(enumerate(sharding.fill_slots(names, num_slots))) == expected


def test_removing_shard_reassigns_few_slots_of_other_shards():
    names = sharding.shard_names(20)
    before = sharding.fill_slots(names)
    after = sharding.fill_slots(names[:5] + names[6:])
    assert (
        sum(old != new for old, new in zip(before, after) if old != names[5])
        < 0.01 * sharding.DEFAULT_SLOTS
    )


def test_slot_counts_are_proportional_to_weights():
    slot_counts = Counter(sharding.fill_slots({"small": 1, "large": 3}, 1009))
    assert slot_counts["large"] == pytest.approx(3 * slot_counts["small"], abs=3)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [(["a"], 9), ([], 7), (["a", "a"], 7), ({"a": 0}, 7), (list("abc"), 2)],
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        sharding.fill_slots(shards, slots)


def test_shard_assignment_uses_broadcast_join_without_python_udfs(spark):
    assigned_df = sharding.assign_shards(
        spark.range(100).withColumnRenamed("id", "doc_id"), ["a", "b"]
    )
    assert steps(assigned_df, "BroadcastHashJoin") and not steps(
        assigned_df, "Exchange"
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
        if keyword in get_query_plan(assigned_df)
    ]


def test_every_row_is_written_to_its_assigned_shard(spark, tmp_path):
    rows = [
        *((key % 300, "text") for key in range(600)),
        *((None, text) for text in made_up.EDGE_CASE_TEXTS),
    ]
    docs_df = made_up.with_conflicting_columns(
        made_up.create_documents_df(spark, rows), "slot", "shard"
    )
    names = ["007", "a b", "c/d"]
    actual = sharding.write_shards(
        docs_df, f"{tmp_path}/shards", names, slots=101
    ).collect()
    shard_by_slot = sharding.fill_slots(names, 101)
    assert made_up.to_sorted_tuples(
        (row.doc_id, row.text) for row in actual
    ) == made_up.to_sorted_tuples(rows)
    assert all(
        row.shard == shard_by_slot[row.slot] and row["a.b"] == "a.b" for row in actual
    )
    assert (
        len({(row.doc_id, row.shard) for row in actual}) == 301
        and len(list(tmp_path.glob("shards/shard=*"))) == 3
    )


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert sharding.write_shards(
        made_up.create_documents_df(spark, []), f"{tmp_path}/shards", ["a"], slots=7
    ).isEmpty()
