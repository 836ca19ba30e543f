"""Prefix trie tests. All conversation turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from fraudsieve.llm import prefix_trie, sequence_hashes
from fraudsieve.llm.prefix_trie import BRANCH_SCHEMA, build_trie
from fraudsieve.llm.queries import SCHEMAS
from fraudsieve.runtime import create_local_df
from tests.llm import made_up
from tests.plans import assert_plan_scales

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens prefix_bytes ends_sha256".split()


def group_turns_by_conversation(turns):
    sortable_turns = [
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    ]
    by_conversation = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in sortable_turns if row[0] is not None
    ):
        by_conversation[conv_id].append((role, text))
    return dict(by_conversation)


def reconstruct_conversations(turns, branches):
    turns_by_conv = group_turns_by_conversation(turns)
    branch_points = {
        conv_id: (base_id, prefix_len) for conv_id, base_id, prefix_len in branches
    }
    return {
        conv_id: (
            *turns_by_conv.get(base_id, [])[:prefix_len],
            *turns_by_conv[conv_id][prefix_len:],
        )
        for conv_id in turns_by_conv
        for base_id, prefix_len in [branch_points.get(conv_id, (0, 0))]
    }


def brute_force_trie(turns, branches=()):
    """Yield the expected trie nodes by enumerating every prefix and aggregating over its subtree."""
    paths = reconstruct_conversations(turns, branches)
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    for node, conv_ids in members.items():
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        yield (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[prefix] for prefix in subtree),
            sum(
                (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in subtree
                if prefix
            ),
            sum(len(text.encode()) for _, text in node),
            hashlib.sha256(
                ",".join(
                    str(conv_id) for conv_id in conv_ids if paths[conv_id] == node
                ).encode()
            ).hexdigest(),
        )


def random_conversations(seed, count=60):
    rng = random.Random(seed)
    turns = [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 0, -turn]),
            rng.choice(["user"] * 5 + ["bot"]),
            rng.choice("aaaé"),
        )
        for conv_id in range(-5, count)
        for turn in range(rng.choice([1, 2, 3, 5, 14]))
    ]
    branches = [
        (conv_id, rng.choice([0, 0, 999, None, conv_id, conv_id - 1]), rng.randrange(7))
        for conv_id in range(count + 3)
    ]
    return turns, branches


def assert_matches_brute_force_trie(spark, turns, branches, **options):
    turns_df = create_local_df(spark, turns, SCHEMAS["conversations"]).repartition(3)
    turns_df = made_up.with_conflicting_columns(
        turns_df, "conv", "span", "depth", "digest", "position"
    )
    trie = build_trie(
        turns_df,
        create_local_df(spark, branches, BRANCH_SCHEMA) if branches else None,
        **options,
    )
    nodes_df = trie.with_end_digests()
    assert_plan_scales(nodes_df)
    actual = nodes_df.collect()
    expected = made_up.to_sorted_tuples(brute_force_trie(turns, branches))
    assert (
        made_up.to_sorted_tuples([row[name] for name in COLUMNS] for row in actual)
        == expected
    )
    turns_by_conv = group_turns_by_conversation(turns)
    paths = reconstruct_conversations(turns, branches)
    for row in actual:
        assert (
            not row.depth
            or turns_by_conv[row.source_conv_id][row.source_position - 1]
            == paths[row.conv_id][row.depth - 1]
        )
    return trie


def test_branched_conversations_match_brute_force(spark):
    turns, branches = random_conversations(0)
    trie = assert_matches_brute_force_trie(spark, turns, branches)
    paths = reconstruct_conversations(turns, branches)
    assert {
        row.member_id: paths[row.conv_id][: row.depth] for row in trie.ends.collect()
    } == paths


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_small_span_and_chunk_sizes_do_not_change_results(
    spark, monkeypatch, broadcast_rows
):
    for name, value in {
        "SPAN_TURNS": 2,
        "IDS_PER_PIECE": 4,
        "MAX_BROADCAST_ROWS": broadcast_rows,
    }.items():
        monkeypatch.setattr(prefix_trie, name, value)
    assert_matches_brute_force_trie(spark, *random_conversations(1))


def test_hash_collisions_are_detected_and_trigger_retry(spark, monkeypatch):
    lanes_tried = []
    original_grouped = prefix_trie._grouped
    monkeypatch.setattr(sequence_hashes, "PRIME", 31)
    monkeypatch.setattr(
        prefix_trie,
        "_grouped",
        lambda df, lanes: lanes_tried.append(lanes) or original_grouped(df, lanes),
    )
    assert_matches_brute_force_trie(spark, *random_conversations(2, count=20), lanes=1)
    assert len(lanes_tried) > 1


def test_edge_case_turns_match_brute_force(spark):
    turns = [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate(
            [*made_up.EDGE_CASE_TEXTS, "y" * 70_000, "y" * 70_001]
        )
    ]
    turns += [
        (20, None, None, "ab"),
        (21, 7, "", "ab"),
        (22, 0, "a", "b"),
        (23, 0, "ab", None),
        (None, 0, "user", "x"),
    ]
    turns += [(30, 1, "user", "x")] * 2 + [
        (31, 2**63 - 1, "user", "x"),
        (31, -(2**63), "user", "x"),
    ]
    assert_matches_brute_force_trie(spark, turns, [])


def test_conflicting_branches_resolve_to_shortest_prefix(spark):
    turns = [
        (conv_id, turn, "user", f"{conv_id}.{turn}")
        for conv_id in range(3)
        for turn in range(3)
    ]
    branches = [(2, 0, 2), (2, 1, 1), (2, 1, 1), (2, 0, None), (1, 0, -1), (None, 0, 1)]
    trie = build_trie(
        create_local_df(spark, turns, SCHEMAS["conversations"]),
        create_local_df(spark, branches, BRANCH_SCHEMA),
    )
    actual = trie.with_end_digests().select(COLUMNS).collect()
    assert made_up.to_sorted_tuples(actual) == made_up.to_sorted_tuples(
        brute_force_trie(turns, [(2, 1, 1)])
    )


def test_empty_table_has_no_nodes_and_empty_conversation_ends_at_root(spark):
    assert_matches_brute_force_trie(spark, [], [])
    trie = assert_matches_brute_force_trie(spark, [(4, 0, "user", "gone")], [(4, 0, 1)])
    assert trie.ends.collect() == [(4, 0, 4)]
