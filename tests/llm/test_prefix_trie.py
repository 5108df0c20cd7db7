"""The trie of conversations against a dictionary of all prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kithgraph.llm.digests import compute_id_list_digests
from kithgraph.llm.lcp_forest import ComponentRoot, merge_range
from kithgraph.llm.prefix_trie import build_prefix_trie, with_turns
from kithgraph.llm.queries import build_prefix_report
from tests.builders import rows, session_settings, table
from tests.llm.corpus import in_order, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def hash_ids(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def expected_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    totals, nodes = {}, []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        child_totals, ids = [totals[child] for child in children[node]], ids_by_prefix[
            node
        ]
        node_savings = (len(ids) - 1) * len(node[-1][1].encode().split()) if node else 0
        totals[node] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, node_savings + sum(savings for _, savings in child_totals)
        parent = min(ids_by_prefix[node[:-1]]) if node else None
        terminal_ids = [n for n in ids if len(conversations[n]) == len(node)]
        nodes.append(
            (
                min(ids),
                len(node),
                parent,
                len(ids),
                len(child_totals),
                *totals[node],
                hash_ids(terminal_ids),
            )
        )
        children[node[:-1]].add(node)
    return in_order(nodes)


def make_turns(spark, conversations):
    return table(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, index, *turn)
            for conv_id, turns in conversations.items()
            for index, turn in enumerate(turns)
        ],
    )


def generate_conversations():
    """Generate conversations keyed by ID.

    A third are duplicates, many share a prefix, some are empty, and some diverge only after a long common prefix.
    """
    rng = random.Random(0)
    sample_turns = [
        ("user", "hi"),
        ("user", "tell me more"),
        ("bot", "hi"),
        ("bot", ""),
        ("userh", "i"),
    ]
    long_prefix = rng.choices(sample_turns, k=40)
    conversations = [sample_turns[:3]] * 100 + [
        rng.choices(sample_turns, k=rng.randint(0, 6)) for _ in range(190)
    ]
    conversations += [
        long_prefix[:length] + rng.choices(sample_turns, k=rng.randint(0, 2))
        for length in (40, 40, 39, 27, 26, 9, 8, 3)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(conversations)), conversations))


@pytest.mark.parametrize(
    ("range_size", "segment_turns"), [(20_000, 1_024), (37, 9), (2, 3)]
)
def test_trie_matches_brute_force_for_any_range_and_segment_size(
    spark, everything_is_hot, range_size, segment_turns
):
    conversations = generate_conversations()
    ids = table(spark, "conv_id bigint", zip(conversations))
    trie = build_prefix_trie(
        make_turns(spark, conversations), ids, range_size, segment_turns
    )
    terminal_ids = defaultdict(list)
    for conv_id, *node in rows(trie.ends):
        terminal_ids[tuple(node)].append(conv_id)
    assert [
        (*node, hash_ids(terminal_ids[node[:2]])) for node in rows(trie.nodes)
    ] == expected_nodes(conversations)


def test_reconstructs_all_conversations_from_deduplicated_turns(
    spark, everything_is_hot
):
    edge_cases = {
        600: [(None, "word " * 100_000), ("bot", None)],
        601: [("user", "again")] * 50,
    }
    conversations = generate_conversations() | edge_cases
    turns = with_conflicting_columns(
        make_turns(spark, conversations | {None: [("user", "lost")]})
    )
    trie = build_prefix_trie(turns, table(spark, "conv_id bigint", zip(conversations)))
    node_rows = rows(
        with_turns(trie, turns), "conv_id", "depth", "parent_conv_id", "role", "text"
    )
    nodes = {node[:2]: node[2:] for node in node_rows}

    def reconstruct_turns(conv_id, depth):
        parent, role, text = nodes[conv_id, depth]
        return [*reconstruct_turns(parent, depth - 1), (role, text)] if depth else []

    expected = {
        conv_id: [(role or "", text or "") for role, text in conv_turns]
        for conv_id, conv_turns in conversations.items()
    }
    assert {
        conv_id: reconstruct_turns(*node) for conv_id, *node in rows(trie.ends)
    } == expected
    assert len(node_rows) == len(expected_nodes(expected)) and nodes[
        min(expected), 0
    ] == (None, None, None)


def test_with_turns_returns_no_rows_for_empty_input(spark):
    turns = table(spark, TURNS_SCHEMA, [])
    assert rows(with_turns(build_prefix_trie(turns), turns)) == []


def test_merge_range_forwards_bounded_number_of_components():
    rng = random.Random(0)
    edges = [(position, rng.choice([0, 1, 2, 2, 2, 3]), 0) for position in range(5_000)]
    merged = merge_range(
        [ComponentRoot(position, 3, 1, 0, 0, 0) for position in range(5_000)],
        edges,
        is_last=False,
    )
    assert sum(row[-1] is not None for row in merged) <= 2 * 4


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    turns = [
        (1, None, None, "a b"),
        (1, 5, "bot", None),
        (1, 5, "bot", None),
        (None, 0, "user", "lost"),
    ]
    turns += [(2, 0, "", "a b"), (2, 1, "bot", "")]
    turns += [
        (3, 7, "user", long_text),
        (4, -1, "user", long_text),
        (5, 0, "user", long_text + "."),
    ]
    turns += [
        (6, 0, "user", "x"),
        (6, 0, "user", "y"),
        (7, 3, "user", "y"),
        (7, 3, "user", "x"),
    ]
    first_turn = ("", "a b")
    empty_turn = ("bot", "")
    tied_turns = [("user", "x"), ("user", "y")]
    conversations = {
        1: [first_turn, empty_turn, empty_turn],
        2: [first_turn, empty_turn],
        6: tied_turns,
        7: tied_turns,
    }
    conversations |= {
        3: [("user", long_text)],
        4: [("user", long_text)],
        5: [("user", long_text + ".")],
    }
    assert rows(
        build_prefix_report(with_conflicting_columns(table(spark, TURNS_SCHEMA, turns)))
    ) == expected_nodes(conversations)


@pytest.mark.parametrize(
    "conversations", [{}, {7: []}, {3: [("user", "a b")] * 2, 2: [("user", "a b")] * 2}]
)
def test_report_handles_empty_root_only_and_unbranched_tries(spark, conversations):
    result = build_prefix_report(
        make_turns(spark, conversations),
        table(spark, "conv_id bigint", zip(conversations)),
    )
    assert rows(result) == expected_nodes(conversations)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 7 + ["string"]


def test_digest_accumulates_across_id_ranges_and_arrow_batches(spark):
    ids = [*random.Random(0).sample(range(-(10**5), 10**5), 3_000), 2**63 - 1, -(2**63)]
    members = table(
        spark,
        "node int, id bigint",
        [(1, n) for n in ids] + [(2, 5), (2, None), (None, 4)],
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = rows(compute_id_list_digests(members, ["node"], "id", "digest"))
    assert result == [(None, hash_ids([4])), (1, hash_ids(ids)), (2, hash_ids([5]))]
