"""Tests for the prefix trie and tree contraction, compared with direct tree traversal. All turns are synthetic."""

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from tallymill.llm import contraction, jobs, prefix_trie
from tests.support import assert_rows, collect_rows, sql_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)

# For each tree shape, a function that returns the parent of any node other than node 0.
SHAPES = {
    "path": lambda node, rng: node - 1,
    "star": lambda node, rng: 0,
    "caterpillar": lambda node, rng: (node - 1) // 2 * 2,
    "forest": lambda node, rng: (
        None if node % 200 == 0 else max(node - rng.randint(1, 4), 0)
    ),
}


def reference_trie(conversations):
    """Yield the expected trie rows for a mapping of conversation IDs to lists of turns."""
    ids_by_prefix = defaultdict(list)
    n_children = Counter()
    n_leaves = Counter()
    saved_tokens = Counter()
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, parent = ids_by_prefix[prefix], prefix[:-1]
        n_leaves[prefix] += not n_children[prefix]
        if prefix:
            saved_tokens[prefix] += (len(ids) - 1) * len(prefix[-1][1].encode().split())
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[prefix]
            saved_tokens[parent] += saved_tokens[prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            n_children[prefix],
            n_leaves[prefix],
            saved_tokens[prefix],
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
        yield ids[0], len(prefix), ids_by_prefix[parent][0] if prefix else None, len(
            ids
        ), *stats


def group_conversations(rows):
    """Group rows into ordered turns by conversation ID, the input format of :func:`reference_trie`."""
    conversations = defaultdict(list)
    for _, _, role, text, conv_id in sorted(
        (t is not None, t or 0, r or "", x or "", c) for c, t, r, x in rows
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


@pytest.mark.parametrize("shape", SHAPES)
def test_subtree_sums_converge_in_logarithmic_rounds(frame, monkeypatch, shape):
    rng = random.Random(0)
    rounds = []
    choose_splices = contraction._choose_splices
    monkeypatch.setattr(
        contraction,
        "_choose_splices",
        lambda *args: rounds.append(0) or choose_splices(*args),
    )
    parents = [None, *(SHAPES[shape](node, rng) for node in range(1, 500))]
    depths = []
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    weights = [rng.choice([None, rng.randint(-99, 99)]) for _ in parents]
    sizes = [1] * 500
    totals = [weight or 0 for weight in weights]
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            sizes[parent], totals[parent] = (
                sizes[parent] + sizes[node],
                totals[parent] + totals[node],
            )
    nodes = frame(
        list(zip(range(500), depths, parents, weights)),
        "node int, depth int, parent int, weight int",
    )
    result = contraction.compute_subtree_sums(
        nodes.selectExpr("*", "1 AS own0"), ["weight", "own0"]
    )
    assert_rows(result, zip(range(500), depths, totals, sizes))
    assert len(rounds) <= 1.5 * math.log2(500)


def test_branching_and_multi_block_conversations(frame, monkeypatch, tiny_blocks):
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "CHUNK_IDS", 8)
    rng = random.Random(1)
    turns = [("user", "hello there"), ("bot", "hello there"), ("user", "a\tb\nc\xa0d")]
    conversations = {
        conv_id: rng.choices(turns, [8, 1, 1], k=rng.randint(1, 9))
        for conv_id in range(-30, 30)
    }
    conversations |= {conv_id: turns[:2] for conv_id in range(90, 130)} | {
        2**40: turns * 40,
        2**41: turns * 30,
    }
    rows = [
        (conv_id, 5 * n, *turn)
        for conv_id, conv_turns in conversations.items()
        for n, turn in enumerate(conv_turns)
    ]
    trie = prefix_trie.build(frame(rows, SCHEMA).repartition(3))
    assert_rows(trie.with_ends_digest().select(*COLUMNS), reference_trie(conversations))
    lengths = trie.endings.join(trie.nodes.drop("conv_id"), prefix_trie.KEY).select(
        "conv_id", "depth"
    )
    assert_rows(
        lengths,
        [(conv_id, len(conv_turns)) for conv_id, conv_turns in conversations.items()],
    )


def test_edge_case_rows(frame, prose):
    long_text = prose(50_000)
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (3, 0, "a", "b:c"),
    ]
    rows += [(4, 0, "a:b", "c"), (5, 0, "a", "b:c"), (5, 0, "a", "b:c")]
    turns = frame([*rows, (None, 0, "user", "lost")], SCHEMA).selectExpr(
        "*", "'x' AS depth", "'y' AS digest"
    )
    trie = prefix_trie.build(
        turns, conv_ids=frame([(9,), (9,), (1,), (None,)], "conv_id int")
    )
    assert_rows(
        trie.with_ends_digest().select(*COLUMNS),
        reference_trie(group_conversations(rows) | {9: []}),
    )


def test_turn_tie_breaking_is_consistent_across_conversations(frame):
    rows = [
        (1, 0, "user", "one"),
        (1, 0, "user", "two"),
        (2, 7, "user", "two"),
        (2, 7, "user", "one"),
    ]
    assert_rows(
        prefix_trie.build(frame(rows, SCHEMA)).nodes.select("depth", "n_convs"),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_job_matches_reference_trie(spark, small_dir):
    expected = reference_trie(
        group_conversations(sql_rows(small_dir, "FROM conversations"))
    )
    assert_rows(jobs.conversation_prefixes(spark, small_dir).select(*COLUMNS), expected)


def test_empty_input(frame):
    assert collect_rows(prefix_trie.build(frame([], SCHEMA)).with_ends_digest()) == []
