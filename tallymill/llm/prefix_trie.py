"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree-structured training batches.

Each turn is first reduced to a 128-bit digest and a word count, so no text is shuffled. A prefix's key is the XOR of
the hashes of its (depth, turn) pairs. XOR is associative, so even a very long conversation can be processed in blocks.
Prefixes are then deduplicated with partial aggregation, and :mod:`tallymill.llm.contraction` computes subtree sums.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    isnotnull,
    lit,
    octet_length,
    regexp_count,
    sha2,
    sort_array,
    substring,
    unhex,
    xxhash64,
)

from tallymill.execution import ScratchTable, materialize
from tallymill.llm.contraction import NODE_KEY, compute_subtree_sums
from tallymill.llm.documents import text_or_empty
from tallymill.operators.joins import salted_join
from tallymill.operators.ordering import with_position

# The high and low 64 bits of a prefix key. Both are 0 at the root.
KEY = ["key_high", "key_low"]

BLOCK_TURNS = 1 << 16
CHUNK_IDS = 1 << 10
BATCH_ROWS = 10_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_STEP_COLUMNS = ["step_high", "step_low"]


def _xor_aggregates(
    columns: list[str], names: list[str], window: Window | None = None
) -> list[Column]:
    aggs = [bit_xor(column) for column in columns]
    return [
        (agg if window is None else agg.over(window)).alias(name)
        for agg, name in zip(aggs, names)
    ]


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = coalesce("role", lit(""))
    text = text_or_empty()
    digest = unhex(
        sha2(concat_ws(":", octet_length(role), role, text), 256).substr(1, 32)
    ).alias("digest")
    n_words = regexp_count(text, lit(_WORD_PATTERN)).cast("bigint").alias("n_words")
    return turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("bigint"), "turn", digest, n_words
    )


def _build_steps(digests: DataFrame) -> DataFrame:
    """Return each turn with its ``depth`` and the hashes it contributes to the prefix key."""
    numbered = with_position(digests, ["turn", "digest"], ["conv_id"]).withColumn(
        "depth", col("position") + 1
    )
    hashes = (
        xxhash64("depth", substring("digest", start, 8)).alias(name)
        for start, name in zip((1, 9), _STEP_COLUMNS)
    )
    return numbered.select("conv_id", "depth", "n_words", *hashes)


def _compute_terminal_keys(steps: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    hashes = steps.select("conv_id", *_STEP_COLUMNS)
    if conv_ids is not None:
        hashes = hashes.union(
            conv_ids.selectExpr("bigint(conv_id) AS conv_id", "0L", "0L").dropna(
                subset="conv_id"
            )
        )
    return hashes.groupBy("conv_id").agg(*_xor_aggregates(_STEP_COLUMNS, KEY))


def _with_prefix_keys(steps: DataFrame) -> DataFrame:
    """Add the ``KEY`` of the prefix ending at each step."""
    with_block = steps.withColumn("block", expr(f"(depth - 1) div {BLOCK_TURNS}"))
    block_xors = with_block.groupBy("conv_id", "block").agg(
        count("*").alias("size"), *_xor_aggregates(_STEP_COLUMNS, _STEP_COLUMNS)
    )
    carry_cols = _xor_aggregates(
        _STEP_COLUMNS,
        [f"{name}_before" for name in KEY],
        Window.partitionBy("conv_id").orderBy("block"),
    )
    carry = block_xors.filter(col("size") == BLOCK_TURNS).select(
        "conv_id", expr("block + 1 AS block"), *carry_cols
    )
    running_xors = _xor_aggregates(
        _STEP_COLUMNS, KEY, Window.partitionBy("conv_id", "block").orderBy("depth")
    )
    joined = with_block.join(carry, ["conv_id", "block"], "left").select(
        "*", *running_xors
    )
    return joined.selectExpr(
        *steps.columns,
        *(f"{name} ^ coalesce({name}_before, 0) AS {name}" for name in KEY),
    )


def _aggregate_prefixes(steps: DataFrame, terminal_keys: DataFrame) -> DataFrame:
    group_cols = [*KEY, *_STEP_COLUMNS, "depth", "n_words"]
    aggs = [F.min("conv_id").alias("node"), count("*").alias("n_convs")]
    root = (
        terminal_keys.agg(*aggs)
        .filter("n_convs > 0")
        .withColumns(dict.fromkeys(group_cols, expr("0L")))
    )
    return _with_prefix_keys(steps).groupBy(*group_cols).agg(*aggs).unionByName(root)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the ``parent`` id, joining on the node's key XOR its last step. The root matches itself and gets null."""
    parent_keys = (
        f"{key} ^ {step} AS parent_{key}" for key, step in zip(KEY, _STEP_COLUMNS)
    )
    children = nodes.selectExpr(*NODE_KEY, *KEY, "n_words", "n_convs", *parent_keys)
    parents = nodes.selectExpr(
        "key_high AS parent_key_high", "key_low AS found_low", "node AS parent"
    )
    joined = salted_join(children, parents, "parent_key_high").filter(
        "parent_key_low = found_low"
    )
    return joined.selectExpr(
        *NODE_KEY, *KEY, "n_words", "n_convs", "if(depth > 0, parent, NULL) AS parent"
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to the ``KEY`` of its terminal node.

    Each node has a ``KEY``, ``depth``, ``parent_conv_id``, ``n_children`` and the ``n_words`` of its last turn. Its
    ``conv_id`` is the smallest id of the ``n_convs`` conversations sharing the prefix; that conversation's turn at
    ``depth`` holds the node's text. ``n_leaves`` and ``saved_tokens`` are summed over the subtree, including the node
    itself. ``saved_tokens`` counts the words saved by sharing, ``(n_convs - 1) * n_words`` per node.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ends_digest(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated conversation ids ending there.

        SHA-256 does not support partial aggregation, so ids are sorted and serialized in bounded chunks across the
        cluster. Only the streaming hash of a node's chunks runs in a single task.
        """

        def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def iter_digests() -> Iterator[tuple[int, int, str]]:
                rows = (
                    row for batch in batches for row in zip(*batch.to_pydict().values())
                )
                for key, chunks in groupby(rows, lambda row: row[:2]):
                    digest = hashlib.sha256(next(chunks)[-1])
                    for *_, chunk in chunks:
                        digest.update(b"," + chunk)
                    yield *key, digest.hexdigest()

            for batch_rows in batched(iter_digests(), BATCH_ROWS):
                yield pa.record_batch(
                    list(map(pa.array, zip(*batch_rows))), [*KEY, "ends_sha256"]
                )

        serialized_ids = (
            array_join(sort_array(collect_list("conv_id")), ",")
            .cast("binary")
            .alias("ids")
        )
        id_chunks = self.endings.groupBy(
            *KEY, expr(f"conv_id div {CHUNK_IDS} AS chunk_no")
        ).agg(serialized_ids)
        sorted_chunks = id_chunks.repartition(*KEY).sortWithinPartitions(
            *KEY, "chunk_no"
        )
        node_digests = sorted_chunks.mapInArrow(
            hash_chunks, "key_high bigint, key_low bigint, ends_sha256 string"
        )
        return self.nodes.join(node_digests, KEY, "left").fillna(
            hashlib.sha256().hexdigest(), ["ends_sha256"]
        )


def build(turns: DataFrame, conv_ids: DataFrame | None = None) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``. ``conv_ids`` can add conversations with no turns.

    Turns are ordered by ``turn`` (nulls first), with ties broken by digest. A null role or text is treated as empty,
    and text is never truncated. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, and
    other columns are ignored. If there are no conversations, the trie is empty and has no root.
    """
    digests = ScratchTable(_hash_turns(turns))
    steps = ScratchTable(_build_steps(digests.rows))
    digests.release()
    terminal_keys = materialize(_compute_terminal_keys(steps.rows, conv_ids))
    prefixes = ScratchTable(_aggregate_prefixes(steps.rows, terminal_keys))
    steps.release()
    linked_nodes = ScratchTable(_with_parents(prefixes.rows))
    prefixes.release()

    by_parent = linked_nodes.rows.groupBy(
        expr("parent AS node"), expr("depth - 1 AS depth")
    )
    child_counts = by_parent.agg(count("*").alias("n_children"))
    nodes = materialize(
        linked_nodes.rows.join(child_counts, NODE_KEY, "left").fillna(0, ["n_children"])
    )
    linked_nodes.release()
    node_metrics = nodes.selectExpr(
        "*",
        "int(n_children = 0) AS n_leaves",
        "(n_convs - 1) * n_words AS saved_tokens",
    )
    trie_nodes = nodes.join(
        compute_subtree_sums(node_metrics, ["n_leaves", "saved_tokens"]), NODE_KEY
    ).selectExpr(
        *(
            "node AS conv_id",
            "depth",
            "parent AS parent_conv_id",
            "n_convs",
            "n_children",
        ),
        *("n_leaves", "saved_tokens", "n_words", *KEY),
    )
    return PrefixTrie(trie_nodes, terminal_keys)
