"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

A document is split into chunks only if it exceeds the sequence length. A cutting-stock plan is computed from the
histogram of chunk lengths, and chunks of each length fill the plan's slots in rank order. Ranks are computed in
balanced blocks, so even a length shared by a third of all chunks does not cause partition skew.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    rpad,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.execution import materialize
from tallymill.functions.columns import let
from tallymill.llm.cutting_stock import solve_cutting_stock
from tallymill.llm.spans import concat_binary
from tallymill.llm.tokens import ID_BYTES
from tallymill.operators.ordering import with_position

SEQUENCE_LENGTH = 4096
HISTOGRAM_BINS = 512


def cut(tokenized: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Split documents into chunks of ``sequence_length`` tokens, followed by any remainder.

    Returns ``doc_id``, ``doc_tokens``, ``start``, ``length`` and ``ids`` for each chunk. Rows are split independently,
    including duplicates. Rows with null or empty ``ids`` produce no chunks.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    docs = tokenized.select(
        "doc_id", "ids", expr(f"length(ids) div {ID_BYTES} AS doc_tokens")
    )
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(sequence_length))
    chunk_bytes = lit(ID_BYTES * sequence_length)
    slices = let(
        "ids",
        lambda ids: transform(
            starts, lambda start: ids.substr(ID_BYTES * start + 1, chunk_bytes)
        ),
    )
    chunks = docs.filter("doc_tokens > 0").select(
        "doc_id", "doc_tokens", posexplode(slices).alias("number", "ids")
    )
    start = f"bigint(number) * {sequence_length} AS start"
    length = f"length(ids) div {ID_BYTES} AS length"
    return chunks.selectExpr("doc_id", "doc_tokens", start, length, "ids")


def _build_slot_table(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> pa.Table:
    """Map each size to its rank range in each pattern, as (first rank, chunks per sequence, first sequence id)."""
    slots = [[] for _ in sizes]
    next_rank = np.zeros_like(demand)
    sequence_id = 0
    for pattern, n_sequences in solve_cutting_stock(sizes, demand, capacity):
        for size_idx in np.flatnonzero(pattern):
            slots[size_idx].append(
                (next_rank[size_idx], pattern[size_idx], sequence_id)
            )
        next_rank = next_rank + n_sequences * pattern
        sequence_id = sequence_id + n_sequences
    slot_type = pa.struct(
        [
            (name, pa.int64())
            for name in ("first_rank", "per_sequence", "first_sequence")
        ]
    )
    return pa.table({"size": sizes, "slots": pa.array(slots, pa.list_(slot_type))})


def assign_to_sequences(
    chunks: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Requires ``doc_id``, ``start`` and ``length``. Other columns are preserved, except that an existing
    ``sequence_id`` or ``offset`` is overwritten. Lengths are rounded up to at most ``bins`` sizes, which bounds the
    plan's size and costs half a bin of padding per chunk on average. Chunks of the same size are ranked by ``doc_id``
    (nulls first), then ``start``. Duplicate rows are assigned separately, and an empty input gives an empty result.
    """
    bin_width = -(-sequence_length // bins)
    capacity = sequence_length // bin_width
    length = col("length")
    size = when(
        length.between(1, sequence_length),
        least(ceil(length / bin_width), lit(capacity)),
    )
    keys = (
        size.alias("size"),
        "doc_id",
        "start",
        "length",
        monotonically_increasing_id().alias("row"),
    )
    keyed_chunks = materialize(chunks.select(*keys, struct("*").alias("piece")))
    sizes, demand = keyed_chunks.groupBy("size").count().toArrow().sort_by("size")
    if sizes.null_count:
        raise ValueError(f"every length must lie between 1 and {sequence_length}")
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(sizes.to_numpy(), demand.to_numpy(), capacity)
    )

    # Compute assignments from the key columns alone, so the token ids are shuffled only once.
    ranked = with_position(
        keyed_chunks.drop("piece"), ["doc_id", "start", "row"], ["size"], "rank"
    )
    slot = expr("element_at(filter(slots, slot -> slot.first_rank <= rank), -1)")
    with_slot = ranked.join(broadcast(slots), "size").withColumn("slot", slot)
    with_sequence = with_slot.selectExpr(
        "*",
        "slot.first_sequence + (rank - slot.first_rank) div slot.per_sequence AS sequence",
    )
    end_offset = F.sum(length).over(
        Window.partitionBy("sequence").orderBy(desc("size"), "rank")
    )
    assignments = with_sequence.select(
        "row", "sequence", (end_offset - length).alias("offset")
    )
    chunk_struct = (
        col("piece")
        .withField("sequence_id", col("sequence"))
        .withField("offset", col("offset"))
    )
    return (
        keyed_chunks.join(assignments, "row")
        .select(chunk_struct.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into rows of ``sequence_id``, ``n_tokens``, ``doc_ids``, ``offsets`` and ``ids``.

    ``ids`` is padded to ``sequence_length``, unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    n_padded = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    ids = rpad(
        concat_binary(col("pieces.ids")),
        ID_BYTES * n_padded,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    metadata_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "n_tokens", *metadata_cols, ids.alias("ids"))
