"""Near-duplicate detection using SimHash (Charikar 2002) and a meet-in-the-middle Hamming distance search.

Two fingerprints within ``max_distance`` bits share a *variant* that is within half that distance (rounded up) of
both. Each distinct fingerprint is therefore expanded to its Hamming ball of that radius, and equal variants are
matched in the same task.

Variants are partitioned by a routing key (``route``), computed by XOR-folding their bits. XOR-folding is linear, so
the 2,081 variants within two bits map to only a few dozen keys. Each fingerprint is shuffled once per key, and its
variants are generated after the shuffle. The key depends on all 64 bits, which limits skew even for dense clusters
of near-duplicates.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from tallymill.execution import materialize, get_parallelism
from tallymill.llm.batches import split_batches_by_size
from tallymill.llm.components import find_connected_components, find_local_roots
from tallymill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    doc_id,
    key,
    repartition_small_corpus,
    text_or_empty,
)
from tallymill.operators.joins import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

MIN_ROUTE_BITS = 8
ROUTE_ROWS = 200_000
TASK_ROWS = 500_000
BATCH_SIZE = 1 << 16
PREFILTER_BITS = 22
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text: the bitwise majority of its shingles' XXH64 hashes, as a signed 64-bit integer.

    Only ASCII letters are lowercased, and tied bits are left unset. A text with fewer than ``shingle_words`` words
    is treated as a single shingle, and a text with no words hashes to 0.
    """
    if not (words := text.lower().split()):
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = sum(
        np.unpackbits(hashes[start : start + BATCH_SIZE].view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
        for start in range(0, len(hashes), BATCH_SIZE)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``KEY`` and the :func:`compute_simhash` of its full text (empty if null)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            fingerprints = [
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = repartition_small_corpus(
        docs.select(doc_id(), *key(), text_or_empty().cast("binary").alias("text"))
    )
    return texts.mapInArrow(
        add_fingerprints, f"doc_id bigint, {KEY_SCHEMA}, fingerprint bigint"
    )


def _routing_key(fingerprint: Column, key_bits: int) -> Column:
    parts = [shiftrightunsigned(fingerprint, shift) for shift in range(0, 64, key_bits)]
    return reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
        (1 << key_bits) - 1
    )


def _build_hamming_ball(radius: int, key_bits: int) -> dict[int, np.ndarray]:
    """Return all masks with up to ``radius`` bits set, grouped by their XOR delta to the routing key (``turn``)."""
    masks = defaultdict(list)
    for flipped in (
        flipped
        for size in range(radius + 1)
        for flipped in combinations(range(64), size)
    ):
        delta = reduce(int.__xor__, (1 << bit % key_bits for bit in flipped), 0)
        masks[delta].append(sum(1 << bit for bit in flipped))
    return {delta: np.array(values, np.uint64) for delta, values in masks.items()}


def _iter_variants(
    hashes: np.ndarray, deltas: np.ndarray, ball: dict
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices, each with a matrix of those rows' variants for the current routing key."""
    for delta, masks in ball.items():
        rows = np.flatnonzero(deltas == delta)
        batch_rows = BATCH_SIZE // len(masks) + 1
        for start in range(0, len(rows), batch_rows):
            yield rows[start : start + batch_rows], hashes[
                rows[start : start + batch_rows], None
            ] ^ masks


def _find_collisions(
    hashes: np.ndarray, deltas: np.ndarray, inner: dict, outer: dict
) -> Iterator[np.ndarray]:
    """Yield batches of distinct row pairs that share a variant.

    A fingerprint within the inner radius of a variant is a near-duplicate of every other fingerprint with that
    variant. Pairing each with one such representative gives the same connected components as emitting all pairs.
    """
    if not (batches := list(_iter_variants(hashes, deltas, inner))):
        return
    inner_variants, first = np.unique(
        np.concatenate([variants.ravel() for _, variants in batches]), return_index=True
    )
    representatives = np.concatenate(
        [np.repeat(rows, variants.shape[1]) for rows, variants in batches]
    )[first]

    def hash_to_slots(variants: np.ndarray) -> np.ndarray:
        return (
            variants * np.uint64(HASH_MULTIPLIER) >> np.uint64(64 - PREFILTER_BITS)
        ).view(np.int64)

    prefilter = np.zeros(1 << PREFILTER_BITS, bool)
    prefilter[hash_to_slots(inner_variants)] = True
    for rows, variants in _iter_variants(hashes, deltas, outer):
        candidates = np.flatnonzero(prefilter.take(hash_to_slots(variants.ravel())))
        pos = np.searchsorted(inner_variants, variants.take(candidates)) % len(
            inner_variants
        )
        matched = inner_variants[pos] == variants.take(candidates)
        pairs = np.unique(
            rows[candidates[matched] // variants.shape[1]] * len(hashes)
            + representatives[pos[matched]]
        )
        yield np.stack(np.divmod(pairs, len(hashes)))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance`` bits.

    The input must be unique on ``fingerprint``. Within each routing key, verified pairs are reduced to at most one
    edge per fingerprint.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must lie between 0 and 6")
    n_fingerprints = fingerprints.count()
    key_bits = MIN_ROUTE_BITS
    while (
        n_fingerprints
        * len(outer := _build_hamming_ball((max_distance + 1) // 2, key_bits))
        > ROUTE_ROWS << key_bits
    ):
        key_bits += 1
    inner = _build_hamming_ball(max_distance // 2, key_bits)

    def build_edges(group: pa.Table) -> pa.Table:
        signed = group["fingerprint"].to_numpy()
        deltas = group["turn"].to_numpy()
        hashes = signed.view(np.uint64)
        roots = np.arange(len(group))
        for left, right in _find_collisions(hashes, deltas, inner, outer):
            to_merge = (
                np.bitwise_count(hashes[left] ^ hashes[right]) <= max_distance
            ) & (roots[left] != roots[right])
            if to_merge.any():
                roots = find_local_roots(
                    len(roots), roots[left[to_merge]], roots[right[to_merge]]
                )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"left": signed[non_roots], "right": signed[roots[non_roots]]})

    exploded = fingerprints.select(
        "fingerprint", explode(lit(list(outer))).alias("turn")
    )
    routed = exploded.withColumn(
        "route", _routing_key(col("fingerprint"), key_bits).bitwiseXOR(col("turn"))
    )
    # Spark's size estimate ignores the explode, so derive the partition count from the row count.
    n_tasks = max(
        get_parallelism(fingerprints.sparkSession),
        n_fingerprints * len(outer) // TASK_ROWS,
    )
    return (
        routed.repartition(n_tasks, "route")
        .groupBy("route")
        .applyInArrow(build_edges, "left bigint, right bigint")
    )


def _with_roots(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return the output of :func:`compute_fingerprints` with the ``root`` fingerprint of each row's component."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    roots = find_connected_components(
        find_spanning_edges(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    joined = salted_join(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Null texts and texts with no words get fingerprint 0 and are matched normally. Duplicate rows share a group.
    Rows with a null ID can still connect other rows, and ``component_id`` is null if every ID in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    with_roots = materialize(_with_roots(docs, shingle_words, max_distance).drop(*KEY))
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("size")
    )
    labelled = salted_join(with_roots, components.filter("size > 1"), "root", "left")
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, preserving all columns.

    The row with the smallest ID is kept, with nulls last. Ties are broken by text hash, and the choice among rows
    with the same ID and text is arbitrary.
    """
    with_roots = _with_roots(docs, shingle_words, max_distance)
    keys_to_keep = (
        with_roots.groupBy("root")
        .agg(F.min(struct(*KEY)).alias("winner"))
        .select("winner.*")
    )
    unique_docs = (
        docs.select(*key(), struct("*").alias("row"))
        .groupBy(*KEY)
        .agg(F.first("row").alias("row"))
    )
    return unique_docs.join(keys_to_keep, KEY).select("row.*")
