"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al. 2012).

Pivots partition the vectors into cells by direction. Each data cell is summarized by the few members that score
highest against its pivot, and these summaries give each query a lower bound on its k-th best score. Each cell of
normalized queries thus has a minimum *threshold* and a maximum *angle* from its pivot. A data row with norm r, at
angle a from that pivot, scores at most r cos(a - angle) against any query in the cell (Ram and Gray 2012), and is
pruned if that is below the threshold. Pruning efficiency depends on how clustered the directions are; results are exact.

Each task joins one query block with one shard of its candidate rows, both of bounded size. Small cells share a block
and large cells are split across several, so duplicate vectors do not cause partition skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    exists,
    expr,
    floor,
    forall,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    transform,
    when,
    xxhash64,
)

from tallymill.execution import materialize, get_parallelism
from tallymill.functions.columns import ColumnOrName
from tallymill.functions.numeric import is_finite
from tallymill.llm.batches import to_list_array, lengths_to_offsets, concat_ranges
from tallymill.operators.ranking import top_k_per_group

MAX_PIVOTS = 4096
SUMMARY_VALUES = 1 << 22
BLOCK_VALUES = 1 << 22
SHARD_VALUES = 1 << 22
CELLS_PER_BATCH = 1 << 21

# Well above the floating-point error of a cosine or an angle.
TOLERANCE = 1e-6
INT64_MAX = 2**63 - 1


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component in double precision. Non-finite components become null.

    Raises an error if the vector is finite and a quantized component overflows 64 bits.
    """

    def checked_floor(x: Column) -> Column:
        overflow_error = when(
            forall(vector, is_finite),
            raise_error("a quantized component exceeds 64 bits"),
        )
        return when(F.abs(x) < 2.0**63, floor(x)).otherwise(overflow_error)

    return transform(
        transform(vector, lambda x: x.cast("double") * scale), checked_floor
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    max_rows = CELLS_PER_BATCH // width + 1
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _to_matrix(rows: pa.RecordBatch | pa.Table, n_dims: int) -> np.ndarray:
    vectors = (
        pa.chunked_array([rows["vector"]])
        if isinstance(rows, pa.RecordBatch)
        else rows["vector"]
    )
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(rows), n_dims), np.int64)
    flat_idx = concat_ranges(
        np.arange(len(rows)) * n_dims, vectors.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_idx] = vectors.flatten().to_numpy()
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale integer vectors to unit length. Zero vectors stay zero."""
    return matrix / np.maximum(_row_norms(matrix), 1)


@dataclass(frozen=True)
class _QueryGroups:
    """The pivot, maximum angle and minimum threshold of each non-empty query cell."""

    pivots: np.ndarray
    angles: np.ndarray
    thresholds: np.ndarray

    def need(
        self, directions: np.ndarray, norms: np.ndarray, groups: slice = slice(None)
    ) -> np.ndarray:
        """Return a (data row, group) mask marking rows that could be in the top k of any query in the group."""
        min_angles = (
            np.arccos((directions @ self.pivots[groups].T).clip(-1, 1))
            - self.angles[groups]
        )
        return (
            norms * (np.cos(min_angles.clip(min=0)) + TOLERANCE)
            >= self.thresholds[groups]
        )


def _prepare_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the valid rows with unique row ids, and return them with their count and maximum dimension."""
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    df = df.filter(isnotnull("vec_id") & ~exists("vector", isnull))
    df = materialize(df.withColumn("row", monotonically_increasing_id()))
    count, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return df, count, n_dims or 1


def _summarize_cells(data: DataFrame, pivots: np.ndarray, size: int) -> np.ndarray:
    """Return the ``size`` vectors in each cell that score highest against its pivot."""

    def select_top_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max(pivots.shape)):
            scores = _to_matrix(batch, pivots.shape[1]) @ pivots.T
            cell = scores.argmax(axis=1)
            score = scores.max(axis=1)
            order = np.lexsort([-score, cell])
            top = order[
                np.arange(len(order)) - np.searchsorted(cell[order], cell[order]) < size
            ]
            yield pa.record_batch(
                {
                    "cell": cell[top],
                    "score": score[top],
                    "vector": batch["vector"].take(top),
                }
            )

    members = data.mapInArrow(
        select_top_members, "cell bigint, score double, vector array<bigint>"
    )
    return _to_matrix(
        top_k_per_group(members, ["cell"], [desc("score")], size).toArrow(),
        pivots.shape[1],
    )


def _assign_query_cells(
    queries: DataFrame, pivots: np.ndarray, known: np.ndarray, k: int
) -> DataFrame:
    """Add each query's ``cell``, ``angle`` from the pivot, and a score ``threshold`` met by k ``known`` vectors."""
    known, margins = known.astype(float), TOLERANCE * _row_norms(known).T

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, max(known.shape)):
            directions = _normalise_rows(_to_matrix(batch, pivots.shape[1]))
            cosines = directions @ pivots.T
            threshold = np.full(len(batch), -np.inf)
            if len(known) >= k:
                threshold = np.partition(directions @ known.T - margins, -k)[:, -k]
            new_columns = [
                cosines.argmax(axis=1),
                np.arccos(cosines.max(axis=1).clip(-1, 1)),
                threshold,
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "cell", "angle", "threshold"],
            )

    schema = "vec_id bigint, vector array<bigint>, row bigint, cell bigint, angle double, threshold double"
    return queries.mapInArrow(assign_cells, schema)


def _scores(queries: np.ndarray, candidates: np.ndarray, bound: float) -> np.ndarray:
    """Compute exact inner products, given a ``bound`` on their magnitude. Overflows saturate at +/- ``INT64_MAX``."""
    if bound < 2.0**52:
        return queries.astype(float) @ candidates.astype(float).T
    if bound < 2.0**62:
        return queries @ candidates.T
    return (
        (queries.astype(object) @ candidates.astype(object).T)
        .clip(-INT64_MAX, INT64_MAX)
        .astype(np.int64)
    )


def _blocks(counts: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack cells into blocks by query count. Return each cell's first block and the number of blocks it spans."""
    first_blocks = []
    spans = -(-counts // block_rows)
    n_blocks = 0
    free_rows = 0
    for count, span in zip(counts.tolist(), spans.tolist()):
        if count > free_rows:
            n_blocks, free_rows = n_blocks + span, block_rows
        first_blocks.append(n_blocks - span)
        free_rows -= count
    return np.array(first_blocks), spans


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k highest scores in each row, breaking ties by lowest column index."""
    cutoff = (
        np.partition(scores, -k)[:, [-k]]
        if scores.shape[1] > k
        else scores.min(axis=1, keepdims=True)
    )
    higher, tied = scores > cutoff, scores == cutoff
    return higher | (
        tied
        & (
            np.cumsum(tied, axis=1, dtype=np.int32)
            <= k - higher.sum(axis=1, keepdims=True)
        )
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = False,
    n_scored: Accumulator | None = None,
) -> DataFrame:
    """Return up to k best inner product matches per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id.
    With ``skip_own``, the queries are rows of ``data`` and each query's self-match is excluded. Neither input is
    deduplicated. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped, and an empty
    input gives an empty result. Components may have any magnitude, but a returned score that overflows 64 bits
    raises an error. ``n_scored`` accumulates the number of pairs left to score after pruning.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark, search_k = data.sparkSession, k + skip_own
    (queries, n_queries, query_dims), (data, n_data, data_dims) = (
        _prepare_valid_vectors(queries),
        _prepare_valid_vectors(data),
    )
    if not n_queries or not n_data:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    n_dims = max(query_dims, data_dims)

    n_pivots = max(
        1, min(math.isqrt(n_data), MAX_PIVOTS, SUMMARY_VALUES // (search_k * n_dims))
    )
    sample = _to_matrix(data.orderBy(xxhash64("row")).limit(n_pivots).toArrow(), n_dims)
    # All-zero queries tie with every row, so nothing can be pruned. A zero pivot isolates them in their own cell.
    pivots = np.pad(_normalise_rows(np.unique(sample, axis=0)), ((1, 0), (0, 0)))
    assigned = materialize(
        _assign_query_cells(
            queries, pivots, _summarize_cells(data, pivots, search_k), search_k
        )
    )
    stats = (
        assigned.groupBy("cell")
        .agg(F.count("*"), F.max("angle"), F.min("threshold"))
        .toArrow()
        .sort_by("cell")
    )
    cells, counts, angles, thresholds = (column.to_numpy() for column in stats)
    first_blocks, spans = _blocks(counts, BLOCK_VALUES // n_dims + 1)
    groups = _QueryGroups(pivots[cells], angles, thresholds)
    n_blocks = int(first_blocks[-1] + spans[-1])
    n_shards = max(
        n_data * n_dims // SHARD_VALUES + 1, get_parallelism(spark) // n_blocks
    )

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids, starts = np.unique(first_blocks, return_index=True)
        for batch in _split_batches(batches, max(*groups.pivots.shape, n_blocks)):
            vectors = _to_matrix(batch, n_dims)
            mask = np.logical_or.reduceat(
                groups.need(_normalise_rows(vectors), _row_norms(vectors)),
                starts,
                axis=1,
            )
            targets = mask.nonzero()[1]
            blocks = to_list_array(
                concat_ranges(block_ids[targets], spans[starts][targets]),
                lengths_to_offsets(mask @ spans[starts]),
            )
            yield batch.append_column("blocks", blocks)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        results = [np.zeros((0, 5), np.int64)]
        query_vecs = _to_matrix(block, n_dims)
        data_vecs = _to_matrix(shard, n_dims)
        ids = shard["vec_id"].to_numpy()
        query_keys = np.column_stack([block["row"], block["vec_id"]])
        group_ids = np.searchsorted(cells, block["cell"])
        directions = _normalise_rows(data_vecs)
        norms = _row_norms(data_vecs)
        for group in np.unique(group_ids):
            if len(
                data_idx := np.flatnonzero(
                    groups.need(directions, norms, slice(group, group + 1))
                )
            ):
                members = np.flatnonzero(group_ids == group)
                candidates = data_vecs.take(data_idx, axis=0)
                bound = _row_norms(query_vecs[members]).max() * norms[data_idx].max()
                for rows in np.array_split(
                    members,
                    min(
                        len(members),
                        len(members) * len(data_idx) // CELLS_PER_BATCH + 1,
                    ),
                ):
                    scores = _scores(query_vecs[rows], candidates, bound)
                    row, col = _top_k_mask(scores, search_k).nonzero()
                    is_equal = (query_vecs[rows[row]] == candidates[col]).all(axis=1)
                    top_scores = scores[row, col].astype(np.int64)
                    results.append(
                        np.column_stack(
                            [
                                query_keys[rows[row]],
                                is_equal,
                                ids[data_idx[col]],
                                top_scores,
                            ]
                        )
                    )
                if n_scored is not None:
                    n_scored.add(len(members) * len(data_idx))
        return pa.table(
            list(np.concatenate(results).T.copy()),
            ["row", "query_id", "is_equal", "vec_id", "score"],
        )

    layout = spark.createDataFrame(
        pa.table({"cell": cells, "first_block": first_blocks, "span": spans})
    )
    query_blocks = assigned.join(broadcast(layout), "cell").selectExpr(
        "first_block + pmod(xxhash64(row), span) AS block",
        f"explode(sequence(0L, {n_shards - 1})) AS shard",
        *("row", "vec_id", "vector", "cell"),
    )
    routed = data.mapInArrow(
        route_to_blocks,
        "vec_id bigint, vector array<bigint>, row bigint, blocks array<bigint>",
    )
    data_shards = routed.selectExpr(
        "explode(blocks) AS block",
        f"pmod(xxhash64(row), {n_shards}) AS shard",
        "vec_id",
        "vector",
    )
    left, right = (
        df.repartition(n_blocks * n_shards, "block", "shard")
        for df in (query_blocks, data_shards)
    )
    cogrouped = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard"))
    matches = cogrouped.applyInArrow(
        search_shard,
        "row bigint, query_id bigint, is_equal bigint, vec_id bigint, score bigint",
    )
    return _merge_top_k(matches, k, skip_own)


def _merge_top_k(matches: DataFrame, k: int, skip_own: bool) -> DataFrame:
    """Merge per-shard results. Rows with a query's id and vector are identical, so any one can be its self-match."""
    top_matches = top_k_per_group(
        matches, ["row"], [desc("score"), "vec_id"], k + skip_own
    )
    is_self_match = expr("vec_id = query_id AND is_equal = 1") & lit(skip_own)
    self_rank = F.min(when(is_self_match, F.col("place")).otherwise(k + 1)).over(
        Window.partitionBy("row")
    )
    neighbours = top_matches.withColumn("own_place", self_rank).filter(
        "place != own_place"
    )
    score = f"if(abs(score) < {INT64_MAX}, score, raise_error('a score of query ' || query_id || ' exceeds 64 bits'))"
    return neighbours.selectExpr(
        "query_id",
        "place - int(place > own_place) AS rank",
        "vec_id",
        f"{score} AS score",
    )
