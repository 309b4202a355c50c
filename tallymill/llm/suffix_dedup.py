"""Exact substring deduplication (Lee et al. 2022) using a distributed suffix sort.

Suffixes are shuffled in runs (see ``suffix_runs``) and range-partitioned on their leading bytes using sampled range
bounds. Each bucket is sorted with multikey quicksort, and adjacent entries are compared byte for byte. A passage
frequent enough to fill several buckets yields as many bounds and is spread across those buckets, which limits skew.

Matches across bucket boundaries can only involve windows that share their leading bytes with a range bound. A second
pass partitions and sorts those windows by the text on their other side. A window that matches a bound in both passes
is fully determined by the two bounds, so few remain and they are compared directly.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
)

from tallymill.execution import ScratchTable, materialize, get_parallelism
from tallymill.llm import spans
from tallymill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    doc_id,
    key,
    repartition_small_corpus,
    text_or_empty,
)
from tallymill.llm.suffix_runs import AHEAD, BEHIND, HASH_MULTIPLIER, RunLayout
from tallymill.operators.joins import union_all

MIN_BYTES = 400
MAX_MIN_BYTES = 1 << 12

RUNS_PER_SAMPLE = 1536
SAMPLES_PER_BUCKET = 32
MAX_BUCKETS = 1 << 19
BUFFER_RUNS = 1 << 15

RunReader = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def _hash_run_positions(runs: np.ndarray, side: int) -> np.ndarray:
    """Hash each run's position to a pseudo-random number that is deterministic across task retries."""
    hashes = np.full(len(runs), side + 1, np.uint64)
    for name in (*KEY, "anchor"):
        hashes = (hashes ^ runs[name].view(np.uint64)) * np.uint64(HASH_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
    return (hashes * np.uint64(HASH_MULTIPLIER) >> np.uint64(16)).view(np.int64)


def _buffer_runs(
    batches: Iterable[pa.RecordBatch], read: RunReader
) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for runs in (runs for batch in batches for runs in read(batch)):
        buffer.append(runs)
        size += len(runs)
        if size >= BUFFER_RUNS:
            combined = np.concatenate(buffer)
            buffer = []
            size = 0
            yield combined
    if buffer:
        yield np.concatenate(buffer)


def _sample_range_bounds(
    source: DataFrame, read: RunReader, layout: RunLayout, side: int
) -> np.ndarray:
    """Pick up to about ``MAX_BUCKETS`` evenly spaced range bounds from a sample of all runs, sorted on the cluster."""
    runs_per_sample = RUNS_PER_SAMPLE

    def sample_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _buffer_runs(batches, read):
            hashes = _hash_run_positions(runs, side)
            sampled_rows = np.flatnonzero(hashes % runs_per_sample == 0)
            sort_keys = pa.array(
                [text.tobytes() for text in runs["text"][sampled_rows, side]],
                pa.binary(),
            )
            yield pa.record_batch({"string": sort_keys, "draw": hashes[sampled_rows]})

    sample = ScratchTable(source.mapInArrow(sample_runs, "string binary, draw bigint"))
    size = sample.rows.count()
    step = max(
        min(SAMPLES_PER_BUCKET, size // get_parallelism(source.sparkSession)),
        size // MAX_BUCKETS + 1,
    )
    bounds_df = sample.rows.orderBy("string", "draw").filter(
        monotonically_increasing_id() % step == step - 1
    )
    bounds = sorted(bounds_df.toArrow()["string"].to_pylist())
    sample.release()
    return np.frombuffer(b"".join(bounds), np.uint8).reshape(-1, layout.width)


def _sort_and_compare(
    source: DataFrame, read: RunReader, layout: RunLayout, side: int
) -> tuple[DataFrame, DataFrame]:
    """Sort runs by one side. Return repeated spans within buckets, and packed runs that straddle bucket boundaries."""
    range_bounds = _sample_range_bounds(source, read, layout, side)
    n_buckets = len(range_bounds) + 1
    key_dtype = f"S{layout.width}"
    broadcast_bounds = source.sparkSession.sparkContext.broadcast(range_bounds)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = broadcast_bounds.value.view(key_dtype)[:, 0]
        for runs in _buffer_runs(batches, read):
            sort_keys = runs["text"][:, side].copy().view(key_dtype)[:, 0]
            first = np.searchsorted(bounds, sort_keys, "left")
            last = np.searchsorted(bounds, sort_keys, "right")
            bucket_ids = first + _hash_run_positions(runs, side) % (last - first + 1)
            order = np.argsort(bucket_ids)
            buckets, starts = np.unique(bucket_ids[order], return_index=True)
            blocks = [
                layout.pack(runs.take(rows)) for rows in np.split(order, starts[1:])
            ]
            yield pa.record_batch({"bucket": buckets.astype(np.int32), "block": blocks})

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        bucket = batches[0]["bucket"][0].as_py()
        runs = layout.unpack(block for batch in batches for block in batch["block"])
        repeats = layout.repeated(runs, side)
        yield pa.record_batch(
            repeats | {"block": pa.nulls(len(repeats["end"]), pa.binary())}
        )
        if len(
            straddling := layout.straddling(
                runs, side, broadcast_bounds.value[max(bucket - 1, 0) : bucket + 1]
            )
        ):
            yield pa.record_batch(
                dict.fromkeys(repeats, pa.nulls(1, pa.int64()))
                | {"block": [layout.pack(straddling)]}
            )

    buckets = source.mapInArrow(
        assign_buckets, "bucket int, block binary"
    ).repartitionById(n_buckets, "bucket")
    results = materialize(
        buckets.mapInArrow(
            find_repeats, f"{KEY_SCHEMA}, start bigint, end bigint, block binary"
        )
    )
    return (
        results.filter(isnull("block")).drop("block"),
        results.select("block").dropna(),
    )


def _find_repeats_by_grouping(blocks: DataFrame, layout: RunLayout) -> DataFrame:
    """Find the spans of repeated windows by grouping on the window bytes. Intended for a small number of runs."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch["block"]):
            yield pa.record_batch(layout.passages(layout.unpack([block])))

    passages = blocks.mapInArrow(
        extract_passages, f"{KEY_SCHEMA}, start bigint, passage binary"
    )
    exploded = passages.withColumn(
        "shift", explode(sequence(lit(0), length("passage") - layout.length))
    )
    start = col("start") + col("shift")
    window = substring("passage", col("shift") + 1, layout.length)
    windows = exploded.select(
        *KEY,
        start.alias("start"),
        (start + layout.length).alias("end"),
        window.alias("bytes"),
    )
    with_counts = windows.withColumn(
        "copies", count("*").over(Window.partitionBy("bytes"))
    )
    return with_counts.filter("copies > 1").drop("bytes", "copies")


def _find_repeated_spans(texts: DataFrame, layout: RunLayout) -> DataFrame:
    """Return ``KEY``, ``start`` and ``end`` for possibly overlapping spans that cover all repeated windows."""

    def read_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (layout.unpack([block]) for block in batch["block"])

    eligible_texts = repartition_small_corpus(
        texts.filter(length("text") >= layout.length)
    )
    intra_bucket_spans, straddling = _sort_and_compare(
        eligible_texts, layout.cut, layout, AHEAD
    )
    cross_bucket_spans, straddling = _sort_and_compare(
        straddling, read_blocks, layout, BEHIND
    )
    return union_all(
        [
            intra_bucket_spans,
            cross_bucket_spans,
            _find_repeats_by_grouping(straddling, layout),
        ]
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Returns each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans, ``kept`` bytes (which may start or end
    mid-character) and cleaned ``text`` (complete characters only).

    All occurrences are removed, including overlapping ones, and substrings never cross document boundaries. Null
    text is treated as empty, and long texts are never truncated. Duplicate rows count as repeats, and IDs, including
    nulls, do not affect matching. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_MIN_BYTES}")
    texts = docs.select(doc_id(), *key(), text_or_empty().cast("binary").alias("text"))
    repeated_spans = _find_repeated_spans(texts.drop("doc_id"), RunLayout(min_bytes))
    # Use collect_set because duplicate rows emit the same spans under the same key.
    doc_spans = repeated_spans.groupBy(*KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    size = length("text").cast("bigint")
    df = texts.join(doc_spans, KEY, "left").withColumn(
        "rest", spans.complement(spans.spans_or_empty("spans"), size)
    )
    removed = spans.complement("rest", size)
    kept = spans.extract("text", "rest")
    cleaned = (
        spans.extract("text", spans.align_to_char_boundaries("text", "rest"))
        .cast("string")
        .alias("text")
    )
    return df.select(
        "doc_id",
        size.alias("n_bytes"),
        removed.alias("removed"),
        kept.alias("kept"),
        cleaned,
    )
