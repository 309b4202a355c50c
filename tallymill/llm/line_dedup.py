"""Deduplicate lines or paragraphs across the corpus, keeping the first occurrence.

Line-level matching misses a passage copied into the middle of an otherwise unique line. By default, sentences are
therefore hashed as a second unit type, and a byte is kept only if every unit containing it is kept.

Only digests and offsets are aggregated. Each digest is reduced to its earliest occurrence with map-side partial
aggregation, and documents are joined to the spans to keep rather than the spans to remove. A line that occurs a
billion times thus reduces to one row, and its digest is never used as a join key.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise, product

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    isnotnull,
    octet_length,
    sort_array,
    struct,
    when,
)

from tallymill.functions.columns import let
from tallymill.llm import spans
from tallymill.llm.batches import split_batches_by_size
from tallymill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    doc_id,
    key,
    repartition_small_corpus,
    text_or_empty,
)

UNITS = ("line", "sentence")
MIN_CHARS = 32
UNIT_BATCH_BYTES = 1 << 20

# Terminator pattern for each unit type. The terminator is removed along with its unit.
SEPARATORS = {
    "paragraph": r"\n(?:[ \t\r]*\n)+",
    "line": r"\n",
    "sentence": r"[.!?](?=\s)[^\S\n]*\n?|[\n。！？]",
}


def normalise(unit: str) -> str:
    """Normalise a unit for comparison by applying NFKC, case folding and collapsing whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def _iter_units(text: str, kind: str, min_chars: int) -> Iterator[tuple[int, int, str]]:
    """Yield each unit's byte span and normalised text. Short sentences merge with the next one on the same line."""
    start = end = 0
    pending = []
    for char_start, char_end in pairwise(
        [0, *(m.end() for m in re.finditer(SEPARATORS[kind], text)), len(text)]
    ):
        part = text[char_start:char_end]
        pending.append(normalised := normalise(part))
        end += len(part.encode(errors="surrogateescape"))
        if start < end and (
            kind != "sentence"
            or len(normalised) >= min_chars
            or "\n" in part
            or char_end == len(text)
        ):
            yield start, end, " ".join(pending)
            start, pending = end, []


def _hash_units(docs: DataFrame, kinds: Sequence[str], min_chars: int) -> DataFrame:
    """Return the byte span and 128-bit digest of every unit.

    Blank units and short sentences are hashed by document key and offset, so they never count as duplicates.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, UNIT_BATCH_BYTES):
            rows = []
            for (id_key, text_key, data), (kind_id, kind) in product(
                zip(*batch.to_pydict().values()), enumerate(kinds)
            ):
                min_length = min_chars if kind == "sentence" else 1
                for start, end, normalised in _iter_units(
                    data.decode(errors="surrogateescape"), kind, min_chars
                ):
                    dedup_key = (
                        normalised
                        if len(normalised) >= min_length
                        else f"\n{id_key} {text_key} {start}"
                    )
                    digest = xxhash.xxh3_128_digest(
                        dedup_key.encode(errors="surrogateescape"), kind_id
                    )
                    rows.append((id_key, text_key, start, end, kind_id, digest))
            if rows:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))),
                    [*KEY, "start", "end", "kind", "digest"],
                )

    texts = repartition_small_corpus(
        docs.select(*key(), text_or_empty().cast("binary").alias("text"))
    )
    return texts.mapInArrow(
        hash_batches,
        f"{KEY_SCHEMA}, start bigint, end bigint, kind bigint, digest binary",
    )


def _with_kept_spans(
    docs: DataFrame, units: Sequence[str], min_chars: int
) -> DataFrame:
    """Return each original ``row`` with its text ``size`` in bytes, ``kept`` spans and deduplicated ``text``."""
    if not units or not set(units) <= set(SEPARATORS) or min_chars < 1:
        raise ValueError(
            f"units must be some of {list(SEPARATORS)}, and min_chars at least 1"
        )
    earliest = F.min(struct(*KEY, "start", "end", "kind")).alias("earliest")
    first_occurrences = (
        _hash_units(docs, units, min_chars)
        .groupBy("digest")
        .agg(earliest)
        .select("earliest.*")
    )
    spans_by_kind = [
        collect_list(when(col("kind") == n, struct("start", "end")))
        for n in range(len(units))
    ]
    spans_by_doc = first_occurrences.groupBy(*KEY).agg(
        array(*spans_by_kind).alias("won")
    )
    keyed_docs = docs.select(
        *key(), struct("*").alias("row"), octet_length(text_or_empty()).alias("size")
    )
    removed = concat(
        *(
            spans.complement(spans.spans_or_empty(col("won")[n]), col("size"))
            for n in range(len(units))
        )
    )
    kept_text = when(
        isnotnull("row.text"), spans.extract("row.text", "kept").cast("string")
    )

    def with_line_breaks(kept_spans: Column) -> Column:
        line_breaks = spans.line_breaks_to_keep(
            "row.text", spans.complement(kept_spans, col("size"))
        )
        return sort_array(concat(kept_spans, line_breaks))

    kept_spans = let(spans.complement(removed, col("size")), with_line_breaks)
    return (
        keyed_docs.join(spans_by_doc, KEY, "left")
        .withColumn("kept", kept_spans)
        .withColumn("text", kept_text)
    )


def find_duplicate_units(
    docs: DataFrame, units: Sequence[str] = UNITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed`` byte count and ``removed`` spans.

    Spans refer to the original text. Units of the same type are compared after :func:`normalise`, and the first
    occurrence in the document with the smallest ID is kept. Null IDs sort last, and different texts with the same ID
    are ordered by hash. Rows with the same ID and text are treated as one document and all get the same result.

    Non-blank lines and paragraphs are compared regardless of length. Sentences shorter than ``min_chars`` can repeat
    by chance, so they are not deduplicated on their own. A line break is preserved unless its entire line is removed.
    Null and empty texts are unchanged, and long texts are never truncated. Other columns are ignored, and empty input
    returns no rows.
    """
    deduplicated = _with_kept_spans(docs.select(doc_id(), "text"), units, min_chars)
    report = deduplicated.select(
        "row.doc_id", "text", spans.complement("kept", col("size")).alias("removed")
    )
    return report.select(
        "doc_id", "text", spans.total_length("removed").alias("n_removed"), "removed"
    )


def drop_duplicate_units(
    docs: DataFrame, units: Sequence[str] = UNITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_duplicate_units`, preserving all rows and columns."""
    deduplicated = _with_kept_spans(docs, units, min_chars)
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
