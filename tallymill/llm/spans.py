"""Column expressions for spans: half-open byte ranges stored as ``struct<start, end>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    lit,
    octet_length,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallymill.functions.columns import ColumnOrName, as_column, let


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def spans_or_empty(spans: ColumnOrName) -> Column:
    """Return the spans, or an empty array if null."""
    return coalesce(spans, array().cast("array<struct<start: bigint, end: bigint>>"))


def complement(spans: ColumnOrName, size: Column) -> Column:
    """Return the sorted, maximal spans in ``[0, size)`` not covered by ``spans``. Input spans may overlap."""
    spans = as_column(spans)
    # With starts and ends sorted independently, there is a gap wherever the n-th end precedes the next start.
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("bigint"))
    gap_ends = array_append(sort_array(spans["start"]), size.cast("bigint"))
    return F.filter(
        zip_with(gap_starts, gap_ends, _span), lambda gap: gap["start"] < gap["end"]
    )


def align_to_char_boundaries(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Shrink each span to UTF-8 character boundaries, dropping spans that end up empty."""

    def align_spans(data: Column) -> Column:
        def align_offset(pos: Column, step: int) -> Column:
            is_trail = [
                data.substr(pos + n * step + 1, lit(1)).between(b"\x80", b"\xbf")
                for n in range(3)
            ]
            return pos + step * when(~is_trail[0], 0).when(~is_trail[1], 1).when(
                ~is_trail[2], 2
            ).otherwise(3)

        return transform(
            spans,
            lambda span: _span(
                align_offset(span["start"], 1), align_offset(span["end"], -1)
            ),
        )

    return F.filter(
        let(as_column(text).cast("binary"), align_spans),
        lambda span: span["start"] < span["end"],
    )


def line_breaks_to_keep(text: ColumnOrName, removed_spans: ColumnOrName) -> Column:
    """Return the spans of line breaks (LF or CRLF) inside ``removed_spans`` that end a line with retained content."""

    def find_breaks(data: Column) -> Column:
        def find_first_break(span: Column) -> Column:
            start = span["start"]
            size = span["end"] - span["start"]
            lf_pos = start + octet_length(
                substring_index(data.substr(start + 1, size).cast("string"), "\n", 1)
            )
            starts_mid_line = (start > 0) & (data.substr(start, lit(1)) != b"\n")
            newline = let(
                lf_pos,
                lambda pos: _span(
                    pos - (data.substr(pos, lit(1)) == b"\r").cast("int"), pos + 1
                ),
            )
            return when(starts_mid_line & (lf_pos < span["end"]), newline)

        return array_compact(transform(removed_spans, find_first_break))

    return let(as_column(text).cast("binary"), find_breaks)


def total_length(spans: ColumnOrName) -> Column:
    """Return the total length of the spans in bytes. Spans must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. The casts preserve the raw bytes, even if they are not valid UTF-8."""
    return array_join(parts.cast("array<string>"), "").cast("binary")


def extract(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract and concatenate the bytes of ``text`` covered by ``spans``."""

    def slice_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda span: data.substr(span["start"] + 1, span["end"] - span["start"]),
        )

    return concat_binary(let(as_column(text).cast("binary"), slice_spans))
