"""Arrow and NumPy helpers for processing size-bounded text batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 12 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_segments = np.flatnonzero(np.diff(offsets))
    sums[nonempty_segments] = np.add.reduceat(
        values, offsets[nonempty_segments], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`texts_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def iter_slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of up to roughly ``target_bytes`` each. Individual texts are never split."""
    end_offsets = np.cumsum(np.diff(texts_to_buffers(texts)[1]) + 1)
    if len(end_offsets):
        bytes_per_slice = end_offsets[-1] // (end_offsets[-1] // target_bytes + 1) + 1
        split_indices = np.flatnonzero(np.diff(end_offsets // bytes_per_slice)) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *split_indices.tolist(), len(end_offsets)])
        )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column using :func:`iter_slices_by_size`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_size(batch["text"], target_bytes)
    )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so expensive operations run once per distinct word.

    Text ``i`` consists of the words ``distinct[numbers[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace. Null texts produce no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = cls.of(word_lists.flatten(), word_lists.offsets.to_numpy())
        empty_code = words.distinct.index("").as_py()
        if empty_code < 0:
            return words
        empty_positions = np.flatnonzero(words.numbers == empty_code)
        codes = np.delete(words.numbers, empty_positions)
        distinct = pa.concat_arrays(
            [words.distinct[:empty_code], words.distinct[empty_code + 1 :]]
        )
        return cls(
            distinct,
            codes - (codes > empty_code),
            words.offsets - np.searchsorted(empty_positions, words.offsets),
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        return segment_sums(values[self.numbers], self.offsets)

    def chained(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists for each text's words, given one list per distinct word."""
        gathered = lists.take(self.numbers)
        return to_list_array(gathered.values, gathered.offsets.to_numpy()[self.offsets])
