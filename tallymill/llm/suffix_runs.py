"""Split texts into runs of suffixes, then sort and compare the runs within a bucket.

Only the first ``length`` bytes of a suffix, its *window*, are compared. Each window has an *anchor*: the start of its
``lead``-byte substring with the smallest hash (a minimizer, Roberts et al. 2004). Equal windows have their anchors
at the same offset. Consecutive windows usually share an anchor and are shuffled as a single *run*, which stores the
text in two directions: ``AHEAD``, the suffix at the anchor, and ``BEHIND``, the text read backwards from the end of
the minimizer. A window that extends r bytes in one direction (its *reach*) extends ``length + lead - r`` in the
other, and two windows are equal if and only if their runs match that far in both directions. Every window belongs
to one run, so none is missed.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from tallymill.llm.batches import texts_to_buffers, concat_ranges

AHEAD, BEHIND = 0, 1

MAX_LEAD = 32
CHUNK_WINDOWS = 1 << 15
POSITION_BITS = 24
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick 1997), using 8-byte keys.

    Each unsorted range is partitioned three ways around a pivot key at the range's depth, and only the equal
    partition advances to the next key. Each step is vectorized across all unsorted ranges.
    """
    keys = strings.view(">u8").T.astype(np.uint64, order="C")
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(strings)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < len(keys))).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        rows, range_ids = order[concat_ranges(starts, sizes)], np.repeat(
            np.arange(len(sizes)), sizes
        )
        key = keys[depths[range_ids], rows]
        pivot = keys[depths, order[starts + rng.integers(sizes)]][range_ids]
        partition = (key >= pivot).astype(np.uint8) + (key > pivot)
        counts = (
            np.bincount(3 * range_ids + partition, minlength=3 * len(sizes))
            .reshape(-1, 3)
            .T
        )
        starts = (starts + counts.cumsum(axis=0) - counts).ravel()
        sizes = counts.ravel()
        depths = np.concatenate([depths, depths + 1, depths])
        order[concat_ranges(starts, sizes)] = np.concatenate(
            [rows[partition == i] for i in range(3)]
        )
    return order


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise longest common prefix (LCP) lengths of two byte matrices."""
    mismatches = left != right
    return np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), mismatches.shape[1]
    )


def _neighbour_prefix_lengths(
    sorted_strings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted string's LCP length with its predecessor, and its maximum LCP length with any other."""
    lcp = np.concatenate(
        [[0], common_prefix_lengths(sorted_strings[1:], sorted_strings[:-1]), [0]]
    )
    return (
        lcp[: len(sorted_strings)],
        np.maximum(lcp[:-1], lcp[1:])[: len(sorted_strings)],
    )


class RunLayout:
    """The record layout of runs for a given window length, with operations on arrays of runs."""

    def __init__(self, length: int):
        self.length = length
        self.width = -(-length // 8) * 8
        self.lead = min(MAX_LEAD, 1 << (max(length // 2, 1).bit_length() - 1))
        location_fields = [
            (name, np.int64) for name in ("id_key", "text_key", "anchor", "known_end")
        ]
        self.dtype = np.dtype(
            [
                *location_fields,
                ("reach", np.int32, 2),
                ("text", np.uint8, (2, self.width)),
            ]
        )

    def pack(self, runs: np.ndarray) -> bytes:
        """Serialize runs into one compressed block."""
        return zstandard.compress(runs.tobytes(), 1)

    def unpack(self, blocks: Iterable[pa.BinaryScalar]) -> np.ndarray:
        """Deserialize compressed blocks into one array of runs."""
        data = bytearray()
        for block in blocks:
            data += zstandard.decompress(block.as_py())
        return np.frombuffer(data, self.dtype)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of each window in ``data``. Hashes and sliding minima double their span at each step."""
        hashes = (data + np.uint64(1)) * np.uint64(HASH_MULTIPLIER)
        span = 1
        while span < self.lead:
            left = hashes[:-span]
            hashes = (left ^ (left >> np.uint64(29))) * np.uint64(
                HASH_MULTIPLIER
            ) + hashes[span:]
            span = 2 * span
        position_mask = np.uint64((1 << POSITION_BITS) - 1)
        minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, self.length - self.lead + 1 - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return (minima & position_mask).view(np.int64)

    def _trim(self, runs: np.ndarray) -> None:
        """Zero the text beyond each run's reach, in place."""
        runs["text"] *= (
            np.arange(self.width, dtype=np.int32) < runs["reach"][:, :, None]
        )

    def _contents(self, runs: np.ndarray) -> np.ndarray:
        """Return each run's reach and text as a single comparison key."""
        raw = runs.view(np.uint8).reshape(len(runs), self.dtype.itemsize)[
            :, self.dtype.fields["reach"][1] :
        ]
        return raw.view(f"V{raw.shape[1]}")[:, 0]

    def _fold_streaks(self, runs: np.ndarray) -> np.ndarray:
        """Collapse consecutive duplicate runs, which periodic text produces, recording their end in ``known_end``."""
        contents = self._contents(runs)
        anchors = runs["anchor"]
        same_text = (
            (np.diff(runs["id_key"]) == 0)
            & (np.diff(runs["text_key"]) == 0)
            & (np.diff(anchors) > 0)
        )
        first = np.flatnonzero(
            np.append(True, ~same_text | (contents[1:] != contents[:-1]))
        )
        last = np.append(first[1:], len(runs)) - 1
        runs["known_end"][first] = np.where(
            last > first, anchors[last] + runs["reach"][last, AHEAD], 0
        )
        return runs.take(first)

    def cut(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the runs of a batch of keyed texts in chunks of bounded size, regardless of text length."""
        data, offsets = texts_to_buffers(batch["text"])
        for base in range(0, len(data) - self.length + 1, CHUNK_WINDOWS):
            chunk = data[base : base + CHUNK_WINDOWS + self.length - 1]
            anchors = self._anchors(chunk)
            is_run_start = np.append(True, anchors[1:] != anchors[:-1])
            is_run_start[
                offsets[
                    slice(*np.searchsorted(offsets, [base, base + len(is_run_start)]))
                ]
                - base
            ] = True
            first = np.flatnonzero(is_run_start)
            doc = np.searchsorted(offsets, base + first, "right") - 1
            last = np.minimum(
                np.append(first[1:], len(is_run_start)) - 1,
                offsets[doc + 1] - self.length - base,
            )
            if not (in_bounds := first <= last).any():
                continue
            first, last, doc, anchor = (
                first[in_bounds],
                last[in_bounds],
                doc[in_bounds],
                anchors[first[in_bounds]],
            )
            runs = np.zeros(len(first), self.dtype)
            runs["id_key"], runs["text_key"] = (
                batch["id_key"].to_numpy()[doc],
                batch["text_key"].to_numpy()[doc],
            )
            runs["anchor"] = base + anchor - offsets[doc]
            runs["reach"] = np.column_stack(
                [last + self.length - anchor, anchor + self.lead - first]
            )
            slices_by_end = sliding_window_view(np.pad(chunk, self.width), self.width)
            runs["text"][:, AHEAD] = slices_by_end[anchor + self.width]
            runs["text"][:, BEHIND] = slices_by_end[anchor + self.lead, ::-1]
            self._trim(runs)
            yield self._fold_streaks(runs)

    def _least_reach(self, reaches: np.ndarray, side: int) -> np.ndarray:
        return self.length + self.lead - reaches[:, 1 - side]

    def _matching_reaches(
        self, runs: np.ndarray, side: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each reach on ``side`` with the indices of runs whose window at that reach matches another run's."""
        texts = runs["text"]
        total_reach = self.length + self.lead
        order = multikey_quicksort(texts[:, side])
        order = order[
            _neighbour_prefix_lengths(texts[order, side])[1]
            >= self._least_reach(runs["reach"][order], side)
        ]
        lcp, max_lcp = _neighbour_prefix_lengths(texts[order, side])
        opposite_order = multikey_quicksort(texts[order, 1 - side])
        opposite_lcp, opposite_max_lcp = _neighbour_prefix_lengths(
            texts[order[opposite_order], 1 - side]
        )
        opposite_rank = np.argsort(opposite_order)
        reaches = runs["reach"][order]
        min_reach = np.maximum(
            self._least_reach(reaches, side),
            total_reach - opposite_max_lcp[opposite_rank],
        )
        max_reach = np.minimum(reaches[:, side], max_lcp)
        for reach in range(
            min_reach.min(initial=total_reach), max_reach.max(initial=0) + 1
        ):
            # Runs with a common prefix sort next to each other, so a running count of boundaries gives group ids.
            candidates = np.flatnonzero((min_reach <= reach) & (reach <= max_reach))
            group_ids = np.cumsum(lcp < reach)[candidates]
            opposite_ids = np.cumsum(opposite_lcp < total_reach - reach)[
                opposite_rank[candidates]
            ]
            _, inverse, counts = np.unique(
                group_ids << 32 | opposite_ids, return_inverse=True, return_counts=True
            )
            yield reach, order[candidates[counts[inverse] > 1]]

    def repeated(self, runs: np.ndarray, side: int) -> dict[str, np.ndarray]:
        """Return the keys, ``start`` and ``end`` of the byte ranges covered by duplicate windows in these runs."""
        anchors = runs["anchor"].copy()
        end = runs["known_end"].copy()
        start = np.where(
            end > 0, anchors + self.lead - runs["reach"][:, BEHIND], anchors
        )
        for reach, matched in self._matching_reaches(runs, side):
            window_end = anchors[matched] + (
                reach if side == AHEAD else self.length + self.lead - reach
            )
            start[matched] = np.minimum(start[matched], window_end - self.length)
            end[matched] = np.maximum(end[matched], window_end)
        columns = {
            "id_key": runs["id_key"],
            "text_key": runs["text_key"],
            "start": start,
            "end": end,
        }
        return {name: values[end > 0] for name, values in columns.items()}

    def straddling(
        self, runs: np.ndarray, side: int, splitters: np.ndarray
    ) -> np.ndarray:
        """Return the runs trimmed to the windows that may have a duplicate across one of the bucket's splitters.

        A splitter between two duplicates starts with their common prefix on ``side``. Identical results have
        already been matched within this bucket, so they are deduplicated.
        """
        max_lcp = np.zeros(len(runs), np.int64)
        for splitter in splitters:
            max_lcp = np.maximum(
                max_lcp, common_prefix_lengths(runs["text"][:, side], splitter)
            )
        candidates = np.flatnonzero(max_lcp >= self._least_reach(runs["reach"], side))
        boundary_runs = runs.take(candidates)
        boundary_runs["reach"][:, side] = np.minimum(
            boundary_runs["reach"][:, side], max_lcp[candidates]
        )
        self._trim(boundary_runs)
        return boundary_runs.take(
            np.unique(self._contents(boundary_runs), return_index=True)[1]
        )

    def passages(self, runs: np.ndarray) -> dict[str, np.ndarray | list[bytes]]:
        """Return each run's keys, ``start`` offset and ``passage``, the bytes covered by its windows."""
        passages = [
            text[BEHIND, self.lead : reach[BEHIND]][::-1].tobytes()
            + text[AHEAD, : reach[AHEAD]].tobytes()
            for reach, text in zip(runs["reach"], runs["text"])
        ]
        start = runs["anchor"] + self.lead - runs["reach"][:, BEHIND]
        return {
            "id_key": runs["id_key"],
            "text_key": runs["text_key"],
            "start": start,
            "passage": passages,
        }
