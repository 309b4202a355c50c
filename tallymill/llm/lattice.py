"""Subword segmentation lattices for batches of words, built with a suffix array.

The words are concatenated and their suffixes sorted. A binary search per vocabulary piece finds the range of suffixes
that start with it, and each occurrence becomes an edge. The text splits into independent *segments* at positions that
no edge crosses. Edges are sorted by end offset within their segment, so one vectorised left-to-right pass processes
all segments at once.

Words too long for a single lattice are processed in windows. No piece is longer than the vocabulary's ``width``, so
each window only needs the state of the previous window's last ``width`` positions to match the unwindowed result.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import (
    texts_to_buffers,
    lengths_to_offsets,
    iter_slices_by_size,
    concat_ranges,
)

MAX_CODE_POINT = 0x10FFFF
PIECE_BITS = 24

# Takes a lattice and its carried-over values; returns the piece ending at each position and each position's value.
RelaxFn = Callable[["Lattice", np.ndarray | int], tuple[np.ndarray, np.ndarray]]


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting suffixes by at least their first ``depth`` code points."""
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    bits = int(ranks.max()).bit_length()
    prefix_length = 1
    while prefix_length < depth:
        if 2 * bits > 63:
            distinct, ranks = np.unique(ranks, return_inverse=True)
            ranks = ranks + 1
            bits = len(distinct).bit_length()
        packed_ranks = ranks << bits
        packed_ranks[:-prefix_length] |= ranks[prefix_length:]
        ranks = packed_ranks
        bits = 2 * bits
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)


class Vocabulary:
    """A vocabulary of distinct, non-empty pieces without NUL characters, with IDs assigned in input order.

    Two special IDs are appended: ``unknown`` for out-of-vocabulary characters and ``gap`` for the end-of-word marker.
    """

    def __init__(self, pieces: Sequence[str]):
        self.unknown = len(pieces)
        self.gap = len(pieces) + 1
        self.size = len(pieces) + 2
        self.lengths = np.array([*map(len, pieces), 1, 1])
        self.width = int(self.lengths.max())
        self._numbers = np.argsort(pieces)
        self._sorted = np.array(pieces, f"U{self.width}")[self._numbers]

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece ID of every vocabulary match in an array of code points."""
        padded = np.pad(text, (0, 2 * self.width))
        suffix_array = build_suffix_array(padded[: -self.width], self.width)
        suffixes = np.ndarray(
            len(suffix_array), self._sorted.dtype, padded, strides=padded.strides
        )
        code_points = self._sorted.view(np.uint32)
        upper_bounds = np.where(code_points > 0, code_points, MAX_CODE_POINT).view(
            self._sorted.dtype
        )
        range_starts = suffixes.searchsorted(self._sorted, "left", suffix_array)
        counts = (
            suffixes.searchsorted(upper_bounds, "right", suffix_array) - range_starts
        )
        return suffix_array[concat_ranges(range_starts, counts)], np.repeat(
            self._numbers, counts
        )


def _backtrack(lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Backtrack from each segment end using per-position piece lengths, and return a mask of the piece ends."""
    on_path = np.zeros(len(lengths) + 1, bool)
    positions = ends
    on_path[-1] = True
    while len(positions):
        on_path[positions] = True
        positions = positions - lengths[positions]
        positions = positions[~on_path[positions]]
    return on_path[:-1]


class Lattice:
    """A segmentation lattice for a batch of words.

    ``text`` holds the words, each followed by an end-of-word marker, and ``word_offsets`` holds their boundaries.

    Edge i is labelled ``piece[i]``, ends at position ``last[i]`` and follows position ``before[i]``, which is
    ``origin`` at the start of a segment. ``steps`` are slices of edges that depend only on earlier steps; within a
    step, edges with the same end position are adjacent. ``ends`` holds the last position of each segment.

    In a window of a long word, no edge ends in the first ``n_carried`` positions. If ``has_next`` is set, the word
    continues in another window: it has no end-of-word marker, and no segment ends where an edge of that window could
    start.
    """

    def __init__(
        self,
        words: Sequence[str],
        vocabulary: Vocabulary,
        n_carried: int = 0,
        has_next: bool = False,
    ):
        self.text = np.frombuffer(
            "\0".join(words if has_next else [*words, ""]).encode("utf-32-le"),
            np.uint32,
        )
        self.word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        self.origin, positions = len(self.text), np.arange(len(self.text))
        self.n_carried = n_carried
        self._vocabulary = vocabulary

        first, piece_ids = vocabulary.occurrences(self.text)
        fallback = np.full(len(self.text) + 1, vocabulary.unknown)
        fallback[self.word_offsets[1:] - 1] = vocabulary.gap
        unmatched = np.delete(positions, first[vocabulary.lengths[piece_ids] == 1])
        first = np.concatenate([first, unmatched])
        piece_ids = np.concatenate([piece_ids, fallback[unmatched]])
        last = first + vocabulary.lengths[piece_ids] - 1

        max_end = np.maximum(positions, n_carried)
        np.maximum.at(max_end, first, last)
        if has_next:
            max_end[-vocabulary.width :] = self.origin
        self.ends = np.flatnonzero(np.maximum.accumulate(max_end) == positions)
        segment_sizes = np.diff(self.ends, prepend=-1, append=self.origin - 1)
        depth = concat_ranges(np.zeros_like(segment_sizes), segment_sizes)

        by_depth = np.sort(depth << 32 | positions) & 0xFFFFFFFF
        rank = np.empty_like(by_depth)
        rank[by_depth] = positions
        edges = np.sort((rank[last] << PIECE_BITS | piece_ids)[last >= n_carried])
        self.last = by_depth[edges >> PIECE_BITS]
        self.piece = edges & ((1 << PIECE_BITS) - 1)
        length = vocabulary.lengths[self.piece]
        edge_depth = depth[self.last]
        self.before = np.where(length > edge_depth, self.origin, self.last - length)
        bounds = np.searchsorted(edge_depth, np.arange(segment_sizes.max() + 1))
        self.steps = [
            slice(start, end) for start, end in pairwise(bounds.tolist()) if start < end
        ]
        self._opens = np.append(True, self.last[1:] != self.last[:-1])

    def spell(self, relax: RelaxFn) -> tuple[np.ndarray, np.ndarray]:
        """Decode the path selected by ``relax``.

        Returns its piece IDs, including end-of-word markers, and the code points of its unknown pieces.
        """
        pieces = relax(self, 0)[0]
        on_path = _backtrack(self._vocabulary.lengths[pieces], self.ends)
        return (
            pieces[on_path],
            self.text[on_path & (pieces == self._vocabulary.unknown)],
        )

    def best_pieces(
        self, carry: np.ndarray | int, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last piece and total score of the best path to each position (Viterbi relaxation).

        Ties are broken in favour of the longer last piece.
        """
        best_scores = np.zeros(self.origin + 1)
        backpointers = np.zeros(self.origin, np.int64)
        best_scores[: self.n_carried] = carry
        tie_keys = self._vocabulary.lengths[self.piece] << PIECE_BITS | self.piece
        for step in self.steps:
            last = self.last[step]
            offsets = np.flatnonzero(self._opens[step])
            path_scores = best_scores[self.before[step]] + scores[self.piece[step]]
            best_scores[last[offsets]] = np.maximum.reduceat(path_scores, offsets)
            backpointers[last[offsets]] = np.maximum.reduceat(
                tie_keys[step] * (path_scores == best_scores[last]), offsets
            )
        return backpointers & ((1 << PIECE_BITS) - 1), best_scores[:-1]

    def forward(self, log_p: np.ndarray, carry: np.ndarray | int = 0) -> np.ndarray:
        """Compute the forward log probability at each position, over all paths from the start of its segment.

        ``log_p`` has one row per piece and one column per model. The result has the same columns.
        """
        log_alpha = np.zeros((self.origin + 1, log_p.shape[1]))
        log_alpha[: self.n_carried] = carry
        for step in self.steps:
            is_group_start = self._opens[step]
            offsets, group_ids = (
                np.flatnonzero(is_group_start),
                np.cumsum(is_group_start) - 1,
            )
            terms = log_alpha.take(self.before[step], axis=0) + log_p.take(
                self.piece[step], axis=0
            )
            # Shift the log-sum-exp by each group's first term to avoid underflow on long segments.
            shift = terms.take(offsets, axis=0)
            ratios = np.exp(terms - shift.take(group_ids, axis=0))
            sums = np.column_stack(
                [np.bincount(group_ids, column) for column in ratios.T]
            )
            log_alpha[self.last[step][offsets]] = shift + np.log(sums)
        return log_alpha

    def backward(
        self, log_p: np.ndarray, log_alpha: np.ndarray, mass: np.ndarray
    ) -> np.ndarray:
        """Propagate per-position ``mass`` backward, updating it in place, and return the total flow per piece."""
        flow = np.exp(log_alpha[self.before] + log_p[self.piece] - log_alpha[self.last])
        for step in reversed(self.steps):
            flow[step] *= mass[self.last[step]]
            mass[self.before[step]] += flow[step]
        return np.bincount(self.piece, flow, len(log_p))

    def word_log_probabilities(self, log_p: np.ndarray) -> np.ndarray:
        """Return each word's log probability under each model, marginalised over all segmentations."""
        return np.add.reduceat(
            self.forward(log_p)[self.ends],
            np.searchsorted(self.ends, self.word_offsets[:-1]),
        )

    def expected_counts(self, log_p: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return expected piece counts over all segmentations under one model, weighted by ``word_counts``."""
        mass = np.zeros(self.origin + 1)
        mass[self.ends] = word_counts[
            np.searchsorted(self.word_offsets, self.ends, "right") - 1
        ]
        return self.backward(log_p, self.forward(log_p[:, None])[:, 0], mass)


class WindowedLattice:
    """Equivalent of a single-word :class:`Lattice`, evaluated in windows of ``size`` new characters each."""

    def __init__(self, word: str, vocabulary: Vocabulary, size: int):
        self._word = word
        self._vocabulary = vocabulary
        self._width = vocabulary.width
        self._starts = range(0, len(word), max(size, vocabulary.width))

    def _window(self, start: int) -> Lattice:
        n_carried = min(start, self._width)
        stop = start + self._starts.step
        return Lattice(
            [self._word[start - n_carried : stop]],
            self._vocabulary,
            n_carried,
            stop < len(self._word),
        )

    def _forward(
        self, log_p: np.ndarray
    ) -> Iterator[tuple[np.ndarray | int, np.ndarray]]:
        """Yield each window's incoming forward state and the total log probability of the segments ending in it."""
        carry = 0
        for window in map(self._window, self._starts):
            log_alpha = window.forward(log_p, carry)
            yield carry, log_alpha[window.ends].sum(axis=0)
            carry = log_alpha[-self._width - 1 : -1].copy()

    def spell(self, relax: RelaxFn) -> tuple[np.ndarray, np.ndarray]:
        """See :meth:`Lattice.spell`."""
        pieces = np.empty(len(self._word) + 1, np.int32)
        ends = []
        carry = 0
        for start, window in zip(self._starts, map(self._window, self._starts)):
            window_pieces, values = relax(window, carry)
            pieces[start : start + window.origin - window.n_carried] = window_pieces[
                window.n_carried :
            ]
            ends.append((window.ends + start - window.n_carried).astype(np.int32))
            carry = values[-self._width :]
        on_path = _backtrack(
            self._vocabulary.lengths.astype(np.int16)[pieces], np.concatenate(ends)
        )
        text = np.frombuffer(self._word.encode("utf-32-le"), np.uint32)
        return (
            pieces[on_path],
            text[(on_path & (pieces == self._vocabulary.unknown))[:-1]],
        )

    def word_log_probabilities(self, log_p: np.ndarray) -> np.ndarray:
        """See :meth:`Lattice.word_log_probabilities`."""
        return sum(total for _, total in self._forward(log_p))[None]

    def expected_counts(self, log_p: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """See :meth:`Lattice.expected_counts`."""
        counts = np.zeros(len(log_p))
        overlap_mass = np.zeros(0)
        for start, (carry, _) in reversed(
            list(zip(self._starts, self._forward(log_p[:, None])))
        ):
            window = self._window(start)
            mass = np.pad(overlap_mass, (window.origin - len(overlap_mass), 1))
            mass[window.ends] = word_counts
            counts += window.backward(
                log_p, window.forward(log_p[:, None], carry)[:, 0], mass
            )
            overlap_mass = mass[: window.n_carried]
        return counts


def iter_lattices(
    words: pa.Array, vocabulary: Vocabulary, size: int
) -> Iterator[tuple[slice, Lattice | WindowedLattice]]:
    """Yield consecutive slices of ``words`` with their lattices, each limited to roughly ``2 * size`` characters."""
    long_word_indices = np.flatnonzero(
        np.diff(texts_to_buffers(words)[1]) > size
    ).tolist()
    for prev_index, index in pairwise([-1, *long_word_indices, len(words)]):
        for relative_slice in iter_slices_by_size(words[prev_index + 1 : index], size):
            word_slice = slice(
                prev_index + 1 + relative_slice.start,
                prev_index + 1 + relative_slice.stop,
            )
            yield word_slice, Lattice(words[word_slice].to_pylist(), vocabulary)
        if index < len(words):
            yield slice(index, index + 1), WindowedLattice(
                words[index].as_py(), vocabulary, size
            )
