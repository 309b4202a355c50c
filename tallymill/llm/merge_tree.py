"""Vectorized byte-pair encoding (BPE) of byte strings using a binary tree reduction.

Encodings form a monoid: combining two gives the encoding of their concatenated bytes. Combining is cheap because a
token sequence is a valid encoding if and only if every pair of adjacent tokens is one (Berglund and van der Merwe
2023). Only a window around the boundary therefore needs re-encoding. If the window's first and last tokens are
unchanged, every adjacent pair in the result comes from a valid encoding (left, window or right), so the result is
valid too. Otherwise the window is doubled and re-encoded.
"""

import base64
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import texts_to_buffers, lengths_to_offsets, concat_ranges

LEAF_BYTES = 8
INITIAL_WINDOW_RADIUS = 2
SLICE_BYTES = 1 << 17
NO_MERGE = np.iinfo(np.int32).max


class Ragged(NamedTuple):
    """A ragged array of byte or token sequences. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def between(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Return each slice ``values[start:stop]`` as a separate sequence."""
        return Ragged(
            self.values[concat_ranges(starts, stops - starts)],
            lengths_to_offsets(stops - starts),
        )

    def spliced(
        self, indices: np.ndarray, starts: np.ndarray, stops: np.ndarray, new: "Ragged"
    ) -> "Ragged":
        """Return a copy with one slice of each sequence in ``indices`` (ascending) replaced by its entry in ``new``."""
        lengths = np.diff(self.offsets)
        lengths[indices] += np.diff(new.offsets) - (stops - starts)
        offsets = lengths_to_offsets(lengths)
        is_new = np.zeros(offsets[-1], bool)
        is_new[
            concat_ranges(
                starts + (offsets - self.offsets)[indices], np.diff(new.offsets)
            )
        ] = True
        values = np.empty(len(is_new), self.values.dtype)
        values[is_new], values[~is_new] = new.values, np.delete(
            self.values, concat_ranges(starts, stops - starts)
        )
        return Ragged(values, offsets)


BoundaryRepairFn = Callable[[Ragged, np.ndarray, np.ndarray], Ragged]


def tree_reduce(
    leaves: Ragged, counts: np.ndarray, repair_fn: BoundaryRepairFn | None = None
) -> Ragged:
    """Reduce each group of ``counts[i]`` consecutive leaves to one sequence, processing all trees level by level.

    Siblings are contiguous, so concatenating them only removes an offset. ``repair_fn`` is then called with the
    level's nodes, the indices of the concatenated nodes, and the boundary offset within each of them.
    """
    nodes = leaves
    while counts.max(initial=0) > 1:
        tree_starts = lengths_to_offsets(counts)[:-1]
        parent_counts = (counts + 1) // 2
        pair_idx = concat_ranges(np.zeros_like(counts), counts // 2)
        right_idx = np.repeat(tree_starts, counts // 2) + 2 * pair_idx + 1
        offsets = nodes.offsets
        nodes = Ragged(nodes.values, np.delete(nodes.offsets, right_idx))
        if repair_fn:
            nodes = repair_fn(
                nodes,
                right_idx - 1 - np.arange(len(right_idx)),
                offsets[right_idx] - offsets[right_idx - 1],
            )
        counts = parent_counts
    return Ragged(nodes.values, nodes.offsets[lengths_to_offsets(counts)])


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge order; ties merge leftmost first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "the ranks must count up from 0 and cover every single byte"
            )
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:]) for token in ranks for i in range(1, len(token))
        )
        merges = {
            ranks[a] * len(ranks) + ranks[b]: ranks[a + b]
            for a, b in splits
            if a in ranks and b in ranks
        }
        self._pairs = pd.Index(merges, np.int64)
        self._merged = np.array([*merges.values(), NO_MERGE], np.int32)
        self._of_two_bytes = self._merge(
            self._of_byte.repeat(256), np.tile(self._of_byte, 256)
        ).reshape(256, 256)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def _merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) * len(self._tokens) + right)
        ]

    def _next_merges(
        self, tokens: np.ndarray, pair_ranks: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the next merge positions, batching each string's lowest-rank merges so long repeats take few steps."""
        min_ranks = np.minimum.reduceat(pair_ranks, offsets[:-1]).clip(max=NO_MERGE - 1)
        positions = np.flatnonzero(pair_ranks == min_ranks.repeat(np.diff(offsets)))
        # In a run of overlapping pairs, merge every other pair.
        is_run_start = np.diff(positions, prepend=-2) > 1
        positions = positions[
            (positions - np.maximum.accumulate(positions * is_run_start)) % 2 == 0
        ]
        # If a merge enables a lower-rank merge, defer the later positions in that string.
        string_ids = np.searchsorted(offsets, positions, "right")
        non_final = np.flatnonzero(string_ids[:-1] == string_ids[1:])
        pos = positions[non_final]
        merged = pair_ranks[positions[non_final]]
        previous = np.where(
            positions[non_final - 1] == pos - 2, merged, tokens[pos - 1]
        )
        blocking = non_final[
            np.minimum(
                self._merge(previous, merged), self._merge(merged, tokens[pos + 2])
            )
            < merged
        ]
        cutoffs = np.full(len(offsets), len(tokens))
        np.minimum.at(cutoffs, string_ids[blocking], positions[blocking])
        return positions[positions <= cutoffs[string_ids]]

    def _merge_slice(self, strings: Ragged) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = strings
        tokens = self._of_byte[data]
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        pair_ranks = np.where(
            is_last, NO_MERGE, self._of_two_bytes[data, np.roll(data, -1)]
        )
        while len(positions := self._next_merges(tokens, pair_ranks, offsets)):
            tokens[positions], is_last[positions] = (
                pair_ranks[positions],
                is_last[positions + 1],
            )
            keep_idx = np.delete(np.arange(len(tokens)), positions + 1)
            tokens = tokens[keep_idx]
            pair_ranks = pair_ranks[keep_idx]
            is_last = is_last[keep_idx]
            offsets = offsets - np.searchsorted(positions, offsets)
            positions = positions - np.arange(len(positions))
            pair_ranks[positions] = NO_MERGE
            changed = np.concatenate([positions - 1, positions])
            changed = changed[~is_last[changed]]
            pair_ranks[changed] = self._merge(tokens[changed], tokens[changed + 1])
        return tokens, np.diff(offsets)

    def _from_scratch(self, strings: Ragged) -> Ragged:
        """Encode leaves or windows by merging up from single bytes. Every string must be non-empty."""
        splits = np.flatnonzero(
            np.diff(strings.offsets[:-1] // SLICE_BYTES, prepend=-1)
        )
        slices = (
            strings.offsets[first : last + 1]
            for first, last in pairwise([*splits, len(strings.offsets) - 1])
        )
        parts = [
            self._merge_slice(
                Ragged(strings.values[offs[0] : offs[-1]], offs - offs[0])
            )
            for offs in slices
        ]
        tokens, lengths = map(np.concatenate, zip(*parts, np.zeros((2, 0), np.int32)))
        return Ragged(tokens, lengths_to_offsets(lengths))

    def _spelled(self, tokens: np.ndarray) -> Ragged:
        return Ragged(*texts_to_buffers(self._tokens.take(tokens)))

    def _mend(
        self, nodes: Ragged, pending: np.ndarray, boundaries: np.ndarray
    ) -> Ragged:
        radius = INITIAL_WINDOW_RADIUS
        while len(pending):
            lo = nodes.offsets[pending]
            hi = nodes.offsets[pending + 1]
            starts = np.maximum(lo + boundaries - radius, lo)
            stops = np.minimum(lo + boundaries + radius, hi)
            windows = nodes.between(starts, stops)
            data, byte_offsets = self._spelled(windows.values)
            reencoded = self._from_scratch(Ragged(data, byte_offsets[windows.offsets]))
            left_stable = (starts == lo) | (
                reencoded.values[reencoded.offsets[:-1]] == nodes.values[starts]
            )
            right_stable = (stops == hi) | (
                reencoded.values[reencoded.offsets[1:] - 1] == nodes.values[stops - 1]
            )
            stable = left_stable & right_stable
            replacements = reencoded.between(
                reencoded.offsets[:-1][stable], reencoded.offsets[1:][stable]
            )
            nodes = nodes.spliced(
                pending[stable], starts[stable], stops[stable], replacements
            )
            pending = pending[~stable]
            boundaries = boundaries[~stable]
            radius = 2 * radius
        return nodes

    def encode(self, pieces: pa.Array) -> Ragged:
        """Encode each piece as token ids. A piece that exactly matches a token is encoded as that single token."""
        data, offsets = texts_to_buffers(pieces)
        counts = -(-np.diff(offsets) // LEAF_BYTES)
        starts = np.repeat(offsets[:-1], counts) + LEAF_BYTES * concat_ranges(
            np.zeros_like(counts), counts
        )
        ids = tree_reduce(
            self._from_scratch(Ragged(data, np.append(starts, len(data)))),
            counts,
            self._mend,
        )
        exact_ids = (
            pc.index_in(pieces.cast(pa.large_binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        override_idx = np.flatnonzero((exact_ids >= 0) & (np.diff(ids.offsets) > 1))
        overrides = Ragged(exact_ids[override_idx], np.arange(len(override_idx) + 1))
        return ids.spliced(
            override_idx,
            ids.offsets[override_idx],
            ids.offsets[override_idx + 1],
            overrides,
        )

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to bytes."""
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self._tokens
        ):
            raise ValueError(f"ids must lie between 0 and {len(self._tokens) - 1}")
        return tree_reduce(self._spelled(ids.values), np.diff(ids.offsets))
