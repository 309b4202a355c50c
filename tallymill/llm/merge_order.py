"""Byte-pair encoding (BPE) by dynamic programming over a token lattice.

BPE scores are merge priorities, so the highest-scoring path is not the BPE tokenization. Instead, a path is the
BPE tokenization if and only if every pair of adjacent pieces is *stable*: encoding their concatenation yields the
same two pieces (Berglund and van der Merwe 2023). Among the edges ending at a given position, exactly one therefore
forms a stable pair with the edge selected before it.
"""

from itertools import pairwise

import numpy as np

from tallymill.llm.lattice import Lattice, Vocabulary

CACHE_BITS = 21
HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def _get_merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[str, str, float]] | None:
    """Return (first part, last part, next merge score) per merge stage, or None if the piece is unreachable."""
    parts, stages = list(piece), []
    if not all(character in scores for character in piece):
        return None
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        if (score := max(pair_scores)) == -np.inf:
            return None
        stages.append((parts[0], parts[-1], score))
        merge_idx = pair_scores.index(score)
        parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
    return [*stages, (piece, piece, -np.inf)]


class MergeOrder:
    """The ``pieces`` reachable through BPE merges, with their ``vocabulary`` and merge histories."""

    def __init__(self, scores: dict[str, float]):
        histories = {
            piece: history
            for piece in scores
            if (history := _get_merge_history(piece, scores))
        }
        self.pieces = list(histories)
        self.vocabulary = Vocabulary(list(histories))
        piece_ids = {piece: i for i, piece in enumerate(histories)}
        size = self.vocabulary.size
        stages = [
            (piece_ids[head], piece_ids[tail], score)
            for h in histories.values()
            for head, tail, score in h
        ]
        stages += [
            (special_id, special_id, -np.inf)
            for special_id in (self.vocabulary.unknown, self.vocabulary.gap)
        ]
        self._head, self._tail, self._next_score = map(np.array, zip(*stages))
        self._first_stage = np.append(
            0, np.flatnonzero(self._next_score == -np.inf)[:-1] + 1
        )
        merges = {
            piece_ids[piece[:split]] * size + piece_ids[piece[split:]]: score
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        self._merges, self._merge_scores = map(
            np.array, zip(*sorted(merges.items()), (size * size, -np.inf))
        )

    def _replay(self, pair_keys: np.ndarray) -> np.ndarray:
        """Return a mask of stable pairs by replaying both histories in score order to detect cross-boundary merges."""
        left, right = (
            self._first_stage[pieces]
            for pieces in np.divmod(pair_keys, self.vocabulary.size)
        )
        stable = np.ones(len(pair_keys), bool)
        pending = np.arange(len(pair_keys))
        while len(pending):
            boundary_keys = self._tail[left] * self.vocabulary.size + self._head[right]
            merge_idx = np.searchsorted(self._merges, boundary_keys)
            cross_score = np.where(
                self._merges[merge_idx] == boundary_keys,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            # On equal scores, the leftmost merge is applied first.
            unstable = (cross_score > left_score) & (cross_score >= right_score)
            left_first = left_score >= right_score
            stable[pending[unstable]] = False
            active = ~unstable & (np.maximum(left_score, right_score) > -np.inf)
            pending = pending[active]
            left = (left + left_first)[active]
            right = (right + ~left_first)[active]
        return stable

    @staticmethod
    def new_memo() -> np.ndarray:
        """Create an empty per-task cache of pair stability. Each slot stores ``2 * pair_key + is_stable``."""
        return np.full(1 << CACHE_BITS, -1)

    def stable_pieces(
        self, lattice: Lattice, carry: np.ndarray | int, memo: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last BPE piece of the prefix ending at each position, as both the result and the carry state."""
        pieces = np.full(lattice.origin + 1, self.vocabulary.gap)
        pieces[: lattice.n_carried] = carry
        for step in lattice.steps:
            pair_keys = (
                pieces[lattice.before[step]] * self.vocabulary.size
                + lattice.piece[step]
            )
            slots = (pair_keys * HASH_MULTIPLIER >> 64 - CACHE_BITS) & (len(memo) - 1)
            entries = memo[slots]
            if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
                unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
                memo[slots[misses]] = entries[misses] = (
                    2 * unique_keys + self._replay(unique_keys)
                )[inverse]
            stable_edges = step.start + np.flatnonzero(entries & 1)
            pieces[lattice.last[stable_edges]] = lattice.piece[stable_edges]
        return pieces[:-1], pieces[:-1]
