"""Exchange clustering (Kneser and Ney 1993): greedily reassign each unit to the class that maximises likelihood."""

import numpy as np

MIN_MOVED_SHARE = 0.01


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def move(
    counts: np.ndarray,
    current_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> int:
    """Reassign a unit to the class with the largest likelihood gain under the class bigram model.

    ``outgoing`` and ``incoming`` count the other units that follow and precede it, by class. ``self_loops`` counts its
    bigrams with itself. Updates the class bigram ``counts`` in place and returns the new class, which is never 0.
    """

    def update_counts(target: int, sign: int) -> None:
        counts[target] += sign * outgoing
        counts[:, target] += sign * incoming
        counts[target, target] += sign * self_loops

    update_counts(current_class, -1)
    terms = _x_log_x(counts)
    class_totals = counts.sum(axis=1) + incoming
    row_gains = _x_log_x(counts + outgoing) - terms
    column_gains = _x_log_x(counts + incoming[:, None]) - terms
    gain = (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + column_gains.sum(axis=0)
        - column_gains.diagonal()
    )
    gain += (
        _x_log_x(counts.diagonal() + outgoing + incoming + self_loops)
        - terms.diagonal()
    )
    gain -= 2 * (
        _x_log_x(class_totals + outgoing.sum() + self_loops) - _x_log_x(class_totals)
    )
    update_counts(best_class := 1 + int(gain[1:].argmax()), 1)
    return best_class


def run_exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_iterations: int
) -> np.ndarray:
    """Return the class assignment of each unit. Class 0 is reserved for unit 0.

    The most frequent units start in singleton classes. Units are then reassigned one at a time with :func:`move`, so
    the likelihood never decreases. Each unit's row and column in ``bigrams`` must have the same sum.
    """
    frequency = bigrams.sum(axis=1)
    units = 1 + np.argsort(-frequency[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[units] = np.minimum(np.arange(len(units)) + 1, n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    for _ in range(max_iterations):
        previous_classes = classes.copy()
        for unit in units[frequency[units] > 0]:
            current_class = classes[unit]
            self_loops = bigrams[unit, unit]
            outgoing, incoming = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[unit], bigrams[:, unit])
            )
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops
            classes[unit] = move(
                class_bigrams, current_class, outgoing, incoming, self_loops
            )
        if np.mean(classes != previous_classes) <= MIN_MOVED_SHARE:
            break
    return classes
