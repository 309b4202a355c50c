"""Cutting-stock solver using column generation (Gilmore and Gomory 1961).

The input is a histogram of item sizes, so the running time depends on the bin capacity rather than the number of
items. A *pattern* specifies how many items of each size are packed into one bin. The LP relaxation minimizes the
number of bins needed to meet the demand exactly, allowing fractional use of patterns.
"""

import warnings

import numpy as np

MAX_PRICINGS = 500
PIVOTS_PER_PRICING = 64
EPSILON = 1e-9
GAP_BINS, GAP_SHARE = 0.05, 1e-5


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using the unbounded knapsack recurrence.

    ``sizes`` must be sorted in ascending order.
    """
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for free_space, n_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        candidate_values = (
            best_value[free_space - sizes[:n_feasible]] + prices[:n_feasible]
        )
        if n_feasible and candidate_values[best_idx := candidate_values.argmax()] > 0:
            best_value[free_space], best_item[free_space] = (
                candidate_values[best_idx],
                best_idx,
            )
    patterns = np.eye(len(sizes))
    rows = np.arange(len(sizes))
    free_space = capacity - sizes
    while (fits := best_item[free_space] >= 0).any():
        rows, free_space = rows[fits], free_space[fits]
        patterns[rows, best_item[free_space]] += 1
        free_space = free_space - sizes[best_item[free_space]]
    return patterns


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis and its bin counts by filling patterns greedily, largest size first.

    Each pattern is used until the demand for one of its sizes is exhausted, so the patterns are linearly independent.
    """
    # A small deterministic perturbation breaks degenerate ties that could make the simplex method cycle.
    residual = demand + 1e-6 * np.random.default_rng(0).random(len(sizes))
    basis = np.zeros((len(sizes), len(sizes)))
    bin_counts = np.zeros(len(sizes))
    active = np.arange(len(sizes))
    for row, pattern in enumerate(basis):
        free_space, active_sizes = capacity, sizes[active]
        while n_feasible := np.searchsorted(active_sizes, free_space, "right"):
            pattern[active[n_feasible - 1]], free_space = divmod(
                free_space, active_sizes[n_feasible - 1]
            )
        nonzero = np.flatnonzero(pattern)
        exhausted = nonzero[(residual[nonzero] / pattern[nonzero]).argmin()]
        bin_counts[row] = residual[exhausted] / pattern[exhausted]
        residual = np.maximum(residual - bin_counts[row] * pattern, 0)
        active = active[active != exhausted]
    return basis, bin_counts


def solve_lp_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    max_pricings: int = MAX_PRICINGS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one pattern per size and its fractional bin count, using the revised simplex method.

    Stop once the total bin count is within tolerance of a lower bound. If ``max_pricings`` pricing iterations do not
    converge, emit a warning with the remaining optimality gap. The solution meets the full demand after every pivot.
    """
    basis, bin_counts = _build_initial_basis(sizes, demand, capacity)
    basis_inv = np.linalg.inv(basis.T)
    lower_bound = demand @ (sizes / capacity)
    for _ in range(max_pricings):
        prices = basis_inv.sum(axis=0)
        columns = find_best_patterns(sizes, prices, capacity)
        lower_bound = max(lower_bound, demand @ prices / (columns @ prices).max())
        if bin_counts.sum() - lower_bound <= max(GAP_BINS, GAP_SHARE * lower_bound):
            break
        # Normalizing gains by column norm favours sparse patterns, which tend to stay in the basis.
        norms = np.linalg.norm(columns, axis=1)
        for _ in range(PIVOTS_PER_PRICING):
            gains = columns @ prices - 1
            if gains[entering := (gains / norms).argmax()] < EPSILON:
                break
            nonzero = np.flatnonzero(columns[entering])
            direction = basis_inv[:, nonzero] @ columns[entering, nonzero]
            candidate_rows = np.flatnonzero(direction > EPSILON)
            leaving = candidate_rows[
                (bin_counts[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > EPSILON**1.5)
            basis_inv[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            prices = prices - gains[entering] * pivot_row
            basis_inv[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                step,
                columns[entering],
            )
    else:
        gap = f"{bin_counts.sum():.1f} bins against a lower bound of {lower_bound:.1f}"
        warnings.warn(
            f"column generation stopped after {max_pricings} pricings at {gap}",
            RuntimeWarning,
            stacklevel=2,
        )
    return basis.astype(np.int64), bin_counts


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer bin counts that meet the demand exactly. ``sizes`` must be in ascending order.

    Fractional bin counts are rounded down, then rounded up where the residual demand allows, largest fraction first.
    The remaining items, which fill fewer bins than there are sizes, are packed greedily, largest first.
    """
    plan, residual = [], demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        if n_bins := min(
            max_bins, int((residual[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan.append((pattern, n_bins))
            residual[:] -= n_bins * pattern

    if len(sizes):
        patterns, bin_counts = solve_lp_relaxation(sizes, demand, capacity)
        for pattern, floor_count in zip(patterns, bin_counts.astype(np.int64).tolist()):
            allocate_bins(pattern, floor_count)
        for row in np.argsort(-(bin_counts % 1), kind="stable")[
            : np.count_nonzero(bin_counts % 1 > 0.1)
        ]:
            allocate_bins(patterns[row], 1)
    while residual.any():
        pattern, free_space = np.zeros_like(residual), capacity
        for item in np.flatnonzero(residual)[::-1].tolist():
            pattern[item] = min(residual[item], free_space // sizes[item])
            free_space -= pattern[item] * sizes[item]
        allocate_bins(pattern, int(residual.max()))
    return plan
