"""Null-safe arithmetic, binning and rule-based classification."""

import math
import operator
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnan, isnull, lit, try_divide, when

from tallymill.functions.columns import ColumnOrName, as_column

COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(list(values)),
    "not in": lambda column, values: ~column.isin(list(values)),
}


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN or infinite values, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def compare(value: ColumnOrName, comparison: str, operand: Any) -> Column:
    """Build the predicate ``value <comparison> operand`` from an operator string."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"unknown comparison {comparison!r}; choose from {list(COMPARISONS)}"
        )
    return COMPARISONS[comparison](as_column(value), operand)


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def safe_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if the total is 0 or either input is null or non-finite."""
    return coalesce(
        try_divide(finite_or_null(part), finite_or_null(total)) * 100, lit(0.0)
    )


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip a value to optional lower and upper bounds. Null and NaN are left unchanged."""
    clipped = value = as_column(value)
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = when((value > upper) & ~isnan(value), upper).otherwise(clipped)
    return clipped


def classify(
    value: ColumnOrName,
    rules: Iterable[tuple[str, Any, str]],
    default: str,
    null_label: str = "unknown",
) -> Column:
    """Return the label of the first matching ``(comparison, operand, label)`` rule."""
    value = as_column(value)
    label_expr = when(isnull(value), null_label)
    for comparison, operand, label in rules:
        label_expr = label_expr.when(compare(value, comparison, operand), label)
    return label_expr.otherwise(default)


def bin_label(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's right-closed bin ``(edges[i], edges[i + 1]]``, or null if out of range."""
    if len(edges) != len(labels) + 1 or list(edges) != sorted(set(edges)):
        raise ValueError("edges must increase and number one more than the labels")
    value = as_column(value)
    label_expr = when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels):
        label_expr = label_expr.when(value <= upper, label)
    return label_expr


def bin_index(column: str, edges: range) -> Column:
    """Return a finite value's bin index: the number of evenly spaced ``edges`` strictly below it.

    Division is only used to find the nearest edge. Comparing against that edge determines the bin, so rounding
    errors cannot move a value into an adjacent bin.
    """
    nearest_index = f"int(least(greatest(rint((`{column}` - {edges.start}) / {edges.step}), 0), {len(edges) - 1}))"
    return expr(
        f"{nearest_index} + int(`{column}` > {edges.start} + {edges.step} * {nearest_index})"
    )


def to_cents(amount_col: str) -> Column:
    """Convert a finite amount to exact cents so sums do not depend on row order. Ties round away from zero."""
    x = f"`{amount_col}`"
    # Fast path: most amounts are already whole cents and can skip the slow string-based decimal cast.
    return expr(
        f"""CASE WHEN abs({x}) < 1e13 AND rint({x} * 100) / 100 = {x} THEN bigint(rint({x} * 100))
        WHEN abs({x}) < double('inf') THEN cast(cast({x} AS decimal(28, 2)) * 100 AS decimal(28, 0)) END"""
    )


def divide_and_round(total_col: str, count_col: str) -> Column:
    """Divide an exact integer total by a count and round once, with ties away from zero.

    Decimal division would first round to six places, which can make a mean just below a half round up.
    """
    numerator = f"(2 * abs(`{total_col}`) + `{count_col}`)"
    denominator = f"(2 * `{count_col}`)"
    return expr(
        f"if(`{total_col}` < 0, -1, 1) * try_divide({numerator} - try_mod({numerator}, {denominator}), {denominator})"
    )
