"""Vectors held as ``array<double>``.

With a known, modest dimension the sums are spelled out term by term, which keeps them in generated code;
Spark interprets lambda functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from tallymill.functions.columns import ColumnOrName, as_column

MAX_UNROLLED_TERMS = 64


def is_valid_vector(vector_col: str, dimension: int) -> Column:
    """Return true if the vector has exactly ``dimension`` elements, all finite; otherwise false or null."""
    # NaN sorts above all numbers, and array_contains returns null if there is no match and the array has a null.
    return expr(f"""size(`{vector_col}`) = {dimension}
        AND array_max(`{vector_col}`) < double('inf')
        AND NOT array_contains(`{vector_col}`, double('-inf'))""")


def _sum_of_terms(
    template: str, left: str, right: str, dimension: int | None
) -> Column:
    if dimension is not None and dimension <= MAX_UNROLLED_TERMS:
        return expr(
            " + ".join(
                template.format(a=f"`{left}`[{i}]", b=f"`{right}`[{i}]")
                for i in range(dimension)
            )
        )
    terms = f"zip_with(`{left}`, `{right}`, (a, b) -> {template.format(a='a', b='b')})"
    return expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")


def squared_distance(left: str, right: str, dimension: int | None = None) -> Column:
    """Return the squared Euclidean distance between two vector columns, which is exactly 0 for equal vectors."""
    return _sum_of_terms("({a} - {b}) * ({a} - {b})", left, right, dimension)


def dot(left: str, right: str, dimension: int | None = None) -> Column:
    """Return the dot product of two vector columns."""
    return _sum_of_terms("{a} * {b}", left, right, dimension)


def gaussian_kernel(squared_dist: ColumnOrName, bandwidth: float) -> Column:
    """Evaluate the Gaussian (RBF) kernel for a squared distance."""
    if bandwidth <= 0:
        raise ValueError("bandwidth must be positive")
    return exp(as_column(squared_dist) / (-2.0 * bandwidth**2))
