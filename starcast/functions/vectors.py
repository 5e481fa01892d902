"""Vector arithmetic on short `array<double>` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    lit,
    sqrt,
    transform,
    try_divide,
)


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two array columns, or null if either is null.

    The sum is unrolled because `zip_with` and `aggregate` are interpreted and would disable
    whole-stage code generation.
    """
    return expr(" + ".join(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(dim)))


def length(vector: str) -> Column:
    """Return the Euclidean (L2) norm of an array column."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: str) -> Column:
    """Normalize a vector to unit length. A zero vector is returned unchanged."""
    return transform(
        vector, lambda x: coalesce(try_divide(x, length(vector)), lit(0.0))
    )
