"""Pearson correlation from moments, and the weighted deviation used in neighbour predictions.

Spark's `corr` divides by zero when either column is constant, and its state cannot be updated with
a new observation. The moments here can be updated incrementally. They are centred to preserve small
differences between large ratings, and they track each column's min and max, which is the only
reliable way to detect a constant column.

Squaring extreme ratings would overflow or underflow. When such ratings are present, the moments are
`rescaled`: each side of each pair is multiplied by a power of two derived from its own range.
This does not affect the correlation, and leaves the moments of normal-range ratings unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    nanvl,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from starcast.functions.values import round_to_billionths, clip

# The range of magnitudes that need no rescaling, and the factor that scales other values into it.
LEAST_ORDINARY = 2.0**-400
GREATEST_ORDINARY = 2.0**400
RESCALE_FACTOR = 2.0**600


def needs_rescaling(rating_col: str) -> Column:
    """Check whether a rating is large or small enough to require `rescaled` moments."""
    return ~F.abs(rating_col).between(LEAST_ORDINARY, GREATEST_ORDINARY) & (
        col(rating_col) != 0
    )


def moment_aggregates(x: str, y: str, rescaled: bool = False) -> list[Column]:
    """Return aggregates over two columns: the count `n` and the statistics `pearson` needs."""

    def scaled_agg(column: str, agg_fn: Callable[[Column], Column]) -> Column:
        if not rescaled:
            return agg_fn(col(column))
        return _apply_scale_factor(
            F.min(column), F.max(column), lambda scale: agg_fn(col(column) * scale)
        )

    covariance = scaled_agg(
        x, lambda left: scaled_agg(y, lambda right: covar_pop(left, right))
    )
    aggregates = {"n": count("*"), "covariance": covariance}
    for side, column in (("x", x), ("y", y)):
        aggregates |= {
            f"mean_{side}": scaled_agg(column, avg),
            f"variance_{side}": scaled_agg(column, var_pop),
            f"low_{side}": F.min(column),
            f"high_{side}": F.max(column),
        }
    return [column.alias(name) for name, column in aggregates.items()]


def empty_moments() -> dict[str, Column]:
    """Return the initial values of the `moment_aggregates` columns, for zero observations."""
    initial = {"n": lit(0).cast("long"), "covariance": lit(0.0)}
    for name, value in {"mean": 0, "variance": 0, "low": None, "high": None}.items():
        initial |= {f"{name}_{side}": lit(value).cast("double") for side in "xy"}
    return initial


def update_moments(
    x: Column,
    y: Column,
    rescaled: bool = False,
    get_moment: Callable[[str], Column] = col,
) -> dict[str, Column]:
    """Add one observation to the `moment_aggregates` columns, unless either value is null."""
    old = {name: get_moment(name) for name in empty_moments()}
    values, new = {"x": x, "y": y}, {"n": old["n"] + 1}
    for side, value in values.items():
        low, high = f"low_{side}", f"high_{side}"
        new |= {low: least(old[low], value), high: greatest(old[high], value)}
        if rescaled:
            old_scale, new_scale = (
                _apply_scale_factor(state[low], state[high], lit)
                for state in (old, new)
            )
            values[side] = value * new_scale
            for name in (
                "covariance",
                f"mean_{side}",
                f"variance_{side}",
                f"variance_{side}",
            ):
                old[name] *= new_scale / old_scale

    def update_second_moment(name: str, product: Column) -> Column:
        return (old[name] + product / new["n"]) * (old["n"] / new["n"])

    deltas = {side: value - old[f"mean_{side}"] for side, value in values.items()}
    new["covariance"] = update_second_moment("covariance", deltas["x"] * deltas["y"])
    for side, delta in deltas.items():
        new[f"mean_{side}"] = old[f"mean_{side}"] + delta / new["n"]
        new[f"variance_{side}"] = update_second_moment(
            f"variance_{side}", delta * delta
        )
    both_not_null = x.isNotNull() & y.isNotNull()
    return {
        name: when(both_not_null, new[name]).otherwise(get_moment(name)) for name in old
    }


def pearson() -> Column:
    """Compute the correlation from `moment_aggregates` columns; null if either side is constant."""
    both_vary = (col("low_x") < col("high_x")) & (col("low_y") < col("high_y"))
    stddev_product = sqrt("variance_x") * sqrt("variance_y")
    return when(both_vary, try_divide("covariance", stddev_product))


def correlation_to_weight(correlation: Column, n: Column) -> Column:
    """Convert a correlation over `n` observations to a weight, removing floating-point noise.

    The weight is in [-1, 1]. It is exactly 0 if the correlation is undefined or rounds to zero at
    nine decimal places. Two observations always give exactly -1, 0 or 1.
    """
    weight = when(n == 2, signum(correlation)).otherwise(clip(correlation, -1.0, 1.0))
    return when(
        nanvl(round_to_billionths(correlation), lit(0.0)) != 0, weight
    ).otherwise(0.0)


def weighted_deviation(condition: Column | None = None) -> Column:
    """Aggregate the similarity-weighted average of neighbours' mean-centred ratings.

    Implements the formula of Resnick et al. (1994) over the `weight`, `neighbor_stars` and
    `neighbor_mean` columns. If `condition` is given, only matching rows are included. The result
    is null if no rows are included.
    """
    weight = col("weight") if condition is None else when(condition, col("weight"))
    deviation = col("neighbor_stars") - col("neighbor_mean")
    return try_divide(F.sum(weight * deviation), F.sum(F.abs(weight)))


def _apply_scale_factor(
    low: Column, high: Column, build_expr: Callable[[float], Column]
) -> Column:
    """Apply `build_expr` to this range's scale factor, which never grows as the range widens."""
    magnitude = greatest(-low, high)
    return (
        when(magnitude > GREATEST_ORDINARY, build_expr(1 / RESCALE_FACTOR))
        .when(magnitude >= LEAST_ORDINARY, build_expr(1.0))
        .otherwise(build_expr(RESCALE_FACTOR))
    )
