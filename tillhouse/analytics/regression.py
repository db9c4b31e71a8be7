"""Per-category linear regression of units sold on product rating and review count.

All models are fitted from a single aggregation of cross-product sums. The sums are exact integers, so a
category of any size can be distributed across all tasks and the result is independent of partitioning.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.marts.products import reviewed
from tillhouse.operators.frames import alias_columns

_RATING_SCALE = 10


def fit_units_sold(product_totals_df: DataFrame) -> DataFrame:
    """Return the least-squares intercept, weights and R squared per category, or nulls if the fit isn't unique."""
    # x is the rating in tenths, y the review count and z the units sold.
    variables = {
        "x": F.col("rating") * _RATING_SCALE,
        "y": F.col("reviews"),
        "z": F.col("total_quantity"),
    }
    observations_df = reviewed(product_totals_df).select(
        "category",
        *[value.cast("decimal(18,0)").alias(name) for name, value in variables.items()],
    )
    sums_df = observations_df.groupBy("category").agg(
        *[F.sum(u).alias(u) for u in variables],
        *[
            F.sum(F.col(u) * F.col(v)).alias(u + v)
            for u, v in combinations_with_replacement(variables, 2)
        ],
        *alias_columns(
            n=F.count("*"),
            lowest=F.min(F.struct("x", "y")),
            highest=F.max(F.struct("x", "y")),
        ),
    )

    xx, xy, xz, yy, yz, zz = (
        _scaled_covariance(u, v) for u, v in combinations_with_replacement(variables, 2)
    )
    determinant = F.when(~_is_collinear(), xx * yy - xy * xy)
    x_weight = F.try_divide(xz * yy - yz * xy, determinant)
    y_weight = F.try_divide(yz * xx - xz * xy, determinant)
    return sums_df.select(
        "category",
        *alias_columns(
            products=F.col("n"),
            intercept=(F.col("z") - x_weight * F.col("x") - y_weight * F.col("y"))
            / F.col("n"),
            rating_weight=x_weight * _RATING_SCALE,
            reviews_weight=y_weight,
            r_squared=_clamp_to_unit_interval(
                F.try_divide(x_weight * xz + y_weight * yz, zz)
            ),
        ),
    )


def _scaled_covariance(u: str, v: str) -> Column:
    """Return the covariance times n squared, subtracting in exact arithmetic to avoid catastrophic cancellation."""
    return (F.col("n") * F.col(u + v) - F.col(u) * F.col(v)).cast("double")


def _is_collinear() -> Column:
    """Check whether all points lie on ax + by + c = 0, the line through the two extreme points.

    The sum of squares of the left-hand side is expanded in terms of the exact sums. A floating-point determinant
    can't distinguish zero from near zero, and an exact one would exceed the 38-digit decimal precision limit.
    """
    n, x, y, xx, xy, yy = map(F.col, ("n", "x", "y", "xx", "xy", "yy"))
    a = F.col("highest.y") - F.col("lowest.y")
    b = F.col("lowest.x") - F.col("highest.x")
    c = -(a * F.col("lowest.x") + b * F.col("lowest.y"))
    return (
        a * a * xx + b * b * yy + c * c * n + 2 * (a * b * xy + a * c * x + b * c * y)
        == 0
    )


def _clamp_to_unit_interval(value: Column) -> Column:
    return F.when(value > 1, 1.0).when(value < 0, 0.0).otherwise(value)
