"""Per-bucket key formulas as Spark column expressions.

The operation order of every formula is fixed: keys are compared bit for bit
between runs, and a changed association changes the last bit.  Division goes
through ``try_divide`` so that a zero denominator yields null instead of an
ANSI error or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def chord_gradient(lo_id, hi_id, lo_value, hi_value) -> Column:
    """Slope of the line through (lo_id, lo_value) and (hi_id, hi_value)."""
    return F.try_divide(_c(hi_value) - _c(lo_value), (_c(hi_id) - _c(lo_id)).cast("double"))


def chord_intercept(lo_id, lo_value, gradient) -> Column:
    """Intercept at global rank 0 of the chord with the given gradient."""
    return _c(lo_value) - _c(gradient) * _c(lo_id).cast("double")


def chord_residual(rank, value, gradient, intercept) -> Column:
    """abs(g*rank + b - value): how far a point lies from the chord."""
    return F.abs(_c(gradient) * _c(rank).cast("double") + _c(intercept) - _c(value))


def quadratic_coefficient(gradient, intercept) -> Column:
    """q = 0 when the intercept is 0, else g / (2*b)."""
    b = _c(intercept)
    return F.when(b == F.lit(0.0), F.lit(0.0)).otherwise(F.try_divide(_c(gradient), F.lit(2.0) * b))


def min_scale_factor(q, width) -> Column:
    """zmin = 2 when q >= 0, else 2 / (1 + q*(2*w - 1)); null on a zero denominator."""
    q = _c(q)
    w = _c(width)
    return F.when(q >= F.lit(0.0), F.lit(2.0)).otherwise(
        F.try_divide(F.lit(2.0), F.lit(1.0) + q * (F.lit(2.0) * w - F.lit(1.0)))
    )


def quadratic_span(q, x) -> Column:
    """q*x*x + x, the unscaled quadratic of x (called d for a bucket width)."""
    x = _c(x)
    return _c(q) * x * x + x


def scale_factor(k, n, q, width, zmin) -> Column:
    """z = t when t > zmin, else zmin, with t = (K*n)/d; null for zero d or null zmin."""
    zmin = _c(zmin)
    t = F.try_divide(_c(k) * _c(n).cast("double"), quadratic_span(q, width))
    return F.when(t.isNull() | zmin.isNull(), F.lit(None).cast("double")).when(t > zmin, t).otherwise(zmin)


def predict(x, q, z) -> Column:
    """M(x; q, z) = z*(q*x*x + x)."""
    return _c(z) * quadratic_span(q, x)


def interpolate(x, x0, x1, y0, y1) -> Column:
    """y0 + ((x - x0)/(x1 - x0))*(y1 - y0): the linear map of [x0, x1] onto [y0, y1]."""
    return _c(y0) + F.try_divide(_c(x) - _c(x0), _c(x1) - _c(x0)) * (_c(y1) - _c(y0))


def usable_k(k) -> Column:
    """K when it is finite and positive, else 1: the span unit of an ordered key."""
    k = _c(k)
    ok = k.isNotNull() & ~F.isnan(k) & (k > F.lit(0.0)) & (k != F.lit(float("inf")))
    return F.when(ok, k).otherwise(F.lit(1.0))
