"""Numeric expressions that safely handle nulls, NaN and constant inputs under ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive bound on the absolute binary exponent of any finite, nonzero double.
_EXPONENT_LIMIT = 1100


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is neither NaN nor infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def zero_if_below(value: Column | str, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to remove rounding noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative values."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def quantile_position(count: Column | str, quantile: float) -> Column:
    """Return the zero-based index of a quantile among ``count`` ascending values.

    All quantiles in this library use the same rule: ``(count - 1) * quantile``, rounded half up. It
    always selects an observed value, so the median of 10, 20, 30, 40 is 30. None of Spark's
    ``percentile`` functions follows this rule.
    """
    return F.floor((as_column(count) - 1) * float(quantile) + 0.5)


def array_quantile(values: Column | str, quantile: float) -> Column:
    """Return a quantile of a small array without nulls, or null if the array is empty."""
    return F.get(
        F.sort_array(values), quantile_position(F.size(values), quantile).cast("int")
    )


def log_bucket(value: Column | str, buckets_per_octave: int = 256) -> Column:
    """Return an order-preserving log-scale bucket index, with null lowest and NaN highest.

    Each doubling of ``value`` spans ``buckets_per_octave`` buckets regardless of scale, so a sort
    can be range-partitioned without an extra pass to find the value range.
    """
    value = as_column(value).cast("double")
    sentinel = 2 * _EXPONENT_LIMIT * buckets_per_octave + 1
    exponent = F.least(F.log2(F.abs(value)), F.lit(float(_EXPONENT_LIMIT)))
    magnitude = F.floor((exponent + _EXPONENT_LIMIT) * buckets_per_octave)
    bucket = F.when(F.isnan(value), sentinel).otherwise(F.signum(value) * magnitude)
    return F.coalesce(bucket.cast("long"), F.lit(-sentinel))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate to the Pearson correlation; null for a constant input, where ``corr`` would fail."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def max_ignore_nan(value: Column | str) -> Column:
    """Aggregate to the maximum, ignoring NaN unless all values are NaN, unlike Spark's ``max``."""
    return F.coalesce(F.max(F.when(~F.isnan(value), as_column(value))), F.max(value))
