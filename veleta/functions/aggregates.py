"""Aggregates whose results do not depend on row order or partitioning.

Floating-point sums vary in their last bits with summation order, which is enough to change a
rounded mean that falls on a tie. The exact aggregates sum decimal values instead. Stations report
at most two decimal places, so nearly all values are summed as integer hundredths at the speed of a
plain ``sum``; only the remaining values need slower high-precision decimal arithmetic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude, nine trillion values can be summed as hundredths without 64-bit overflow.
_HUNDREDTHS_LIMIT = 1e4
_WIDE_DECIMAL = "decimal(38,18)"
_WIDE_DECIMAL_LIMIT = 1e20
# Standard deviations use fixed-point arithmetic with ten decimal places.
_SCALE_FACTOR = 10**10
_INTEGER_DECIMAL = "decimal(38,0)"
# Round square roots to this scale so a standard deviation of exactly 0.025 equals the double 0.025.
_SQRT_DIGITS = 12


def _to_hundredths(value: Column) -> Column:
    """Convert ``value`` to integer hundredths, or null if it is out of range or loses precision."""
    scaled = F.rint(value * 100)
    return F.when(
        (scaled / 100 == value) & (F.abs(value) < _HUNDREDTHS_LIMIT),
        scaled.cast("long"),
    )


def exact_mean(column: str) -> Column:
    """Return the double nearest to the column's exact decimal mean, or null if it has no values.

    Falls back to the floating-point mean for groups whose sum exceeds 38 digits.
    """
    value = F.col(column)
    hundredths = _to_hundredths(value)
    wide_value = F.when(hundredths.isNull(), value)
    narrow_sum = F.zeroifnull(F.sum(hundredths)).cast("decimal(20,0)") / 100
    total = F.when(F.count(wide_value) == 0, narrow_sum).when(
        F.max(F.abs(wide_value)) < _WIDE_DECIMAL_LIMIT,
        narrow_sum + F.try_sum(wide_value.try_cast(_WIDE_DECIMAL)),
    )
    return F.coalesce(F.try_divide(total, F.count(value)).cast("double"), F.avg(value))


def exact_stddev(column: str) -> Column:
    """Return the sample standard deviation from exact sums of values at ten decimal places.

    Intended for reports that round the result. Falls back to floating point only for groups whose
    squares exceed 38 digits.
    """
    value, n = F.col(column), F.count(column)
    hundredths = _to_hundredths(value)
    wide_value = F.when(hundredths.isNull(), value)
    wide_scaled = (wide_value.try_cast("decimal(19,10)") * _SCALE_FACTOR).cast(
        "decimal(19,0)"
    )

    def sum_fixed_point(narrow_sum: Column, scale: int, wide_term: Column) -> Column:
        scaled = F.try_multiply(
            F.zeroifnull(narrow_sum).cast(_INTEGER_DECIMAL), F.lit(scale)
        )
        return F.when(F.count(wide_value) == 0, scaled).otherwise(
            F.try_add(scaled, F.try_sum(wide_term))
        )

    total = sum_fixed_point(F.sum(hundredths), _SCALE_FACTOR // 100, wide_scaled)
    narrow_sum_sq = F.sum((hundredths * hundredths).cast("decimal(18,0)"))
    sum_sq = sum_fixed_point(
        narrow_sum_sq, (_SCALE_FACTOR // 100) ** 2, wide_scaled * wide_scaled
    )
    # Center on an integer near the mean to avoid precision loss when casting to double.
    remainder = F.try_mod(total, n)
    center = F.try_divide(total - remainder, n).cast(_INTEGER_DECIMAL)
    centered_sum_sq = F.try_subtract(
        sum_sq, F.try_multiply(center, total + remainder)
    ).cast("double")
    sum_sq_dev = centered_sum_sq - F.try_divide(remainder.cast("double") ** 2, n)
    stddev = F.when(
        F.count(wide_scaled) == F.count(wide_value),
        F.sqrt(F.try_divide(sum_sq_dev, n - 1)) / _SCALE_FACTOR,
    )
    return F.round(F.coalesce(stddev, sample_stddev(column)), _SQRT_DIGITS)


def alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    """Alias each aggregate expression with its key."""
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def count_rows(condition: Column, weight_col: str | None = None) -> Column:
    """Count the rows matching ``condition``, optionally weighted by ``weight_col``."""
    return (
        F.zeroifnull(F.sum(F.when(condition, F.col(weight_col))))
        if weight_col
        else F.count_if(condition)
    )


def varies(column: str) -> Column:
    """Check whether a group has at least two distinct values.

    Compares min and max because a computed variance is subject to rounding error.
    """
    return F.min(column) < F.max(column)


def sample_stddev(column: str) -> Column:
    """Return the sample standard deviation: null for under two values, exactly 0 if constant."""
    return F.when(varies(column), F.stddev_samp(column)).when(F.count(column) > 1, 0.0)


def _sortable_struct(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    return F.struct(*order_by, *[name for name in columns if name not in order_by])


def first_row(order_by: Sequence[str], columns: Sequence[str] = ()) -> Column:
    """Return a struct of ``order_by`` and ``columns`` for the first row, sorting nulls first."""
    return F.min(_sortable_struct(order_by, columns))


def last_row(order_by: Sequence[str], columns: Sequence[str] = ()) -> Column:
    """Return a struct of ``order_by`` and ``columns`` for the last row, sorting nulls first."""
    return F.max(_sortable_struct(order_by, columns))
