"""Text labels for chart values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from veleta.functions.numbers import format_decimals


def value_label(
    value: Column, digits: int = 1, suffix: str | None = None, units: str = "metric"
) -> Column:
    """Format a value with fixed decimals and a suffix (default: the ``units`` temperature unit)."""
    if suffix is None:
        suffix = "°C" if units == "metric" else "°F"
    return F.concat(format_decimals(value, digits), F.lit(suffix))
