"""Bucketing of temperatures into five bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names from coldest to hottest, and the thresholds between them in °C.
TEMPERATURE_BANDS = ("Frío Extremo", "Frío", "Templado", "Cálido", "Calor Extremo")
CELSIUS_THRESHOLDS = (10, 18, 25, 30)


def temperature_category(
    temperature: Column, thresholds: Sequence[float] = CELSIUS_THRESHOLDS
) -> Column:
    """Return a temperature's band name, or null for null input. Lower bounds are inclusive."""
    if len(thresholds) != len(TEMPERATURE_BANDS) - 1 or list(thresholds) != sorted(
        thresholds
    ):
        raise ValueError(
            f"Expected {len(TEMPERATURE_BANDS) - 1} ascending cuts, got {thresholds!r}"
        )
    category = F.when(temperature >= thresholds[-1], TEMPERATURE_BANDS[-1])
    for band, threshold in zip(TEMPERATURE_BANDS, thresholds):
        category = category.when(temperature < threshold, band)
    return category


def band_order(category: Column) -> Column:
    """Return a band's sort position, from 1 (coldest) to 5 (hottest)."""
    return F.array_position(F.lit(list(TEMPERATURE_BANDS)), category).cast("int")
