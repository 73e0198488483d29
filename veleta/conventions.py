"""Units, language and temperature bands, kept in the session config so all stages share them."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from veleta.functions.bands import CELSIUS_THRESHOLDS
from veleta.schemas import HUMIDITY, PRESSURE, TEMPERATURE, WIND
from veleta.session import clone_session

UNITS_CONF_KEY = "spark.veleta.units"
LANG_CONF_KEY = "spark.veleta.lang"
BAND_THRESHOLDS_CONF_KEY = "spark.veleta.band.cuts"

# Temperature and wind speed suffixes for each unit system.
UNIT_SYMBOLS = {"metric": ("°C", " m/s"), "imperial": ("°F", " mph")}


@dataclass(frozen=True)
class Conventions:
    """Units and language for API requests, which also determine temperature bands and labels.

    ``cuts`` holds the band thresholds; if empty, the defaults for the unit system apply.
    Stored values are never converted, so use a separate store for each unit system.
    """

    units: str = "metric"
    lang: str = "es"
    cuts: tuple[float, ...] = ()

    def __post_init__(self):
        if self.units not in UNIT_SYMBOLS:
            raise ValueError(
                f"Expected units from {tuple(UNIT_SYMBOLS)}, got {self.units!r}"
            )

    @classmethod
    def of(cls, spark: SparkSession) -> "Conventions":
        """Read the conventions from the session config."""
        get_conf = spark.conf.get
        thresholds = tuple(
            float(value)
            for value in get_conf(BAND_THRESHOLDS_CONF_KEY, "").split(",")
            if value
        )
        return cls(
            get_conf(UNITS_CONF_KEY, cls.units),
            get_conf(LANG_CONF_KEY, cls.lang),
            thresholds,
        )

    def session(self, spark: SparkSession) -> SparkSession:
        """Return a clone of ``spark`` configured with these conventions for a single run."""
        thresholds = ",".join(map(str, self.cuts))
        settings = {
            UNITS_CONF_KEY: self.units,
            LANG_CONF_KEY: self.lang,
            BAND_THRESHOLDS_CONF_KEY: thresholds,
        }
        return clone_session(spark, settings)

    @property
    def weekday_lang(self) -> str:
        """The language for weekday names: Spanish if ``lang`` is ``es``, otherwise English."""
        return "es" if self.lang == "es" else "en"

    @property
    def band_cuts(self) -> tuple[float, ...]:
        """The thresholds that separate the five temperature bands."""
        if self.cuts or self.units == "metric":
            return self.cuts or CELSIUS_THRESHOLDS
        return tuple((celsius * 9 + 160) / 5 for celsius in CELSIUS_THRESHOLDS)

    def suffix(self, measure: str) -> str:
        """Return the unit suffix for a measure's chart labels."""
        temp_unit, wind_unit = UNIT_SYMBOLS[self.units]
        return {
            TEMPERATURE: temp_unit,
            HUMIDITY: "%",
            WIND: wind_unit,
            PRESSURE: " hPa",
        }.get(measure, "")
