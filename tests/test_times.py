from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PySparkException

from tests.samples import MONDAY_1PM, evaluate_column_function
from veleta.functions import times

# This local time does not exist in the test session's time zone: it falls in the DST gap.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 0, 250_000)


def test_converts_epoch_seconds_to_utc(spark):
    actual = evaluate_column_function(
        spark, times.epoch_to_utc, "long", [1_704_114_000, -1, 2**32, 2**62, None]
    )
    far_future = datetime(2106, 2, 7, 6, 28, 16)
    assert actual == [
        MONDAY_1PM,
        datetime(1969, 12, 31, 23, 59, 59),
        far_future,
        None,
        None,
    ]


def test_parse_timestamp_applies_utc_offsets(spark):
    inputs = [
        "2024-01-01 13:00:00",
        "2024-01-01T13:00:00.000Z",
        "2024-01-01T08:00:00-05:00",
        "2024-01-01 18:30:00+05:30",
        "2024-01-01 12:30:00-00:30",
    ]
    assert evaluate_column_function(spark, times.parse_timestamp, "string", inputs) == [
        MONDAY_1PM
    ] * len(inputs)


def test_parsing_invalid_timestamp_returns_null_or_raises(spark):
    out_of_range = ["2023-02-29 00:00:00", "2024-01-01 24:00:00"]
    inputs = [*out_of_range, "2024-01-01", "2024-01-01 13:00:00\n", ""]
    assert evaluate_column_function(
        spark, times.try_parse_timestamp, "string", inputs
    ) == [None] * len(inputs)
    assert evaluate_column_function(spark, times.parse_timestamp, "string", [None]) == [
        None
    ]
    with pytest.raises(PySparkException, match="Not a valid time: ayer"):
        evaluate_column_function(spark, times.parse_timestamp, "string", ["ayer"])


@pytest.mark.parametrize(
    "function, expected",
    [
        (times.epoch_seconds, 1_710_037_800.25),
        (times.format_timestamp, "2024-03-10 02:30:00.250000"),
        (times.local_time, datetime(2024, 3, 9, 21, 30, 0, 250_000)),
        (times.hour_start, datetime(2024, 3, 10, 2)),
        (times.weekday_name, "Domingo"),
        (lambda col: times.weekday_name(col, "en"), "Sunday"),
    ],
)
def test_results_are_independent_of_session_time_zone(spark, function, expected):
    assert evaluate_column_function(
        spark, function, "timestamp_ntz", [DST_GAP_TIME, None]
    ) == [expected, None]


def test_format_timestamp_omits_zero_fractional_seconds(spark):
    actual = evaluate_column_function(
        spark, times.format_timestamp, "timestamp_ntz", [MONDAY_1PM]
    )
    assert actual == ["2024-01-01 13:00:00"]


def test_utc_literal_converts_timezone_aware_datetime(spark):
    bogota_time = datetime(2024, 1, 1, 8, tzinfo=timezone(timedelta(hours=-5)))
    assert evaluate_column_function(
        spark, lambda _: times.utc_literal(bogota_time), "int", [0]
    ) == [MONDAY_1PM]
