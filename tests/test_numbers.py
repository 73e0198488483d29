import math
import re
import statistics
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.odd_tables import INVALID_NUMBERS
from tests.samples import evaluate_column_function, rows_of, table
from veleta.functions.aggregates import exact_mean, exact_stddev, sample_stddev
from veleta.functions.bands import TEMPERATURE_BANDS, band_order, temperature_category
from veleta.functions.labels import value_label
from veleta.functions.numbers import round_measure, to_number, to_numbers

DECIMAL_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
SMALL_GROUPS = st.lists(st.integers(-5000, 5000), min_size=2, max_size=8)
THOUSANDTHS = [n / 1000 for n in range(-2000, 20_000)]


def parse(text):
    number = float(text) if text and DECIMAL_PATTERN.fullmatch(text) else math.inf
    return number if math.isfinite(number) else None


def test_to_number_parses_all_numeric_formats(spark):
    valid_strings = [
        "20.5",
        "20.50",
        " 20.5 ",
        "+20.500",
        "2.05e+01",
        "205E-1",
        "0020.5",
        ".205e2",
    ]
    assert evaluate_column_function(spark, to_number, "string", valid_strings) == [
        20.5
    ] * len(valid_strings)


def test_to_number_returns_null_for_invalid_input(spark):
    invalid_strings = [
        *INVALID_NUMBERS,
        "12f",
        "1_000",
        "1 2",
        "7\n",
        "e5",
        "1e",
        "--1",
        "1.2.3",
        "inf",
    ]
    assert evaluate_column_function(spark, to_number, "string", invalid_strings) == [
        None
    ] * len(invalid_strings)


@given(st.lists(st.text("019.eE+- \tdx", max_size=5), min_size=300, max_size=300))
def test_single_and_multi_column_parsing_follow_decimal_grammar(spark, texts):
    assert evaluate_column_function(spark, to_number, "string", texts) == [
        parse(text) for text in texts
    ]

    pairs = list(enumerate(zip(texts, reversed(texts))))
    df = table(spark, "i int, a string, b string", [(i, *pair) for i, pair in pairs])
    parsed_df = df.withColumns(to_numbers({name: F.col(name) for name in "ab"}))
    assert rows_of(parsed_df) == [(i, *map(parse, pair)) for i, pair in pairs]


def test_scaled_rounding_is_half_to_even(spark):
    assert evaluate_column_function(
        spark, round_measure, "double", [0.125, 13.995, None]
    ) == [0.12, 14.0, None]
    actual = evaluate_column_function(spark, round_measure, "double", THOUSANDTHS)
    assert actual == [round(x * 100) / 100 for x in THOUSANDTHS]


def test_exact_rounding_uses_binary_float_value(spark):
    actual = evaluate_column_function(
        spark, lambda x: round_measure(x, exact=True), "double", THOUSANDTHS
    )
    assert actual == [round(x, 2) for x in THOUSANDTHS]


def test_labels_have_one_decimal_and_no_thousands_separators(spark):
    values = [*THOUSANDTHS, -0.0, 1e-9, 1_234_567.85, 1e15]
    assert evaluate_column_function(spark, value_label, "double", values) == [
        f"{x:.1f}°C" for x in values
    ]


def test_labels_use_requested_units(spark):
    actual = evaluate_column_function(
        spark, lambda x: value_label(x, 0, units="imperial"), "double", [70.5, None]
    )
    assert actual == ["70°F", None]


def test_boundary_value_falls_in_warmer_band(spark):
    values = [9.99, 10.0, 17.99, 18.0, 24.99, 25.0, 29.99, 30.0, None]
    actual = evaluate_column_function(
        spark, lambda t: band_order(temperature_category(t)), "double", values
    )
    assert actual == [1, 2, 2, 3, 3, 4, 4, 5, None]


def test_bands_accept_custom_ascending_thresholds(spark):
    thresholds = (50, 64, 77, 86)
    assert evaluate_column_function(
        spark, lambda t: temperature_category(t, thresholds), "double", [70.0]
    ) == [TEMPERATURE_BANDS[2]]
    with pytest.raises(ValueError, match="ascending"):
        temperature_category(F.lit(1), thresholds[::-1])


@pytest.mark.parametrize("scale", [100, 100_000])
@given(st.lists(SMALL_GROUPS, min_size=60, max_size=60))
def test_exact_statistics_match_rational_arithmetic(spark, scale, groups):
    rows = [(key, n / scale) for key, group in enumerate(groups) for n in group]
    df = table(spark, "key int, x double", rows).repartition(5)
    actual = rows_of(df.groupBy("key").agg(exact_mean("x"), exact_stddev("x")))
    for (_, mean, stddev), group in zip(actual, groups, strict=True):
        exact_values = [Fraction(n, scale) for n in group]
        assert round(mean * 100) == round(float(statistics.mean(exact_values)) * 100)
        assert mean == pytest.approx(
            float(statistics.mean(exact_values)), rel=1e-15, abs=1e-16
        )
        assert stddev == pytest.approx(statistics.stdev(exact_values), abs=1e-12)


def test_exact_mean_returns_nearest_double_on_rounding_tie(spark):
    df = table(spark, "x double", [(0.1,), (0.2,), (0.3,), (0.02,), (None,)])
    assert df.agg(exact_mean("x")).first()[0] == 0.155


def test_exact_mean_handles_very_large_values(spark):
    df = table(spark, "x double", [(1e30,), (3e30,), (2.5,)])
    assert df.agg(exact_mean("x")).first()[0] == pytest.approx(4e30 / 3)


def test_stddev_is_null_for_single_value_and_zero_for_constant_values(spark):
    df = table(
        spark, "key int, x double", [(1, 0.1), *[(2, 0.1)] * 7, (3, None)]
    ).repartition(3)
    actual = rows_of(df.groupBy("key").agg(sample_stddev("x"), exact_stddev("x")))
    assert actual == [(1, None, None), (2, 0.0, 0.0), (3, None, None)]


def test_exact_stddev_preserves_decimal_precision_at_large_magnitudes(spark):
    values = [12_345_678.001, 12_345_678.026, 12_345_678.051]
    rows = (
        [(1, x) for x in values]
        + [(2, x) for x in (0.5, 0.525, 0.55)]
        + [(3, 1e30), (3, 3e30)]
    )
    actual = rows_of(
        table(spark, "key int, x double", rows).groupBy("key").agg(exact_stddev("x"))
    )
    assert actual == [(1, 0.025), (2, 0.025), (3, pytest.approx(2**0.5 * 1e30))]
