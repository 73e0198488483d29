import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.samples import rows_of, temperatures
from veleta.operators import charts, distributions, quantiles
from veleta.sources.datasets import read_table


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(week):
    assert rows_of(distributions.histogram(week)) == [
        (1, -2.0, 4.4, 1),
        (2, 4.4, 10.8, 2),
        (3, 10.8, 17.2, 0),
        (4, 17.2, 23.6, 2),
        (5, 23.6, 30.0, 4),
    ]


def test_value_on_decimal_bin_edge_falls_in_next_bin(spark):
    df = temperatures(spark, Bogota=[0.1, 0.2, 0.3, 0.4, 0.5, 0.6])
    assert [row[-1] for row in rows_of(distributions.histogram(df))] == [1, 1, 1, 1, 2]


def test_constant_column_has_unit_range_and_no_density_curve(spark):
    constant_df = temperatures(spark, Bogota=[20, 20])
    assert rows_of(distributions.histogram(constant_df))[2] == (3, 19.9, 20.1, 2)
    assert distributions.density_curve(constant_df).isEmpty()


def test_density_follows_scotts_rule(week):
    first, *_, last = rows_of(distributions.density_curve(week))
    assert first[:4] == pytest.approx((0, -2, 6.883952, 0.009457), abs=1e-6)
    assert last[:4] == pytest.approx((199, 30, 6.883952, 0.025764), abs=1e-6)


def test_density_matches_full_kernel_sum_far_from_data(spark):
    values = np.append(np.random.default_rng(0).normal(15, 1, 3000).round(2), 900)
    _, grid, bandwidth, density, _ = np.transpose(
        rows_of(distributions.density_curve(temperatures(spark, Bogota=values)))
    )
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth[0]) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(density, expected, rtol=1e-9, atol=1e-300)


def test_box_whiskers_end_at_last_value_within_fence(spark):
    df = temperatures(spark, Cairo=[30, 31, 32, 33, 34, 50])
    expected_stats = ("Calor Extremo", 5, 6, 31.25, 32.5, 33.75, 30.0, 34.0, 1)
    assert rows_of(distributions.box_stats(df)) == [expected_stats]
    assert rows_of(distributions.box_outliers(df), "temperatura", "side") == [
        (50.0, "high")
    ]


def test_value_on_fence_is_not_an_outlier(spark):
    on_fence_df = temperatures(spark, Cairo=[30, 30.1, 30.2, 30.3, 30.6])
    assert distributions.box_outliers(on_fence_df).isEmpty()


def test_whisker_is_clamped_to_quartile(spark):
    skewed_df = temperatures(spark, Cairo=[30, 30, 30, 70])
    assert rows_of(distributions.box_stats(skewed_df), "q75", "whisker_high") == [
        (40.0, 40.0)
    ]


@given(st.lists(st.integers(-50, 50).map(lambda n: n / 7), min_size=2, max_size=200))
def test_statistics_across_multiple_ranges_match_numpy(spark, as_if_large, values):
    (actual,) = rows_of(
        quantiles.describe_column(temperatures(spark, Cali=values), "temperatura")
    )
    five_number_summary = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    expected = (
        len(values),
        np.mean(values),
        np.std(values, ddof=1),
        *five_number_summary,
    )
    assert actual == pytest.approx(expected, abs=1e-9)


def test_large_and_small_group_paths_return_same_statistics(
    spark, odd_dir, as_if_large
):
    history_df = read_table(spark, odd_dir, "weather_history")
    distributed_stats_df = quantiles.describe_measures(history_df, max_group_rows=20)
    assert_same_rows(
        rows_of(distributed_stats_df), rows_of(quantiles.describe_measures(history_df))
    )


def test_bar_chart_includes_labels_and_error_bars(week):
    bars_df = charts.bar_chart(week, ["temperatura", "presion"])
    actual = rows_of(
        bars_df.filter("pos IN (3, 4)"), "pos", "ciudad", "label", "ci_low", "ci_high"
    )
    assert actual == [
        (3, "Cali", "1011.0 hPa", None, None),
        (3, "Cali", "25.0°C", None, None),
        (4, "Cairo", "1008.5 hPa", 1008.0, 1009.0),
        (4, "Cairo", "30.0°C", 29.98, 30.0),
    ]
