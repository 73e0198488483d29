"""Test the contents of the report tables and how many times each report scans its input."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.samples import observations, rows_of
from veleta.operators import charts, distributions, extremes
from veleta.operators.correlation import correlation_matrix
from veleta.plans import reports, storage
from veleta.plans.reports import read_report


def with_scan_counter(df):
    """Return an instrumented ``df`` and a function that reports how many times it was scanned."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    n_rows = df.count()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return (
        df.repartition(2).mapInArrow(count_rows, df.schema),
        lambda: rows_read.value / n_rows,
    )


def test_climate_report_writes_expected_tables(store, week):
    reports.climate_report(store, week)
    expected = {
        "city_summary": [
            ("Bogota", 12.66, 9.99, 17.99, 82.0, 7.21),
            ("Cairo", 29.99, 29.98, 30.0, 22.5, 3.54),
            ("Cali", 25.0, 25.0, 25.0, 55.0, None),
            ("London", -2.0, -2.0, -2.0, 90.0, None),
            ("Medellin", 21.49, 18.0, 24.98, 67.5, 10.61),
        ],
        "city_counts": [
            (1, "Bogota", 3),
            (2, "Medellin", 2),
            (3, "Cairo", 2),
            (4, "Cali", 1),
            (5, "London", 1),
        ],
        "category_counts": [
            (1, "Frío Extremo", 2),
            (2, "Frío", 2),
            (3, "Templado", 2),
            (4, "Cálido", 2),
            (5, "Calor Extremo", 1),
        ],
        "extremes": [
            ("coldest", 9, "London", -2.0),
            ("hottest", 8, "Cairo", 30.0),
            ("most_humid", 1, "Bogota", 90.0),
        ],
        "humidity": [(9, 571 / 9, (48_818 / 72) ** 0.5, 20.0, 55.0, 75.0, 80.0, 90.0)],
    }
    for name, expected_rows in expected.items():
        assert_same_rows(rows_of(read_report(store, "climate", name)), expected_rows)


def test_preaggregated_charts_match_row_level_charts_within_four_scans(
    spark, store, week
):
    repeated_temps = [{"obs_id": 10 + i, "temperatura": 11.0 + i % 2} for i in range(8)]
    input_df = week.union(observations(spark, repeated_temps))
    instrumented_df, get_scan_count = with_scan_counter(input_df)
    reports.chart_report(store, instrumented_df)
    assert get_scan_count() <= 4
    expected = {
        "bars": charts.bar_chart(input_df, ["temperatura"]),
        "histogram": distributions.histogram(input_df),
        "density": distributions.density_curve(input_df),
        "box_stats": distributions.box_stats(input_df),
    }
    for name, expected_df in expected.items():
        assert_same_rows(
            rows_of(read_report(store, "charts", name)), rows_of(expected_df)
        )
    outliers_df = read_report(store, "charts", "box_outliers")
    assert rows_of(outliers_df, "obs_id", "fence_low", "fence_high") == [(3, 9.5, 13.5)]


def test_daytime_report_scans_history_twice(store, week, monkeypatch):
    instrumented_df, get_scan_count = with_scan_counter(week)
    with monkeypatch.context() as patch:
        patch.setattr(store, "read", lambda _: instrumented_df)
        reports.daytime_report(store)
    assert get_scan_count() == 2
    assert rows_of(read_report(store, "daytime", "city_stats")) == [
        ("Bogota", 14.0, 10.0, 17.99, 78.0, 76.0, 80.0),
        ("Cairo", 30.0, 30.0, 30.0, 20.0, 20.0, 20.0),
        ("London", -2.0, -2.0, -2.0, 90.0, 90.0, 90.0),
        ("Medellin", 21.49, 18.0, 24.98, 67.5, 60.0, 75.0),
    ]
    extreme_rows = rows_of(
        read_report(store, "daytime", "extremes"), "extreme", "obs_id"
    )
    assert extreme_rows == [
        ("coldest", 9),
        ("hottest", 8),
        ("least_humid", 8),
        ("most_humid", 9),
    ]


def test_daytime_report_falls_back_to_full_history_without_daytime_rows(store, week):
    storage.append_history(store, week.filter("obs_id IN (1, 6, 7)"))
    reports.daytime_report(store)
    city_means = rows_of(
        read_report(store, "daytime", "city_stats"), "ciudad", "temperatura_promedio"
    )
    assert city_means == [("Bogota", 9.99), ("Cairo", 29.98), ("Cali", 25.0)]


def test_extremes_are_computed_in_single_scan(week):
    instrumented_df, get_scan_count = with_scan_counter(week)
    actual = rows_of(
        extremes.wind_pressure_extremes(instrumented_df), "extreme", "obs_id"
    )
    assert (
        actual == [("highest_pressure", 1), ("windiest", 7)] and get_scan_count() == 1
    )


@pytest.mark.parametrize("spike", [2_147_483_647.0, 1e12, 1e300])
def test_outlier_in_incomplete_pair_does_not_affect_correlation(spark, spike):
    rng = np.random.default_rng(0)
    temperatures = rng.normal(20, 5, 1_000)
    humidities = 100 - 2 * temperatures + rng.normal(0, 6, 1_000)
    rows = [{"temperatura": t, "humedad": h} for t, h in zip(temperatures, humidities)]
    rows.append({"temperatura": spike, "humedad": None})
    instrumented_df, get_scan_count = with_scan_counter(observations(spark, rows))
    _, off_diagonal, transposed, diagonal = rows_of(
        correlation_matrix(instrumented_df, digits=None)
    )
    expected = pytest.approx(np.corrcoef(temperatures, humidities)[0, 1], abs=1e-9)
    assert (
        off_diagonal[2:] == transposed[2:] == (1_000, expected)
        and get_scan_count() == 1
    )
    assert diagonal[3] is None or diagonal[3] == pytest.approx(1)
