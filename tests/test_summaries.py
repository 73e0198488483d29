"""Tests for summaries, lookups and extremes on one week of data with hand-computed expected values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.samples import collect_obs_ids, observations, rows_of, temperatures
from veleta.operators import daytime, extremes, hourly, lookups, profiling, summaries
from veleta.operators.correlation import correlation_matrix
from veleta.operators.standings import snapshot_against_history
from veleta.schemas import EVENT_TIME


def test_city_summary(week):
    assert rows_of(summaries.city_summary(week)) == [
        ("Bogota", 12.66, 9.99, 17.99, 82.0, 7.21),
        ("Cairo", 29.99, 29.98, 30.0, 22.5, 3.54),
        ("Cali", 25.0, 25.0, 25.0, 55.0, None),
        ("London", -2.0, -2.0, -2.0, 90.0, None),
        ("Medellin", 21.49, 18.0, 24.98, 67.5, 10.61),
    ]


def test_wind_and_pressure_summary(week):
    actual = rows_of(summaries.wind_pressure_summary(week))
    assert actual[:2] == [("Bogota", 3.0, 1026.67), ("Cairo", 8.0, 1008.5)]


def test_count_ties_are_broken_by_first_occurrence_or_category_order(week):
    cities = [city for _, city, _ in rows_of(summaries.city_counts(week))]
    categories = [
        category for _, category, _ in rows_of(summaries.category_counts(week))
    ]
    assert cities == ["Bogota", "Medellin", "Cairo", "Cali", "London"]
    assert categories == ["Frío Extremo", "Frío", "Templado", "Cálido", "Calor Extremo"]


def test_row_count_and_time_range(week):
    min_time = datetime(2024, 1, 1, 12, 59, 59)
    max_time = datetime(2024, 1, 7, 18, 15)
    assert rows_of(profiling.row_count(week)) == [(9,)]
    assert rows_of(profiling.time_range(week)) == [(9, 9, min_time, max_time)]


def test_describe_all_supports_typed_observations(week):
    stats_by_column = {
        row.column_name: row for row in profiling.describe_all(week).collect()
    }
    assert stats_by_column["ciudad"][1:6] == (9, 5, "Bogota", 3, None)
    assert stats_by_column["humedad"][5:] == pytest.approx(
        (9, 63.4444, 26.039, 20, 55, 75, 80, 90), 1e-5
    )


def test_lookups(week):
    assert collect_obs_ids(lookups.filter_city(week)) == [4, 5]
    assert collect_obs_ids(lookups.filter_city(week, "Medellín")) == []
    assert collect_obs_ids(lookups.filter_humid(week)) == [1, 2, 3, 9]
    assert collect_obs_ids(lookups.find_first(week, F.col("ciudad") == "Cairo")) == [7]
    assert collect_obs_ids(lookups.find_first(week, F.col("ciudad") == "Lima")) == []
    assert [row[1] for row in rows_of(lookups.top_temperatures(week))] == [
        8,
        7,
        6,
        5,
        4,
    ]
    assert rows_of(lookups.preview(week.repartition(4), n=2), "pos", "obs_id") == [
        (1, 1),
        (2, 2),
    ]


def test_filter_humid_excludes_nan(spark):
    assert (
        collect_obs_ids(
            lookups.filter_humid(observations(spark, [{"humedad": math.nan}]))
        )
        == []
    )


def test_extremes_return_first_row_on_ties(week):
    extremes_df = extremes.snapshot_extremes(week).union(
        extremes.wind_pressure_extremes(week)
    )
    assert dict(rows_of(extremes_df, "extreme", "obs_id")) == {
        "hottest": 8,
        "coldest": 9,
        "most_humid": 1,
        "windiest": 7,
        "highest_pressure": 1,
    }


def test_extremes_omit_all_null_measures(spark):
    null_humidity_df = observations(spark, [{"humedad": None}])
    assert rows_of(extremes.snapshot_extremes(null_humidity_df), "extreme") == [
        ("coldest",),
        ("hottest",),
    ]


def test_daytime_hour_bounds_are_inclusive(week):
    assert rows_of(
        daytime.select_daytime_history(week), "obs_id", "hora_del_dia_local"
    ) == [
        (2, 8),
        (3, 8),
        (4, 13),
        (5, 18),
        (8, 10),
        (9, 13),
    ]


def test_falls_back_to_full_history_without_daytime_rows(spark, week):
    null_time_df = observations(spark, [{"obs_id": 10, EVENT_TIME: None}])
    night_df = week.filter(F.col("obs_id").isin(1, 6, 7)).union(null_time_df)
    assert (
        collect_obs_ids(daytime.filter_daytime(daytime.with_hours_of_day(night_df)))
        == []
    )
    assert collect_obs_ids(
        daytime.select_daytime_history(night_df).filter("used_fallback")
    ) == [1, 6, 7, 10]


def test_string_event_times_are_parsed(week):
    string_time_df = week.withColumn(
        EVENT_TIME, F.concat(F.col(EVENT_TIME).cast("string"), F.lit("Z"))
    )
    assert rows_of(daytime.select_daytime_history(string_time_df)) == rows_of(
        daytime.select_daytime_history(week)
    )


def test_daytime_statistics(week):
    daytime_df = daytime.select_daytime_history(week)
    assert rows_of(daytime.daytime_city_stats(daytime_df))[0] == (
        "Bogota",
        14,
        10,
        17.99,
        78,
        76,
        80,
    )
    assert rows_of(correlation_matrix(daytime_df), "correlation") == [
        (-0.83,),
        (-0.83,),
        (1,),
        (1,),
    ]
    assert dict(
        rows_of(extremes.daytime_extremes(daytime_df), "extreme", "obs_id")
    ) == {
        "hottest": 8,
        "coldest": 9,
        "most_humid": 9,
        "least_humid": 8,
    }


def test_correlation_is_null_when_measure_is_constant_over_complete_pairs(spark):
    pairs = [(0.1, 40.0), (0.1, 50.0), (0.1, 70.0), (30.0, None)]
    df = observations(spark, [{"temperatura": t, "humedad": h} for t, h in pairs])
    assert rows_of(correlation_matrix(df)) == [
        ("humedad", "humedad", 3, 1.0),
        ("humedad", "temperatura", 3, None),
        ("temperatura", "humedad", 3, None),
        ("temperatura", "temperatura", 4, 1.0),
    ]


def test_hourly_profile_aggregates_across_dates_and_cities(week):
    stats_by_hour = {
        hour: stats for hour, *stats in rows_of(hourly.hourly_profile(week))
    }
    assert list(stats_by_hour) == [0, 4, 12, 13, 15, 18, 23]
    assert stats_by_hour[18] == [8.0, 82.5, 3.75, 2]
    assert stats_by_hour[13][0] == 13.99
    details_df = hourly.hourly_details(week).filter("hora = 18")
    assert rows_of(details_df, "pos", "obs_id") == [(1, 4), (2, 9)]


@pytest.mark.parametrize("max_group_rows", [1, 5, 1000])
def test_new_high_or_low_must_be_strictly_outside_historical_range(
    spark, as_if_large, max_group_rows
):
    history_df = temperatures(spark, Bogota=[10, 12, 12, 14])
    snapshot_df = temperatures(spark, Bogota=[9, 10, 13, 14, 15], Cali=[25, 26])
    result_df = snapshot_against_history(snapshot_df, history_df, max_group_rows)
    assert rows_of(
        result_df, "temperatura", "history_rows", "n_colder", "standing"
    ) == [
        (9, 4, 0, "new_low"),
        (10, 4, 0, "within"),
        (13, 4, 3, "within"),
        (14, 4, 3, "within"),
        (15, 4, 4, "new_high"),
        (25, 0, 0, "no_history"),
        (26, 0, 0, "no_history"),
    ]
    assert set(rows_of(result_df, "ciudad", "history_mean")) == {
        ("Bogota", 12),
        ("Cali", None),
    }
