"""Test outlier trimming, clustering and regression against brute-force results and held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, read_pandas
from tests.samples import observations, rows_of, temperatures
from veleta.jobs import models
from veleta.operators import regression
from veleta.operators.clustering import FEATURES, climate_clusters
from veleta.operators.trimming import trim_temperature_outliers
from veleta.sources.datasets import read_table


def reference_trim_outliers(values):
    remaining, n_passes = np.array(values, float), 0
    while True:
        q25, q75 = np.quantile(remaining, [0.25, 0.75])
        is_inlier = (
            np.maximum(q25 - remaining, remaining - q75) <= 1.5 * (q75 - q25) + 1e-9
        )
        if is_inlier.all():
            return (
                len(values),
                len(remaining),
                n_passes,
                remaining.mean(),
                remaining.min(),
                remaining.max(),
            )
        remaining = remaining[is_inlier]
        n_passes = n_passes + 1


@pytest.mark.parametrize(
    "max_group_rows, threshold", [(1000, "10m"), (3, "10m"), (50, "-1")]
)
def test_outlier_trimming_matches_brute_force(
    spark, with_settings, max_group_rows, threshold
):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    temps_by_city = {
        "Spiky": np.random.default_rng(1).standard_cauchy(60).round(1),
        "Peeling": [1, 2, 3, 4, 5, 6, 12, 14.6, 40],
        "Flat": [7, 7, 7, 7, 7.01],
        "Fence": [30, 30.1, 30.2, 30.3, 30.6],
        "Pair": [0, 100],
        "Single": [5],
    }
    actual_df = trim_temperature_outliers(
        temperatures(spark, **temps_by_city), max_group_rows
    )
    assert_same_rows(
        rows_of(actual_df),
        [
            (city, *reference_trim_outliers(temps_by_city[city]))
            for city in temps_by_city
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir", "odd_dir"])
def test_clusters_converge_and_outperform_temperature_split(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual_pdf = (
        models.city_climate_clusters(spark, data_dir)
        .toPandas()
        .sort_values(list(FEATURES))
    )
    city_groups = read_pandas(data_dir, "weather_history").groupby("ciudad")
    means = city_groups[list(FEATURES.values())].mean().dropna()
    assert sorted(actual_pdf.ciudad) == sorted(means.index)
    np.testing.assert_allclose(actual_pdf[list(FEATURES)], means.loc[actual_pdf.ciudad])

    points = (
        ((means - means.mean()) / means.std(ddof=0)).loc[actual_pdf.ciudad].to_numpy()
    )
    assert set(actual_pdf.cluster_id) == set(range(5))
    centroids = np.array(
        [points[actual_pdf.cluster_id == i].mean(axis=0) for i in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), actual_pdf.cluster_id]
    np.testing.assert_allclose(actual_pdf.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    baseline_inertia = sum(
        group.var(axis=0).sum() * len(group) for group in np.array_split(points, 5)
    )
    assert (assigned_distances**2).sum() <= baseline_inertia + 1e-9


@pytest.mark.parametrize(
    "means, n_clusters",
    [
        ([], 0),
        ([5], 1),
        ([5] * 9, 1),
        ([1, 1, 1, 2, 2, 9, 9], 3),
        ([0] * 30 + [1, 2, 3, 4], 5),
    ],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_points(
    spark, means, n_clusters
):
    cities_df = temperatures(
        spark, **{f"city {i}": [mean] for i, mean in enumerate(means)}
    )
    actual = rows_of(climate_clusters(cities_df), "cluster_id", "distance")
    assert len({cluster_id for cluster_id, _ in actual}) == n_clusters
    assert [distance for _, distance in actual] == pytest.approx(
        [0] * len(means), abs=1e-9
    )


def weather(spark, features):
    columns = ("temperatura", "humedad", "viento_velocidad", "sensacion_termica")
    rows = [
        (t, h, w, 1.5 + t + 0.02 * h - 0.7 * w)
        for t, h, w in np.array(features, float).tolist()
    ]
    return observations(spark, [dict(zip(columns, row)) for row in rows])


def test_regression_recovers_exact_linear_relationship(spark):
    history_df = weather(spark, np.random.default_rng(0).uniform(0, 40, (30, 3)))
    readings_df = observations(spark, [{}, {"humedad": None}])
    filled_df = regression.fill_feels_like(readings_df, history_df)
    expected = pytest.approx(1.5 + 14.5 + 0.02 * 77 - 0.7 * 2.5)
    assert rows_of(filled_df, "obs_id", "sensacion_termica_estimada") == [
        (1, expected),
        (2, None),
    ]


@pytest.mark.parametrize(
    "inputs",
    [
        [(1, 50, 3), (2, 70, 1), (5, 60, 2)],
        [(t, t * t, 0.1) for t in range(9)],
        [(t, t * t, 0.1 * t + 0.3 * t * t) for t in range(9)],
    ],
    ids=["too few rows", "constant input", "collinear inputs"],
)
def test_rank_deficient_fit_predicts_null(spark, week, inputs):
    filled_df = regression.fill_feels_like(week, weather(spark, inputs))
    assert rows_of(filled_df, "sensacion_termica_estimada") == [(None,)] * 9


def test_humidity_estimates_outperform_city_means_on_held_out_rows(spark, larger_dir):
    history_pdf = read_pandas(larger_dir, "weather_history")
    actual_pdf = (
        models.estimate_missing_humidity(spark, larger_dir)
        .toPandas()
        .dropna(subset="humedad")
    )
    city_means = history_pdf.groupby("ciudad").humedad.mean()
    baseline = actual_pdf.ciudad.map(city_means).fillna(history_pdf.humedad.mean())
    model_error = np.linalg.norm(actual_pdf.humedad - actual_pdf.humedad_estimada)
    assert model_error <= 0.75 * np.linalg.norm(actual_pdf.humedad - baseline)


@pytest.mark.parametrize("history_from", ["odd_dir", "empty_dir"])
def test_every_row_has_humidity_estimate_in_valid_range(
    spark, request, odd_dir, history_from
):
    history_df = read_table(
        spark, request.getfixturevalue(history_from), "weather_history"
    )
    snapshot_df = read_table(spark, odd_dir, "weather_snapshot")
    actual_pdf = regression.estimate_humidity(snapshot_df, history_df).toPandas()
    assert (
        len(actual_pdf) == snapshot_df.count()
        and actual_pdf.humedad_estimada.between(0, 100).all()
    )
    assert (
        actual_pdf.humedad_completa
        == actual_pdf.humedad.fillna(actual_pdf.humedad_estimada)
    ).all()


def test_snapshot_humidity_does_not_leak_into_estimates(spark, sample_dir):
    def collect_estimates(df):
        return rows_of(
            regression.estimate_humidity(df, history_df), "obs_id", "humedad_estimada"
        )

    history_df = read_table(spark, sample_dir, "weather_history")
    snapshot_df = read_table(spark, sample_dir, "weather_snapshot")
    assert_same_rows(
        collect_estimates(snapshot_df),
        collect_estimates(snapshot_df.withColumn("humedad", F.lit(1.0))),
    )
