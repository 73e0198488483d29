"""Test sketches, sampling and bootstrap intervals against exact results from pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, read_pandas
from tests.samples import rows_of, table
from veleta.jobs import charts, profiling
from veleta.operators import sketches
from veleta.operators.bootstrap import bootstrap_mean_ci
from veleta.operators.charts import scatter_sample
from veleta.schemas import DATA_COLUMNS, EVENT_TIME
from veleta.sources.datasets import read_table


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    history_pdf = read_pandas(data_dir, "weather_history")
    history_pdf[EVENT_TIME] = (
        (history_pdf[EVENT_TIME] - pd.Timestamp(0)) / pd.Timedelta("1us") / 1e6
    )
    actual = rows_of(profiling.approx_column_quartiles(spark, data_dir))
    assert len(actual) == 9
    for column, n, min_value, *quartiles, max_value in actual:
        values = history_pdf[column].dropna()
        assert n == len(values)
        assert (min_value, max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (p + 0.001) * n + 1
            assert (values <= quartile).sum() >= (p - 0.001) * n - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    history_pdf = read_pandas(data_dir, "weather_history")
    batches = dict(list(history_pdf.groupby("batch_id"))) | (
        {None: history_pdf} if len(history_pdf) else {}
    )
    actual = rows_of(profiling.approx_distinct_coverage(spark, data_dir))
    assert [
        batch_id for batch_id, *_ in actual if batch_id not in batches
    ] == [] and len(actual) == len(batches)
    for batch_id, n_rows, *estimates in actual:
        batch_pdf = batches[batch_id]
        exact_counts = [
            batch_pdf.ciudad.nunique(),
            len(batch_pdf.drop_duplicates(list(DATA_COLUMNS))),
        ]
        assert n_rows == len(batch_pdf)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    raw_pdf = read_pandas(data_dir, "raw_observations")
    actual = rows_of(profiling.approx_frequent_values(spark, data_dir))
    for column in ("ciudad", "descripcion_clima"):
        counts, n = raw_pdf[column].value_counts(), raw_pdf[column].count()
        estimates = {value: freq for name, value, freq in actual if name == column}
        assert set(counts[counts >= 0.01 * n].index) <= set(estimates)
        assert all(counts[value] >= 0.005 * n for value in estimates)
        assert all(
            abs(counts[value] - freq) <= 0.005 * n for value, freq in estimates.items()
        )


def test_sketches_stay_accurate_at_capacity_with_multistage_merge(
    spark, week, monkeypatch
):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    n, row_id = 600_000, F.col("id")
    repeated_city = F.when(row_id % 100 == 0, "common").when(row_id % 250 == 1, "rare")
    columns = {name: F.lit(None).cast(dtype) for name, dtype in week.dtypes} | {
        "batch_id": F.lit(1),
        "temperatura": (row_id * 7919 % n).cast("double"),
        "ciudad": repeated_city.otherwise(F.hex(row_id)),
    }
    df = spark.range(n, numPartitions=8).withColumns(columns)

    quartiles = sketches.approx_quartiles(df).filter("n_values > 0").first()[3:6]
    assert quartiles == pytest.approx((n / 4, n / 2, n * 3 / 4), abs=0.001 * n)
    assert sketches.approx_coverage(df).first().n_observations == pytest.approx(
        n, rel=0.05
    )
    frequent_values = rows_of(sketches.approx_frequent_values(df))
    assert frequent_values == [
        ("ciudad", "common", pytest.approx(n / 100, abs=0.005 * n))
    ]


def test_bootstrap_intervals_match_normal_approximation(spark, larger_dir, as_if_large):
    history_df = read_table(spark, larger_dir, "weather_history")
    actual_pdf = bootstrap_mean_ci(history_df, "temperatura").toPandas()
    temps_by_city = (
        read_pandas(larger_dir, "weather_history").groupby("ciudad").temperatura
    )
    joined_pdf = actual_pdf.join(
        temps_by_city.agg(n="size", exact="mean", se="sem"), "ciudad", how="outer"
    )
    assert (joined_pdf.n_rows == joined_pdf.n).all()
    np.testing.assert_allclose(joined_pdf["mean"], joined_pdf.exact)
    large_groups = joined_pdf[(joined_pdf.n >= 30) & (joined_pdf.se > 1e-9)]
    z_low, z_high = (
        (large_groups[bound] - large_groups.exact) / large_groups.se
        for bound in ("ci_low", "ci_high")
    )
    assert ((abs(z_low + 1.96) < 0.5) & (abs(z_high - 1.96) < 0.5)).mean() > 0.95


def test_bootstrap_intervals_are_independent_of_partitioning_for_any_group_size(
    spark, with_settings
):
    rng = np.random.default_rng(0)
    group_sizes = (2, 64, 65, 50_001, 3)
    rows = [
        (f"city {i}", value)
        for i, n in enumerate(group_sizes)
        for value in rng.normal(15, 5, n)
    ]
    df = table(
        spark, "ciudad string, temperatura double", [(c, round(t, 2)) for c, t in rows]
    )
    results = []
    for n_partitions in (1, 7):
        with_settings(
            {
                "spark.sql.shuffle.partitions": str(n_partitions),
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        results.append(
            rows_of(bootstrap_mean_ci(df.repartition(n_partitions), "temperatura"))
        )
    assert_same_rows(*results)
    single_city_result = rows_of(
        bootstrap_mean_ci(df.filter("ciudad = 'city 2'"), "temperatura")
    )
    assert_same_rows(single_city_result, results[0][2:3])
    for _, n, _, low, high in results[0][1:4]:
        assert high - low == pytest.approx(2 * 1.96 * 5 / n**0.5, rel=0.2)


def test_bootstrap_intervals_are_within_observed_range(spark, data_dir):
    temps_by_city = (
        read_pandas(data_dir, "weather_history").groupby("ciudad").temperatura
    )
    actual = rows_of(charts.city_mean_confidence(spark, data_dir))
    assert len(actual) == temps_by_city.ngroups
    for city, n_rows, _, low, high in actual:
        values = temps_by_city.get_group(city)
        if n_rows == 1:
            assert low is None and high is None
        else:
            assert values.min() - 1e-9 <= low <= high <= values.max() + 1e-9


def test_non_empty_bars_have_intervals_containing_the_mean(spark, data_dir):
    key_columns = ("period", "measure", "ciudad")
    bars_df = charts.city_bar_means(spark, data_dir).filter("n_values > 0")
    columns = (*key_columns, "n_rows", "mean", "ci_low", "ci_high")
    actual = rows_of(charts.city_bar_intervals(spark, data_dir), *columns)
    assert_same_rows(
        [row[:-2] for row in actual], rows_of(bars_df, *key_columns, "n_values", "mean")
    )
    assert all(
        low - 1e-9 <= mean <= high + 1e-9 for *_, n, mean, low, high in actual if n > 1
    )

    city_groups = read_pandas(data_dir, "weather_history").groupby("ciudad")
    std_errors = city_groups[["temperatura", "viento_velocidad", "presion"]].sem()
    for period, measure, city, n, _, low, high in actual:
        if period == "all" and n >= 10:
            assert high - low == pytest.approx(
                3.92 * std_errors[measure][city], rel=0.35, abs=1e-9
            )


def test_sampling_depends_on_seed_but_not_row_order(spark, sample_dir, as_if_large):
    def collect_intervals(df, seed):
        return rows_of(bootstrap_mean_ci(df, "temperatura", seed=seed))

    history_df = read_table(spark, sample_dir, "weather_history")
    shuffled_df = history_df.repartition(5, "humedad")
    assert_same_rows(
        collect_intervals(history_df, 0), collect_intervals(shuffled_df, 0)
    )
    assert collect_intervals(history_df, 0) != collect_intervals(history_df, 1)
    assert rows_of(scatter_sample(history_df)) == rows_of(scatter_sample(shuffled_df))
    assert rows_of(scatter_sample(history_df)) != rows_of(
        scatter_sample(history_df, seed=1)
    )


def test_scatter_sample_is_uniform_within_each_city(spark, data_dir):
    points_pdf = (
        read_pandas(data_dir, "weather_history")
        .dropna(subset="humedad")
        .sort_values("obs_id")
    )
    sample_pdf = charts.scatter_sample(spark, data_dir).toPandas()
    city_counts = points_pdf.groupby("ciudad").size()
    assert (
        sample_pdf.groupby("ciudad").obs_id.nunique().to_dict()
        == city_counts.clip(upper=20).to_dict()
    )
    assert (sample_pdf.city_points == sample_pdf.ciudad.map(city_counts)).all()
    assert len(sample_pdf.merge(points_pdf)) == len(sample_pdf)
    for column in ("obs_id", "temperatura"):
        pct_ranks = (
            points_pdf.groupby("ciudad")[column].rank("first") - 0.5
        ) / points_pdf.ciudad.map(city_counts)
        sampled_ranks = pct_ranks[points_pdf.obs_id.isin(sample_pdf.obs_id)]
        assert abs((sampled_ranks - 0.5).sum()) <= 1.5 * len(sampled_ranks) ** 0.5
