"""Check physical query plans for the optimizations that let the jobs scale."""

import pytest

from veleta.jobs import get_all_jobs


@pytest.fixture
def plan_of(spark, sample_dir, capsys, as_if_large):
    def explain(job_name: str) -> str:
        get_all_jobs()[job_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, expected",
    [
        ("city_lookup", "EqualTo(ciudad,Medellin)"),
        ("humid_observations", "GreaterThan(humedad,75.0)"),
        (
            "scatter_grid",
            "ReadSchema: struct<ciudad:string,temperatura:double,humedad:double>",
        ),
        ("category_counts", "ReadSchema: struct<temperatura:double>"),
        ("top_temperatures", "TakeOrderedAndProject"),
        ("scatter_sample", "row_number(), 20, Partial"),
        ("cleaning_audit", "HashAggregate"),
    ],
)
def test_data_is_reduced_before_shuffle(plan_of, job, expected):
    assert expected in plan_of(job)


@pytest.mark.parametrize(
    "job", ["daytime_observations", "scatter_points", "fill_monitor_feels_like"]
)
def test_row_wise_jobs_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        "ordered_history",
        "hourly_details",
        "snapshot_against_history",
        "monitor_staleness",
    ],
)
def test_ranking_avoids_single_partition_cross_joins_and_python_udfs(plan_of, job):
    plan = plan_of(job)
    for forbidden in ("SinglePartition", "Cartesian", "NestedLoop", "Python"):
        assert forbidden not in plan
