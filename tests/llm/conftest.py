import pytest


@pytest.fixture(autouse=True)
def small_batches(with_settings):
    """Use few shuffle partitions for speed, and tiny Arrow batches so groups span batches."""
    with_settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
