from pathlib import Path
from types import SimpleNamespace

import pytest

from veleta import session


def test_materialize_writes_to_checkpoint_dir(spark, week):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in session.materialize(week).inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=spark_context)

    assert Path(
        session.create_shared_dir(make_fake_session("local[2]"), "stage")
    ).parent.is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.create_shared_dir(make_fake_session("yarn"), "stage")


@pytest.mark.parametrize("size, partitions", [(2**40, "32768"), (2**50, "200000")])
def test_shuffle_partitions_scale_with_input_size_unless_already_set(
    spark, size, partitions
):
    new_session = spark.newSession()
    new_session.conf.unset(session.SHUFFLE_PARTITIONS_CONF)
    session.tune_shuffle_partitions(new_session, size)
    session.tune_shuffle_partitions(new_session, 0)
    assert new_session.conf.get(session.SHUFFLE_PARTITIONS_CONF) == partitions


def test_run_together_propagates_exceptions(spark):
    assert session.run_together(spark, spark.range(3).count, spark.range(5).count) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_together(spark, spark.range(3).count, lambda: 1 / 0)
