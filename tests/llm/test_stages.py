"""Tests that an interrupted pipeline resumes after its last completed stage."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents
from veleta.llm.stages import run_stages


def keep_even(spark, docs, data_dir):
    return docs.filter("doc_id % 2 = 0")


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def fail_while_writing(spark, docs, data_dir):
    return docs.withColumn("text", F.raise_error("made-up failure").cast("string"))


def must_not_run(spark, docs, data_dir):
    pytest.fail("A finished stage ran again")


@pytest.fixture
def data_dir(spark, tmp_path):
    documents(spark, list(enumerate("abcd"))).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def test_rerun_skips_completed_stages(spark, data_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    with pytest.raises(Exception, match="made-up failure"):
        run_stages(
            spark,
            [("even", keep_even), ("loud", fail_while_writing)],
            data_dir,
            output_dir,
        )
    results = run_stages(
        spark, [("even", must_not_run), ("loud", shout)], data_dir, output_dir
    )
    texts_by_stage = {
        name: sorted(row.text for row in df.collect()) for name, df in results.items()
    }
    assert texts_by_stage == {"even": ["a", "c"], "loud": ["A", "C"]}


def test_rejects_output_dir_from_different_corpus(
    spark, data_dir, sample_dir, tmp_path
):
    run_stages(spark, [("even", keep_even)], data_dir, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="holds a run on"):
        run_stages(spark, [("even", must_not_run)], sample_dir, f"{tmp_path}/out")
