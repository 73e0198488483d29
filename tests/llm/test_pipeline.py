"""End-to-end tests that each stage's output reaches the packed sequences. The email is synthetic."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from veleta.llm.tokens import vocabulary_path
from veleta.session import materialize

QUESTION = generate_text(50, 20)


def write_tables(spark, data_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(2, 60).replace(" ", " ### ")),
        (3, replace_random_words(generate_text(1, 200), 2, seed=0)),
        (4, f"{generate_text(4, 80)} {QUESTION}"),
        (5, f"{generate_text(5, 80)} ana@example.org"),
    ]
    data_dir = write_tables(spark, tmp_path, rows + make_edge_case_rows())
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_ids_by_stage = [{1, 3, 4, 5}, {1, 4, 5}, {1, 5}, {1, 5}]
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        output_rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in output_rows} & set(range(6)) == expected_ids
        assert all(
            row.n_chars == len(row.text) and row.words == "mine" for row in output_rows
        )
    assert {row.doc_id: row.text for row in output_rows}[
        5
    ] == f"{generate_text(5, 80)} [EMAIL]"

    tokenizer = Tokenizer.from_file(vocabulary_path())
    packed_rows = (
        pack_stage(spark, docs, data_dir)
        .filter("doc_id IS DISTINCT FROM 1008")
        .collect()
    )
    decoded = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1]))
        for row in packed_rows
    ]
    assert sort_rows(decoded) == sort_rows(
        row[:2] for row in output_rows if row.doc_id != 1008
    )


def test_cli_reports_stage_counts_and_is_idempotent(spark, tmp_path, capsys):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (3, QUESTION),
        (4, "too short"),
    ]
    argv = [write_tables(spark, tmp_path, rows), f"{tmp_path}/out"]
    corpus_pipeline.main(argv)
    report = capsys.readouterr().out
    written_paths = set(tmp_path.rglob("*"))
    assert [line.split()[1] for line in report.splitlines()] == [
        "3",
        "2",
        "1",
        "1",
        "1",
    ]
    corpus_pipeline.main(argv)
    assert (
        capsys.readouterr().out == report and set(tmp_path.rglob("*")) == written_paths
    )


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [(1, None), (2, "too short")])
    assert corpus_pipeline.run(spark, data_dir).count() == 0
