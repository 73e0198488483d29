"""Tests that shards are balanced, have contiguous slots and cut far fewer links than a random split."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from veleta.llm import queries
from veleta.llm.sharding import (
    assign_shards,
    build_group_links,
    shard_summary,
    write_shards,
)


def validate_and_get_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from 0 and return the total size per shard."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def shard(spark, doc_sizes, links, **options):
    rows = [(*row, "mine") for row in doc_sizes]
    docs = spark.createDataFrame(rows, "doc_id long, size long, slot string")
    return assign_shards(
        docs, spark.createDataFrame(links, "a long, b long"), **options
    ).collect()


def test_colocates_communities_when_every_document_is_linked(spark):
    rng = random.Random(0)
    links = [
        (i, i // 10 * 10 + rng.randrange(10)) for i in range(400) for _ in range(4)
    ]
    assignments = shard(
        spark, [(i, 10) for i in range(400)], links, n_shards=4, max_rounds=4
    )
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert (
        len(assignments) == 400
        and max(validate_and_get_shard_sizes(assignments).values()) <= 1.01 * 1_000
    )
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.25 * len(links)


def test_oversized_group_fills_one_shard_and_overflows_evenly(spark, as_if_large):
    links = [(0, i) for i in range(1, 300)] + [(5, None), (7, 7), (8, 9_999)]
    doc_sizes = [(i, 10) for i in range(800)] + [(None, None), (None, 1), (3, 1)]
    assignments = shard(spark, doc_sizes, links, n_shards=8)
    shard_sizes = validate_and_get_shard_sizes(assignments)
    assert sort_rows(row[:2] for row in assignments) == sort_rows(doc_sizes)
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 30
    )
    group_docs_per_shard = Counter(
        row.shard for row in assignments if row.doc_id in range(300)
    )
    assert max(group_docs_per_shard.values()) >= 99


def test_duplicate_texts_in_sample_corpus_share_a_shard(spark, larger_dir, plan_of):
    report_df = queries.balanced_shards(spark, larger_dir)
    assert "Python" not in plan_of(report_df)
    assignments = report_df.collect()
    texts = dict(read_sample_rows(larger_dir))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes") for i, text in encoded.items()
    ]
    assert sort_rows(row[:4] for row in assignments) == sort_rows(expected)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    shard_sizes = validate_and_get_shard_sizes(assignments)
    assert len(shard_sizes) == 16 and max(shard_sizes.values()) < 1.02 * min(
        shard_sizes.values()
    )


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    for name, rows in {"odd": make_edge_case_rows(), "empty": []}.items():
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assignments = queries.balanced_shards(spark, f"{tmp_path}/{name}").collect()
        doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
        assert sort_rows(row[:2] for row in assignments) == sort_rows(doc_sizes)
        assert set(validate_and_get_shard_sizes(assignments)) <= set(range(16))


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    rows = [
        (i, generate_text(i % 40, 2_000)) for i in range(60)
    ] + make_edge_case_rows()
    docs = documents(spark, rows)
    write_shards(
        docs, build_group_links(docs, F.md5("text")), f"{tmp_path}/shards", n_shards=2
    )
    written_rows = []
    for shard_dir in (tmp_path / "shards/shard=0", tmp_path / "shards/shard=1"):
        tables = [
            pq.ParquetFile(path).read() for path in sorted(shard_dir.glob("*.parquet"))
        ]
        shard_rows = [row for table in tables for row in table.to_pylist()]
        assert shard_rows and [row.pop("slot") for row in shard_rows] == list(
            range(len(shard_rows))
        )
        written_rows += [row.values() for row in shard_rows]
    assert sort_rows(written_rows) == sort_rows(docs.collect())


def test_summary_counts_intra_shard_and_cross_shard_links(spark):
    rows = [(1, 10, 0), (2, 20, 0), (3, 5, 1), (3, 5, 1), (None, None, 2)]
    assignments_df = spark.createDataFrame(rows, "doc_id long, size long, shard int")
    links = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 3), (1, None), (1, 99)]
    summary_df = shard_summary(
        assignments_df, spark.createDataFrame(links, "a long, b long")
    )
    assert sorted(summary_df.collect()) == [
        (0, 2, 30, 1, 2),
        (1, 2, 10, 0, 2),
        (2, 1, 0, 0, 0),
    ]
