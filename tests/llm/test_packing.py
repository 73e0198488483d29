"""Test that sequence packing is lossless and its lower bounds hold against exhaustive search."""

import random
import subprocess
import sys
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
)
from veleta.llm import packing, queries
from veleta.llm.corpus import broadcast_model
from veleta.llm.tokens import Encoder, vocabulary_path

FRAGMENTS = [
    *"  \n\n\t\r'.,1é日🙂  \u0085\x1c\x00",
    "s",
    "ll",
    "The",
    "it",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def reference_chunks(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    encoder = Encoder(vocabulary_path(name))
    for n_texts in (1_500, 1_500, 1):
        texts = ["".join(rng.choices(FRAGMENTS, k=i % 14)) for i in range(n_texts)]
        encoded = encoder.encode(pa.array(texts).cast(pa.binary()))
        for row, text in enumerate(texts):
            assert (
                encoded.row(row).tolist()
                == reference_tokenizer.encode(text, add_special_tokens=False).ids
            )


@settings(max_examples=150)
@given(st.lists(st.integers(1, 20), max_size=6))
def test_lower_bound_is_between_volume_bound_and_optimum(lengths):
    optimum = min(
        len(set(packing.pack_best_fit(order, 20)[0])) for order in permutations(lengths)
    )
    assert (
        sum(lengths) / 20
        <= packing.bin_count_lower_bound(np.array(lengths, int), 20)
        <= optimum
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert packing.bin_count_lower_bound(np.array([51] * 10), 100) == 10
    assert packing.bin_count_lower_bound(np.array([34] * 12), 100) == 6
    assert packing.bin_count_lower_bound(np.array([80] * 4 + [25] * 4), 100) == 5


def test_best_fit_selects_fullest_bin_with_capacity():
    assert packing.pack_best_fit([6, 5, 3, 2, 1], 10) == (
        [0, 1, 0, 1, 0],
        [0, 0, 6, 5, 9],
    )


def test_packing_round_trips_tokens_for_edge_case_rows(spark, tokenizer):
    rows = make_edge_case_rows() + [(n, " the" * n) for n in (126, 127, 128, 255)]
    packed_df = packing.pack_chunks(
        packing.chunk_documents(documents(spark, rows), capacity=128), 128, 400
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    unpacked_chunks = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert sort_rows(unpacked_chunks) == sort_rows(
        reference_chunks(rows, tokenizer, 128)
    )
    assert validate_and_count_sequences(packed_rows, 128) == len(sequences)


def test_exchange_rounds_reduce_sequence_count_and_keep_optimality_gaps_valid(
    spark, as_if_large
):
    rng = random.Random(0)
    rows = [(i, 0, rng.randint(15, 60), "mine") for i in range(600)]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, offset string"
    )
    baseline_df, optimized_df = (
        packing.pack_chunks(chunks_df, 100, 20, rounds) for rounds in (0, 2)
    )
    packed_rows = optimized_df.collect()
    assert sorted(row[:3] for row in packed_rows) == [row[:3] for row in rows]
    assert validate_and_count_sequences(
        packed_rows, 100
    ) < validate_and_count_sequences(baseline_df.collect(), 100)
    for partition, n_sequences, bound, gap in packing.compute_optimality_gaps(
        optimized_df
    ).collect():
        partition_rows = [row for row in packed_rows if row.part == partition]
        assert bound == packing.bin_count_lower_bound(
            np.array([row.length for row in partition_rows]), 100
        )
        assert (
            gap == n_sequences - bound >= 0
            and n_sequences == validate_and_count_sequences(partition_rows, 100)
        )


def test_broadcast_encoder_works_without_package_installed(spark, tmp_path):
    broadcast = broadcast_model(spark, Encoder(vocabulary_path()))
    script = (
        "import pickle, sys, pyarrow; sys.modules['veleta'] = None; "
        "print(pickle.load(open(sys.argv[1], 'rb')).encode(pyarrow.array([b' the'])).values)"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script, broadcast._path], cwd=tmp_path
    )
    assert stdout.strip() == b"[262]"


def test_handles_empty_input(spark):
    assert (
        packing.pack_chunks(packing.chunk_documents(documents(spark, []))).count() == 0
    )


def test_sample_corpus_is_packed_within_one_percent_of_volume_bound(
    spark, larger_dir, tokenizer
):
    packed_rows = queries.packed_pieces(spark, larger_dir).collect()
    chunks = reference_chunks(read_sample_rows(larger_dir), tokenizer, 2048)
    expected = [(*chunk, zlib.crc32(ids)) for *chunk, ids in chunks]
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= 1.01 * sum(row.length for row in packed_rows) / 2048
    )
