"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bü ço ña the ing".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"new{seed}x{pos}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, duplicates, and one id with two texts."""
    base_text = generate_text(900, 80)
    return [
        (-5, base_text),
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "one"),
        (1005, "ONE"),
        (1006, "x" * 30_000),
        (1007, "x" * 70),
        (1008, generate_text(901, 25_000)),
        (1009, "again " * 2_000),
        (1010, "again " * 60),
        (1011, "日本語のテキスト 🙂 a b   É é nul\x00byte\u0085 İ"),
        (1012, base_text),
        (1012, base_text),
        (1013, generate_text(902, 70)),
        (1013, generate_text(903, 70)),
        (1014, generate_text(903, 70)),
        (2**62, base_text.upper()),
        (None, base_text),
        (None, None),
    ]


# Possible input column names that collide with columns the operators create.
CONFLICTING_COLUMNS = [
    "words",
    "utf8",
    "variant",
    "row",
    "count",
    "kept",
    "spans",
    "findings",
    "text_key",
]


def documents(spark, rows: list[tuple], partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding the ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMNS, pa.array(["mine"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def read_sample_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    """Read a sample table as ``(id, text)`` tuples."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
