"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Every stage accepts empty input.

    spark-submit corpus_pipeline.py /data/corpus /data/prepared
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.llm.corpus import read_corpus_table
from veleta.llm.decontamination import drop_contaminated
from veleta.llm.near_dedup import drop_near_duplicates
from veleta.llm.packing import chunk_documents, pack_chunks
from veleta.llm.pii.detector import redact_pii, train_detector
from veleta.llm.quality import filter_quality
from veleta.llm.stages import run_stages
from veleta.session import build_session, create_shared_dir, tune_shuffle_partitions
from veleta.sources.datasets import get_table_path
from veleta.sources.folders import Folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate, keeping the lowest id per near-duplicate group and one copy of identical rows.

    Rows with a null id or no words are not grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and update ``n_chars``, preserving all rows and nulls."""
    redacted_df = redact_pii(docs, train_detector(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` and its position in a packed sequence.

    Every row is packed; null or empty text is encoded as a single end-of-document token.
    """
    return pack_chunks(chunk_documents(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    return run_stages(spark, STAGES, sf_dir, create_shared_dir(spark, "pipeline"))[
        "packing"
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages missing from the output directory and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("veleta").setLevel(logging.INFO)

    spark = build_session()
    tune_shuffle_partitions(
        spark, Folder(spark, get_table_path(args.data, "documents")).size()
    )
    for name, stage_df in run_stages(spark, STAGES, args.data, args.output).items():
        print(f"{name}: {stage_df.count()} rows")


if __name__ == "__main__":
    main()
