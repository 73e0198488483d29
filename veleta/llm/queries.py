"""Predefined reports. Each runs one operator with default settings on the corpus in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.llm.corpus import covered_length, read_corpus_table, text_or_empty
from veleta.llm.decontamination import find_contamination
from veleta.llm.language import identify_language, learn_profiles
from veleta.llm.near_dedup import find_near_duplicate_groups
from veleta.llm.packing import chunk_documents, pack_chunks
from veleta.llm.passage_dedup import remove_repeated_passages
from veleta.llm.pii.detector import find_pii, train_detector
from veleta.llm.pii.patterns import BASE_KINDS
from veleta.llm.quality import assess_quality
from veleta.llm.sharding import assign_shards, build_group_links, text_size
from veleta.llm.suffix_dedup import remove_repeated_strings
from veleta.session import materialize


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality measures and whether it passes the quality rules."""
    return assess_quality(read_corpus_table(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on three quarters of the documents and predict a language for all.

    ``held_out`` flags the remaining quarter, which can be used to measure accuracy.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the benchmark items matched."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as near duplicates of earlier documents' passages."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        covered_length(F.col("passages")).alias("n_removed"),
        F.size("passages").cast("long").alias("n_passages"),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        F.array_min("passages.similarity").alias("min_similarity"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as 50-byte substrings seen in earlier documents."""
    return remove_repeated_strings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts.

    ``law`` names the balancing metric. Adding a shard requires a full reassignment, so
    ``grown_shard`` is null.
    """
    docs = materialize(
        read_corpus_table(spark, data_dir).select(
            "doc_id",
            text_size().alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
            F.xxhash64(text_or_empty()).alias("text_hash"),
        )
    )
    links = build_group_links(docs, F.struct("text_hash", "text_crc32", "size"))
    return assign_shards(docs.drop("text_hash"), links).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the strict pattern matches by kind."""
    docs = read_corpus_table(spark, data_dir)
    base_findings = F.filter("findings", lambda finding: finding["base"])

    def count_base_findings(kind: str) -> Column:
        return F.size(
            F.filter(base_findings, lambda finding: finding["kind"] == kind)
        ).cast("long")

    def format_findings(findings: Column) -> Column:
        formatted = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(formatted, ",")

    return find_pii(docs, train_detector(docs)).select(
        "doc_id",
        *[count_base_findings(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(format_findings(base_findings), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(read_corpus_table(spark, data_dir))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
