"""Read and write flat record files: one observation per line, as JSON or CSV.

Files are read and validated line by line, so that a bad line can be quarantined with its text
and a reason. Every line is assigned one ``status``:

* ``skipped``: blank, or a CSV header;
* ``malformed``: not a strict JSON object, or not exactly twelve well-formed CSV fields;
* ``bad_time``: the event time is present but is not a valid timestamp;
* ``loaded``: all other lines.
"""

import json
from collections.abc import Iterable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.functions.numbers import to_numbers
from veleta.functions.strict_json import (
    is_valid_json,
    parse_json_text,
    get_string_at,
    get_integer_at,
)
from veleta.functions.times import format_timestamp, try_parse_timestamp
from veleta.schemas import DATA_COLUMNS, EVENT_TIME, MEASURE_COLUMNS, RECORDS_SCHEMA
from veleta.sources.folders import Folder

FILE_FORMATS = ("json", "csv")
LINE_STATUSES = ("skipped", "malformed", "bad_time", "loaded")

_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(RECORDS_SCHEMA) - 1}}}\z"
)
_CSV_HEADER_PATTERN = r'\A(?:obs_id|"obs_id")(?:,|\z)'


def read_lines(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the text files at ``path`` as one row per line, with the file name and format."""
    if file_format not in FILE_FORMATS:
        raise ValueError(f"Expected a format from {FILE_FORMATS}, got {file_format!r}")
    lines_df = spark.read.schema("line_text string").text(
        path, recursiveFileLookup=True
    )
    return lines_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(file_format).alias("file_format"),
        "line_text",
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``status`` and its typed record columns, with timestamps converted to UTC."""
    line = F.col("line_text")
    is_csv = F.col("file_format") == "csv"
    json_record = F.col("_json")
    csv_record = F.col("_csv")
    csv_schema = ", ".join(f"{name} string" for name in RECORDS_SCHEMA.names)
    csv_fields = F.from_csv(line, csv_schema, {"escape": '"'})
    parsed_df = lines_df.withColumn(
        "_json", parse_json_text(F.when(~is_csv, line))
    ).withColumn(
        "_csv",
        F.explode(
            F.array(F.when(is_csv & line.rlike(_CSV_RECORD_PATTERN), csv_fields))
        ),
    )

    def get_raw_field(name: str) -> Column:
        return F.when(is_csv, csv_record[name]).otherwise(
            get_string_at(json_record, name)
        )

    raw_exprs = {name: get_raw_field(name) for name in DATA_COLUMNS}
    typed_exprs = to_numbers({name: F.col(name) for name in MEASURE_COLUMNS})
    typed_exprs["obs_id"] = F.coalesce(
        csv_record["obs_id"].try_cast("long"), get_integer_at(json_record, "obs_id")
    )
    typed_exprs[EVENT_TIME] = try_parse_timestamp(F.col(EVENT_TIME))
    is_json_object = is_valid_json(json_record, line) & line.rlike(r"\A\s*\{")
    status = (
        F.when(
            (F.trim(line) == "") | (is_csv & line.rlike(_CSV_HEADER_PATTERN)), "skipped"
        )
        .when(csv_record.isNull() & ~is_json_object, "malformed")
        .when(F.isnull(EVENT_TIME) & get_raw_field(EVENT_TIME).isNotNull(), "bad_time")
        .otherwise("loaded")
    )
    typed_df = parsed_df.withColumns(raw_exprs).withColumns(typed_exprs)
    return typed_df.withColumn("status", status).drop("_json", "_csv")


def get_loaded_records(parsed_df: DataFrame) -> DataFrame:
    """Return the record columns of the lines with status ``loaded``."""
    return parsed_df.filter(F.col("status") == "loaded").select(RECORDS_SCHEMA.names)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the ``malformed`` and ``bad_time`` lines, with their status as the ``reason``."""
    rejected_df = parsed_df.filter(F.col("status").isin("malformed", "bad_time"))
    return rejected_df.select("file_name", "line_text", F.col("status").alias("reason"))


def load_observations(
    spark: SparkSession, source: str | Iterable[Mapping], file_format: str = "json"
) -> DataFrame:
    """Load typed records from JSON Lines or CSV files at a path, or from a list of dictionaries."""
    if isinstance(source, str):
        return get_loaded_records(parse_lines(read_lines(spark, source, file_format)))
    string_records = (
        {k: str(v) for k, v in record.items() if v is not None} for record in source
    )
    lines = [("json", json.dumps(record)) for record in string_records]
    lines_df = spark.createDataFrame(lines, "file_format string, line_text string")
    return get_loaded_records(parse_lines(lines_df))


def count_lines_by_status(lines_df: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by status."""
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in LINE_STATUSES
    ]
    grouped_by_file = parse_lines(lines_df).groupBy("file_name", "file_format")
    return grouped_by_file.agg(F.count("*").alias("n_lines"), *status_counts)


def to_json_documents(df: DataFrame) -> DataFrame:
    """Serialize each row as a one-line JSON ``document`` with explicit nulls and UTC timestamps."""
    fields = [
        format_timestamp(F.col(name)).alias(name) if dtype == "timestamp_ntz" else name
        for name, dtype in df.dtypes
    ]
    return df.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("document")
    )


def export_json_documents(df: DataFrame, path: str) -> str:
    """Write one JSON document per row to a directory of UTF-8 text files, and return its path.

    A completed export at ``path`` is not rewritten. An incomplete one is left in place, and the
    next of ``<path>.1``, ``<path>.2`` and so on is used instead.
    """
    for attempt in count():
        output_path = f"{path}.{attempt}" if attempt else path
        folder = Folder(df.sparkSession, output_path)
        if not folder.exists():
            to_json_documents(df).write.text(output_path)
            return output_path
        if "_SUCCESS" in folder.names():
            return output_path
