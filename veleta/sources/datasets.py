"""Readers for input tables, stored in one directory as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from veleta import schemas
from veleta.sources.folders import Folder
from veleta.sources.service import RecordedService, with_city_query

INPUT_SCHEMAS = {
    "cities": schemas.CITIES_SCHEMA,
    "fetch_requests": schemas.REQUESTS_SCHEMA,
    "api_replies": schemas.REPLIES_SCHEMA,
    "raw_observations": schemas.RAW_OBSERVATIONS_SCHEMA,
    "record_lines": schemas.RECORD_LINES_SCHEMA,
    "weather_snapshot": schemas.SNAPSHOT_SCHEMA,
    "weather_history": schemas.HISTORY_SCHEMA,
    "monitor_sessions": schemas.SESSIONS_SCHEMA,
    "monitor_polls": schemas.POLLS_SCHEMA,
    "monitor_log": schemas.MONITOR_LOG_SCHEMA,
}
# Approximate input size per micro-batch when a stream processes a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an input table exists. Raises if ``data_dir`` is missing (likely a typo)."""
    if not Folder(spark, str(data_dir)).exists():
        raise FileNotFoundError(f"There is no folder of input tables at {data_dir}")
    return Folder(spark, get_table_path(data_dir, name)).exists()


def get_largest_table_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the size on disk of the largest input table, in bytes."""
    return max(
        Folder(spark, get_table_path(data_dir, name)).size() for name in INPUT_SCHEMAS
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, as Spark sorts NaN above all numbers and propagates it in sums."""
    return df.selectExpr(
        *[
            f"nanvl(`{c}`, NULL) AS `{c}`" if dtype == "double" else f"`{c}`"
            for c, dtype in df.dtypes
        ]
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, keep_nan: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, converting NaN to null unless ``keep_nan``."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(get_table_path(data_dir, name))
    return df if keep_nan else nan_to_null(df)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of existing and newly added files."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # Use a glob pattern so that the path can be either a single file or a directory.
    return nan_to_null(reader.parquet(get_table_path(data_dir, f"{{{name}}}")))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch requests, joined with the city name to query."""
    requests_df = read_table(spark, data_dir, "fetch_requests")
    return with_city_query(requests_df, read_table(spark, data_dir, "cities"))


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    """Create a service that replays the logged replies to the fetch requests."""
    return RecordedService(read_table(spark, data_dir, "api_replies"))
