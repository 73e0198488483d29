"""Definitions of the tables written by the jobs. For reports, see :mod:`veleta.plans.reports`."""

from veleta import schemas
from veleta.schemas import BIGINT, CITY, EVENT_TIME, INT, TEXT, build_schema
from veleta.sources.store import Table

_ENRICHMENT_SCHEMA = build_schema(dia_semana=TEXT, categoria_temperatura=TEXT)
_RESPONSE_SCHEMA = build_schema(
    request_id=BIGINT,
    batch_id=BIGINT,
    city_query=TEXT,
    attempts=INT,
    http_status=INT,
    body=TEXT,
)

# Ingestion: the final response to each request, parsed observations and rejected responses.
RESPONSES_TABLE = Table(
    "responses",
    build_schema(_RESPONSE_SCHEMA, city_id=BIGINT, backoff_s=INT, outcome=TEXT),
)
RAW_OBSERVATIONS_TABLE = Table(
    "raw_observations", build_schema(schemas.RAW_OBSERVATIONS_SCHEMA, city_query=TEXT)
)
INGEST_REJECTS_TABLE = Table(
    "ingest_rejects", build_schema(_RESPONSE_SCHEMA, reason=TEXT)
)

# Record files: loaded rows and rejected lines.
RECORDS_TABLE = Table("records", schemas.RECORDS_SCHEMA)
RECORD_REJECTS_TABLE = Table(
    "record_rejects", build_schema(file_name=TEXT, line_text=TEXT, reason=TEXT)
)

# Cleaning: valid rows and rejected rows.
CLEANED_OBSERVATIONS_TABLE = Table(
    "cleaned_observations",
    build_schema(schemas.OBSERVATIONS_SCHEMA, _ENRICHMENT_SCHEMA),
)
CLEANING_REJECTS_TABLE = Table(
    "cleaning_rejects",
    build_schema(schemas.RAW_OBSERVATIONS_SCHEMA, reason=TEXT, kept_obs_id=BIGINT),
)

# Latest-run snapshot, full history, and each city's latest observation and daily statistics.
SNAPSHOT_TABLE = Table(
    "snapshot",
    build_schema(CLEANED_OBSERVATIONS_TABLE.schema, schemas.SNAPSHOT_SCHEMA),
    key=("obs_id",),
)
HISTORY_TABLE = Table(
    "history",
    build_schema(CLEANED_OBSERVATIONS_TABLE.schema, schemas.HISTORY_SCHEMA),
    dated_by=EVENT_TIME,
)
CURRENT_CONDITIONS_TABLE = Table(
    "current_conditions", schemas.OBSERVATIONS_SCHEMA, key=(CITY,)
)
DAILY_SUMMARY_TABLE = Table("daily_city_summary")

# Audit log of snapshot and history row counts for each replayed run.
_ROW_COUNT_COLUMNS = (
    "rows_in",
    "rows_clean",
    "snapshot_deleted",
    "snapshot_rows",
    "history_rows",
)
RUN_LEDGER_TABLE = Table(
    "run_ledger",
    build_schema(batch_id=BIGINT, **dict.fromkeys(_ROW_COUNT_COLUMNS, BIGINT)),
)

# Monitor: readings, failed polls and rejected sessions.
MONITOR_LOG_TABLE = Table(
    "monitor_log",
    build_schema(schemas.MONITOR_LOG_SCHEMA, session_id=BIGINT, tick=INT),
    dated_by=EVENT_TIME,
)
FAILED_POLLS_TABLE = Table(
    "failed_polls",
    build_schema(schemas.POLLS_SCHEMA, reason=TEXT),
    dated_by="polled_at",
)
REJECTED_SESSIONS_TABLE = Table(
    "rejected_sessions", build_schema(schemas.SESSIONS_SCHEMA, reason=TEXT)
)
