"""City monitor that writes one log row for each due, successful poll."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veleta import schemas
from veleta.functions.times import utc_literal, utc_now
from veleta.operators import polling
from veleta.operators.ordering import number_rows
from veleta.operators.skew import lookup_join
from veleta.plans.storage import insert_missing, find_missing_rows
from veleta.session import cached, materialize, run_together
from veleta.sources.payloads import flatten_polls
from veleta.sources.service import Service, fetch_weather
from veleta.sources.store import Store, Table
from veleta.sources.tables import (
    FAILED_POLLS_TABLE,
    MONITOR_LOG_TABLE,
    REJECTED_SESSIONS_TABLE,
)
from veleta.streaming.runner import start_stream

POLL_KEY = ("session_id", "tick")
# Responses use the trigger time as their run label, so the latest label shows polling progress.
_TRIGGER_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"
_PROGRESS_SCHEMA = schemas.build_schema(
    session_id=schemas.BIGINT, next_tick=schemas.INT, last_beat=schemas.TIME
)


def record_rejected_sessions(store: Store, sessions: DataFrame) -> int:
    """Record sessions that cannot run and return the number of newly recorded sessions."""
    rejected_df = polling.rejected_sessions(sessions)
    new_df = find_missing_rows(
        store.read(REJECTED_SESSIONS_TABLE), rejected_df, ["session_id"]
    )
    return 0 if new_df.isEmpty() else store.append(REJECTED_SESSIONS_TABLE, new_df)


def validate_polls(polls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Parse each poll into a reading or a failure ``reason``. Only unusable bodies are retained."""
    plan_df = polling.with_poll_plan(sessions).select("session_id", "n_due")
    reason = F.col("reason")
    parsed_df = flatten_polls(polls).withColumn(
        "body", F.when(reason.isNotNull(), F.col("body"))
    )
    joined_df = lookup_join(
        parsed_df, plan_df, ["session_id"], sizes=polls.groupBy("session_id").count()
    )
    return joined_df.withColumn(
        "reason", F.when(polling.is_due(), reason).otherwise("not_due")
    )


def append_monitor_log(store: Store, polls: DataFrame, sessions: DataFrame) -> int:
    """Append the due, successful polls that are not yet logged and return their count.

    All other polls are recorded as failed, with a reason. Identical readings from different ticks
    are not deduplicated. The session ID is used as the ``batch_id``. New readings get sequential
    ``obs_id`` values, ordered by session and tick; a redelivered poll keeps its existing ID.
    """

    def assign_ids(new_df: DataFrame) -> DataFrame:
        # Every commit adds readings, so the latest commit contains the maximum ID.
        max_obs_id = (
            store.read_latest(MONITOR_LOG_TABLE).agg(F.max("obs_id")).first()[0] or 0
        )
        id_columns = {
            "obs_id": F.col("pos") + max_obs_id,
            "batch_id": F.col("session_id"),
        }
        return (
            number_rows(new_df, POLL_KEY)
            .withColumns(id_columns)
            .select(MONITOR_LOG_TABLE.schema.names)
        )

    with cached(validate_polls(polls, sessions)) as validated_df:
        columns = [
            name
            for name in MONITOR_LOG_TABLE.schema.names
            if name not in schemas.ID_COLUMNS
        ]
        readings_df = validated_df.filter(F.isnull("reason")).select(columns)
        failures_df = validated_df.filter(F.isnotnull("reason")).select(
            FAILED_POLLS_TABLE.schema.names
        )
        logged_count, _ = run_together(
            polls.sparkSession,
            partial(
                insert_missing,
                store,
                MONITOR_LOG_TABLE,
                readings_df,
                POLL_KEY,
                assign_ids,
            ),
            partial(insert_missing, store, FAILED_POLLS_TABLE, failures_df, POLL_KEY),
        )
    return logged_count


def start_monitor_stream(
    store: Store, polls: DataFrame, sessions: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Stream polls into the monitor log, writing each exactly once even if it is redelivered.

    ``sessions`` is a static snapshot; restart the stream to pick up new sessions.
    """
    record_rejected_sessions(store, sessions)
    store = store.for_sole_writer()
    return start_stream(
        store,
        MONITOR_LOG_TABLE.name,
        polls,
        lambda batch_df: append_monitor_log(store, batch_df, sessions),
        every_s=every_s,
    )


class LiveMonitor:
    """Polls a service on the sessions' schedules: one attempt per tick, made from the executors.

    Each trigger runs the due polls and persists their responses before logging them with the time
    each was received. A monitor restarted with the same ``name`` first logs any responses that were
    persisted but not logged. It then runs the remaining polls one interval apart, or all overdue
    polls at once if ``catch_up`` is set.
    """

    def __init__(
        self,
        store: Store,
        service: Service,
        sessions: DataFrame,
        cities: DataFrame,
        name: str = "live",
        catch_up: bool = False,
    ):
        self._store = store.for_sole_writer()
        self._service = service
        self._sessions = sessions
        self._cities = cities
        self._catch_up = catch_up
        self._polls = Table(f"polls_{name}", schemas.POLLS_SCHEMA)
        self._progress = Table(f"progress_{name}", _PROGRESS_SCHEMA)
        record_rejected_sessions(store, sessions)
        for run_label in sorted(store.runs(self._polls) - store.runs(self._progress)):
            self._record(run_label)
        self._next_due = self._earliest_due()

    @property
    def finished(self) -> bool:
        """Whether every session has made its last poll."""
        return self._next_due is None

    def poll_due(self, now: datetime) -> None:
        """Execute, persist and log the polls that are due at ``now``."""
        if self.finished or now < self._next_due:
            return
        due_df = polling.next_polls(self._pending(), self._cities, now, self._catch_up)
        # Materialize so that the generated IDs stay stable across task retries.
        requests_df = materialize(
            due_df.withColumn("request_id", F.monotonically_increasing_id())
        )
        polled_at = F.coalesce("received_at", utc_literal(now))
        polls = fetch_weather(requests_df, self._service).withColumn(
            "polled_at", polled_at
        )
        run_label = now.strftime(_TRIGGER_TIME_FORMAT)
        self._store.append(
            self._polls, polls.select(schemas.POLLS_SCHEMA.names), run_label
        )
        self._record(run_label)
        self._next_due = self._earliest_due()

    def run(
        self,
        every_s: float = 5,
        stop_at: datetime | None = None,
        clock: Callable[[], datetime] = utc_now,
    ) -> None:
        """Poll on a timer until every session has ended or no poll is due by ``stop_at`` (UTC)."""

        def has_pending_polls() -> bool:
            next_due = self._next_due
            return next_due is not None and next_due <= (stop_at or datetime.max)

        def on_trigger(_: DataFrame) -> None:
            if has_pending_polls():
                self.poll_due(clock())

        rate_reader = self._store.spark.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        query = start_stream(
            self._store,
            self._polls.name,
            rate_reader.load(),
            on_trigger,
            every_s=every_s,
        )
        try:
            while has_pending_polls() and not query.awaitTermination(0.1):
                continue
        finally:
            query.stop()

    def _pending(self) -> DataFrame:
        return polling.with_progress(self._sessions, self._store.read(self._progress))

    def _earliest_due(self) -> datetime | None:
        due_time = (
            polling.due_time(F.col("next_tick"))
            if self._catch_up
            else F.col("next_due")
        )
        return self._pending().agg(F.min(due_time)).first()[0]

    def _record(self, run_label: str) -> None:
        """Log a trigger's persisted responses, then update the progress of its sessions."""
        polls = self._store.read(self._polls, run_label)
        append_monitor_log(self._store, polls, self._sessions)
        trigger_time = utc_literal(datetime.strptime(run_label, _TRIGGER_TIME_FORMAT))
        updates_df = polls.select("session_id", F.col("tick") + 1, trigger_time)
        max_exprs = [F.max(name).alias(name) for name in ("next_tick", "last_beat")]
        progress_df = self._store.read(self._progress).union(updates_df)
        self._store.replace(
            self._progress, progress_df.groupBy("session_id").agg(*max_exprs), run_label
        )
