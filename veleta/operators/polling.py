"""Poll scheduling, coverage and data freshness for monitor sessions.

A session polls one city ``floor(minutes * 60 / interval)`` times, starting immediately. ``tick`` is
the 0-based index of a poll within its session.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veleta.functions.times import epoch_seconds, seconds_between, utc_literal
from veleta.operators.skew import lookup_join
from veleta.schemas import CITY, EVENT_TIME, FETCHED_AT, TEMPERATURE

DEFAULT_MINUTES = 30
DEFAULT_INTERVAL_S = 120
# Long sessions are split into blocks of this many ticks so they can be exploded in parallel.
_TICKS_PER_BLOCK = 10_000


def create_sessions(
    cities: DataFrame,
    minutes: int = DEFAULT_MINUTES,
    interval_s: int = DEFAULT_INTERVAL_S,
    start: datetime | None = None,
) -> DataFrame:
    """Create one session per city, all beginning at ``start`` (default: now).

    The session id is the start time in Unix seconds followed by the nine-digit city id, so later
    sessions for the same city get new ids that sort after the earlier ones.
    """
    if interval_s <= 0:
        raise ValueError(
            f"The interval between polls must be positive, got {interval_s}"
        )
    started_at = utc_literal(start)
    return cities.select(
        (F.floor(epoch_seconds(started_at)) * 10**9 + F.col("city_id")).alias(
            "session_id"
        ),
        "city_id",
        started_at.alias("started_at"),
        F.lit(minutes).alias("duracion_minutos"),
        F.lit(interval_s).alias("intervalo_segundos"),
    )


def with_poll_plan(sessions: DataFrame) -> DataFrame:
    """Add ``interval_s`` and ``n_due``, the number of scheduled polls.

    Null settings fall back to the defaults. A non-positive duration or interval schedules no polls.
    """
    minutes = F.coalesce("duracion_minutos", F.lit(DEFAULT_MINUTES)).cast("long")
    interval = F.coalesce("intervalo_segundos", F.lit(DEFAULT_INTERVAL_S)).cast("long")
    n_due = F.when(
        (minutes > 0) & (interval > 0), F.floor(minutes * 60 / interval)
    ).otherwise(0)
    return sessions.withColumns({"interval_s": interval, "n_due": n_due})


def rejected_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions that cannot run because their interval is not positive."""
    invalid = sessions.filter(F.col("intervalo_segundos") <= 0)
    return invalid.withColumn("reason", F.lit("non_positive_interval"))


def due_time(tick: Column) -> Column:
    """Return the scheduled time of ``tick`` in a planned session."""
    return F.timestamp_add("second", tick * F.col("interval_s"), "started_at")


def _count_ticks_due_by(as_of: datetime) -> Column:
    elapsed = seconds_between(F.col("started_at"), utc_literal(as_of))
    ticks_due = F.floor(F.try_divide(elapsed, F.col("interval_s"))) + 1
    return F.greatest(F.lit(0), F.least("n_due", ticks_due))


def with_progress(sessions: DataFrame, progress: DataFrame) -> DataFrame:
    """Return planned sessions with polls remaining, adding ``next_tick`` and its time, ``next_due``.

    ``progress`` holds the ``next_tick`` and ``last_beat`` of each started session. A session that is
    behind schedule still waits a full interval between polls.
    """
    tick = F.zeroifnull("next_tick").cast("long")
    next_allowed_at = F.timestamp_add("second", F.col("interval_s"), "last_beat")
    return (
        with_poll_plan(sessions)
        .join(progress, "session_id", "left")
        .filter(tick < F.col("n_due"))
        .withColumns(
            {"next_tick": tick, "next_due": F.greatest(due_time(tick), next_allowed_at)}
        )
    )


def next_polls(
    pending: DataFrame, cities: DataFrame, now: datetime, catch_up: bool
) -> DataFrame:
    """Return the polls to run at ``now`` for the sessions from :func:`with_progress`.

    Returns every overdue poll if ``catch_up`` is set, otherwise at most one per session.
    """
    tick = F.col("next_tick")
    is_ready = F.col("next_due") <= utc_literal(now)
    last_tick = _count_ticks_due_by(now) - 1 if catch_up else F.when(is_ready, tick)
    return _explode_ticks(
        pending.withColumns({"first": tick, "last": last_tick}), cities
    )


def poll_schedule(sessions: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per scheduled poll of each session."""
    tick_bounds = {"first": F.lit(0).cast("long"), "last": F.col("n_due") - 1}
    return _explode_ticks(with_poll_plan(sessions).withColumns(tick_bounds), cities)


def _explode_ticks(planned: DataFrame, cities: DataFrame) -> DataFrame:
    """Explode each session into one row per tick from ``first`` to ``last``, inclusive."""
    first_tick = F.col("first")
    last_tick = F.col("last")
    tick_ranges = planned.filter(first_tick <= last_tick)
    block_start = F.col("block")
    block_end = F.least(last_tick, block_start + _TICKS_PER_BLOCK - 1)
    return (
        lookup_join(tick_ranges, cities, ["city_id"])
        .withColumn(
            "block",
            F.explode(F.sequence(first_tick, last_tick, F.lit(_TICKS_PER_BLOCK))),
        )
        .repartition(
            planned.sparkSession.sparkContext.defaultParallelism, "session_id", "block"
        )
        .withColumn("tick", F.explode(F.sequence(block_start, block_end)))
        .select(
            "session_id",
            F.col("tick").cast("int"),
            "city_query",
            due_time(F.col("tick")).alias("due_at"),
        )
    )


def is_due() -> Column:
    """Check whether a poll joined to its planned session was scheduled; false if it has no session."""
    return F.col("tick").between(0, F.zeroifnull("n_due") - 1)


def is_answered() -> Column:
    """Check whether the service responded with a 2xx status."""
    return F.zeroifnull("http_status").between(200, 299)


def session_coverage(sessions: DataFrame, polls: DataFrame) -> DataFrame:
    """Count each session's scheduled polls as answered, failed or missed, plus any unscheduled polls."""
    plan = with_poll_plan(sessions).select("session_id", "n_due")
    distinct_polls = polls.select("session_id", "tick", "http_status").distinct()
    due = is_due()
    counts = (
        lookup_join(
            distinct_polls,
            plan,
            ["session_id"],
            sizes=polls.groupBy("session_id").count(),
        )
        .groupBy("session_id")
        .agg(
            F.count_if(due & is_answered()).alias("n_answered"),
            F.count_if(due & ~is_answered()).alias("n_failed"),
            F.count_if(~due).alias("n_surplus"),
        )
    )
    coverage = plan.join(counts, "session_id", "left").fillna(0, counts.columns)
    n_missed = (F.col("n_due") - F.col("n_answered") - F.col("n_failed")).alias(
        "n_missed"
    )
    return coverage.select(
        "session_id", "n_due", "n_answered", "n_failed", n_missed, "n_surplus"
    )


def summarise_session_log(log: DataFrame) -> DataFrame:
    """Compute reading and tick counts, tick range and mean temperature per session in a monitor log.

    ``n_readings`` exceeds ``n_ticks`` only if a poll was logged more than once.
    """
    return log.groupBy("session_id").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("tick").alias("n_ticks"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.avg(TEMPERATURE).alias("temperatura_media"),
    )


def monitor_staleness(readings: DataFrame) -> DataFrame:
    """Compute the row count, distinct event time count, fetch lag and longest gap per city.

    Gaps are computed within each day and then across days, so no task sorts a city's entire log.
    Stations report whole seconds, which limits each city to 86,400 distinct event times per day.
    """
    lag = seconds_between(F.col(EVENT_TIME), F.col(FETCHED_AT))
    event_time_stats = (
        readings.filter(F.isnotnull(CITY) & F.isnotnull(EVENT_TIME))
        .groupBy(CITY, F.col(EVENT_TIME).alias("first"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(lag).alias("lag"),
            F.max(lag).alias("max_lag_s"),
        )
        .withColumns(
            {
                "last": F.col("first"),
                "day": F.col("first").cast("date"),
                "n_event_times": F.lit(1),
                "longest_gap_s": F.lit(None).cast("double"),
            }
        )
    )
    city_stats = _merge_spans(_merge_spans(event_time_stats, CITY, "day"), CITY)
    mean_lag = (F.col("lag") / F.col("n_rows")).alias("mean_lag_s")
    return city_stats.select(
        CITY, "n_rows", "n_event_times", mean_lag, "max_lag_s", "longest_gap_s"
    )


def _merge_spans(spans: DataFrame, *by: str) -> DataFrame:
    """Merge each group's disjoint time spans into one, tracking the longest gap."""
    previous_end = F.lag("last").over(Window.partitionBy(*by).orderBy("first"))
    return (
        spans.withColumn("gap", seconds_between(previous_end, F.col("first")))
        .groupBy(*by)
        .agg(
            F.min("first").alias("first"),
            *[F.max(name).alias(name) for name in ("last", "max_lag_s")],
            *[F.sum(name).alias(name) for name in ("n_rows", "n_event_times", "lag")],
            F.max(F.greatest("gap", "longest_gap_s")).alias("longest_gap_s"),
        )
    )
