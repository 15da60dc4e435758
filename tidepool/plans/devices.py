"""Jobs that follow devices through the topic log.  A message's key is its device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.event_json import parse_ad_event
from tidepool.functions.text import full_upper, utf8_text
from tidepool.operators.asof import latest_before
from tidepool.plans.topics import EVENT_TOPICS
from tidepool.schemas import TOPIC_LOG
from tidepool.session import new_work_dir
from tidepool.sinks.text import write_table
from tidepool.sources import topics
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.runner import run_to_end
from tidepool.streaming.sessions import HALF_AN_HOUR, current_sessions, sessions_writer

FUNNEL = ["SHOW", "CLICK", "ACTIVE", "SIGN"]


def topic_device_sessions(
    spark: SparkSession, tables: str, work: str | None = None, gap_seconds: int = HALF_AN_HOUR, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sessions of each device over all topics: ``key, session_start, session_end, messages``.

    More than ``gap_seconds`` of silence ends a session.  The log is read as a stream; a message that is
    late in the log still joins its session, or joins two into one."""
    work = work or new_work_dir(spark, "topic_device_sessions")
    messages = stream_table(spark, tables, "topic_log", max_files_per_trigger).where(F.col("key").isNotNull()).select("key", "timestamp")
    run_to_end(sessions_writer(messages, ["key"], "timestamp", work, gap_seconds))
    return current_sessions(spark, [TOPIC_LOG["key"]], work, gap_seconds)


def device_events(log: DataFrame) -> DataFrame:
    """Timed ad events of known devices: ``topic, partition, offset, key, kind, eventTime``, the kind in upper case."""
    messages = topics.non_null_values(topics.subscribe(log, EVENT_TOPICS)).where(F.col("key").isNotNull())
    parsed = messages.select(*topics.POSITION, "key", parse_ad_event(utf8_text(F.col("value"))).alias("p"))
    timed = parsed.where(F.col("p.ok") & F.col("p.eventTime").isNotNull())
    return timed.select(*topics.POSITION, "key", full_upper(F.col("p.eventType")).alias("kind"), F.col("p.eventTime").alias("eventTime"))


def _device_events(spark: SparkSession, tables: str, job: str) -> DataFrame:
    """:func:`device_events` of the topic log, parsed once into a table of their own."""
    events, out = device_events(read_table(spark, tables, "topic_log")), new_work_dir(spark, job)
    write_table(events.where(F.col("kind").isin(FUNNEL)), out)
    return spark.read.schema(events.schema).parquet(out)


def topic_click_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """The latest ad show of the same device at or before each click: ``topic, partition, offset,
    click_time, show_time``, the last one null where no show came first."""
    events = _device_events(spark, tables, "topic_click_attribution")
    clicks = events.where("kind = 'CLICK'").withColumnRenamed("eventTime", "click_time")
    shows = events.where("kind = 'SHOW'").select("key", F.col("eventTime").alias("show_time"))
    return latest_before(clicks, shows, ["key"], "click_time", "show_time").select(*topics.POSITION, "click_time", "show_time")


def topic_device_conversions(spark: SparkSession, tables: str) -> DataFrame:
    """How far each device that saw an ad came: ``key, show_time, click_time, active_time, sign_time``.

    Each time is the device's first of that kind at or after the step before; a step not taken is null, and so
    are those after it.  Each step is one aggregation that combines before the shuffle."""
    events = _device_events(spark, tables, "topic_device_conversions")
    times = [f"{kind.lower()}_time" for kind in FUNNEL]
    steps = events.where(F.col("kind") == FUNNEL[0]).groupBy("key").agg(F.min("eventTime").alias(times[0]))
    for kind, before, time in zip(FUNNEL[1:], times, times[1:]):
        own = events.where(F.col("kind") == kind).groupBy("key", "eventTime").count().select("key", "eventTime")
        after = own.join(steps.select("key", before), "key").where(F.col("eventTime") >= F.col(before))
        steps = steps.join(after.groupBy("key").agg(F.min("eventTime").alias(time)), "key", "left")
    return steps.select("key", *times)


# ------------------------------------------------------------------ DuckDB statements of the results

DEVICE_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT key, "timestamp" AS t,
           CASE WHEN epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) <= {HALF_AN_HOUR} * 1000000 THEN 0 ELSE 1 END AS starts
    FROM topic_log WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY "timestamp")),
numbered AS (SELECT key, t, sum(starts) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM marked)
SELECT key, min(t) AS session_start, max(t) AS session_end, CAST(count(*) AS BIGINT) AS messages
FROM numbered GROUP BY key, n"""
