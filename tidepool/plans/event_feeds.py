"""Ad events from both feeds, the landed records and the topic log: split by type, counted by hour and by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.event_json import parse_ad_event
from tidepool.functions.text import full_upper, utf8_text
from tidepool.plans.devices import FUNNEL
from tidepool.plans.events import landed_records
from tidepool.plans.topics import EVENT_TOPICS
from tidepool.session import new_work_dir
from tidepool.sinks import dated_table, keyed_log
from tidepool.sinks.split_tables import split_tables, split_writer
from tidepool.sources import topics
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.read_once import messages_read, read_once_writer, source_position
from tidepool.streaming.runner import each_batch, run_to_end, state_on_disk
from tidepool.streaming.totals import added_up

SIDE = "side"
HOUR_MS = 3_600_000
DAY_US = 86_400_000_000
RERUN_DAY = dt.date(2026, 3, 7)
EVENT_FIELDS = ["eventTime", "eventId", "eventType"]
# Rows of the tables that ad_event_split writes.
SPLIT_EVENTS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("eventTime", T.LongType()),
        T.StructField("eventId", T.LongType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("stream", T.StringType()),
    ]
)
DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("eventType", T.StringType()), T.StructField("events", T.LongType())])


# ------------------------------------------------------------------ one table per type


def ad_event_split(spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ad events of both feeds, each in the table of its type: ``feed, stream, eventTime, eventId, eventType``.

    ``work/tables`` holds the tables ``CLICK``, ``SHOW``, ``ACTIVE``, ``SIGN`` and ``side``, which takes all other
    rows and keeps the original value of messages.  Read one with
    :func:`tidepool.sinks.split_tables.split_tables` and ``SPLIT_EVENTS``.  All are committed together."""
    work = work or new_work_dir(spark, "ad_event_split")
    landed = landed_records(stream_table(spark, tables, "ad_events", max_files_per_trigger))
    landed = landed.select(F.lit("landed").alias("feed"), *[F.col(f"event.{name}").alias(name) for name in EVENT_FIELDS], F.lit(None).cast("binary").alias("value"))
    messages = topics.non_null_values(topics.subscribe(stream_table(spark, tables, "topic_log", max_files_per_trigger), EVENT_TOPICS))
    messages = messages.select("value", parse_ad_event(utf8_text(F.col("value"))).alias("p"))
    both = landed.unionByName(messages.select(F.lit("topic").alias("feed"), *[F.col(f"p.{name}").alias(name) for name in EVENT_FIELDS], "value"))
    kind = full_upper(F.col("eventType"))
    split = both.withColumn("stream", F.when(kind.isin(FUNNEL), kind).otherwise(F.lit(SIDE)))
    split = split.withColumn("value", F.when(F.col("stream") == SIDE, F.col("value")))
    run_to_end(split_writer(split, "stream", f"{work}/tables", f"{work}/checkpoint"))
    return split_tables(spark, f"{work}/tables", SPLIT_EVENTS, "stream").select("feed", "stream", *EVENT_FIELDS)


# ------------------------------------------------------------------ counts by hour


def ad_event_funnel_hourly(spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed events per UTC hour of event time: ``hour_start, shows, clicks, actives, signs, click_rate``.

    A row that landed twice counts once, however far apart its copies are.  Rows seen are never forgotten; they
    are kept on disk, in Spark's RocksDB state store.  Late events correct their hour."""
    work = work or new_work_dir(spark, "ad_event_funnel_hourly")
    schema = T.StructType([T.StructField("hour", T.LongType()), T.StructField("kind", T.StringType()), T.StructField("cnt", T.LongType())])
    events = landed_records(stream_table(spark, tables, "ad_events", max_files_per_trigger)).where(F.col("event.eventTime").isNotNull())
    whole_row = ["received_at", "source_id", *[F.col(f"event.{name}").alias(name) for name in EVENT_FIELDS]]
    info = F.array_sort(F.map_entries("event.eventInfo")).alias("info")
    known = events.select(*whole_row, info).where(full_upper(F.col("eventType")).isin(FUNNEL)).dropDuplicates()

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.col("eventTime") / F.lit(HOUR_MS)).alias("hour")
        counts = batch.groupBy(hour, full_upper(F.col("eventType")).alias("kind")).agg(F.count(F.lit(1)).alias("cnt"))
        keyed_log.append(counts, batch_id, f"{work}/counts")
        if batch_id % 50 == 49:
            keyed_log.compact(spark, f"{work}/counts", schema, added_up(["hour", "kind"]), batch_id)

    with state_on_disk(spark):
        run_to_end(each_batch(known, f"{work}/checkpoint", handle))
    counts = keyed_log.current(spark, f"{work}/counts", schema, added_up(["hour", "kind"]))
    of_kind = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("cnt"))), F.lit(0)).alias(f"{kind.lower()}s") for kind in FUNNEL]
    hours = counts.groupBy(F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start")).agg(*of_kind)
    return hours.withColumn("click_rate", F.when(F.col("shows") > 0, F.col("clicks") / F.col("shows")))


# ------------------------------------------------------------------ counts by day


def daily_event_counts(messages: DataFrame) -> DataFrame:
    """``day, eventType, events``: the messages that are ad events, by UTC day of their timestamp."""
    day = F.date_add(F.lit(dt.date(1970, 1, 1)), F.floor(F.unix_micros("timestamp") / F.lit(DAY_US)).cast("int")).alias("day")
    parsed = topics.non_null_values(messages).select(day, parse_ad_event(utf8_text(F.col("value"))).alias("p"))
    return parsed.where("p.ok").groupBy("day", F.col("p.eventType").alias("eventType")).agg(F.count(F.lit(1)).alias("events"))


def rerun_day(messages: DataFrame, table: str, day: dt.date) -> None:
    """Count one day of ``messages`` again and replace that day in the daily table at ``table``."""
    start = (day - dt.date(1970, 1, 1)).days * DAY_US
    own = (F.col("timestamp") >= F.timestamp_micros(F.lit(start))) & (F.col("timestamp") < F.timestamp_micros(F.lit(start + DAY_US)))
    dated_table.replace(daily_event_counts(messages.where(own)), table, day)


def topic_ad_events_day_rerun(spark: SparkSession, tables: str, work: str | None = None, topic: str = "topic02", day: dt.date = RERUN_DAY) -> DataFrame:
    """A daily table of ad events from a topic, ``day, eventType, events``, after one day was run again.

    The first run reads up to the partition ends of the offset snapshot.  The rerun reads all messages of
    ``day`` and replaces that day only."""
    table = f"{work or new_work_dir(spark, 'topic_ad_events_day_rerun')}/daily"
    messages = topics.subscribe(read_table(spark, tables, "topic_log"), [topic])
    stops = read_table(spark, tables, "partition_offsets").select("topic", "partition", F.col("latest_offset").alias("stop_offset"))
    dated_table.replace(daily_event_counts(topics.read_until(messages, stops)), table)
    rerun_day(messages, table, day)
    return dated_table.read(spark, table, DAILY)


# ------------------------------------------------------------------ a relayed topic


def read_relayed_once(spark: SparkSession, relayed: DataFrame, work: str) -> DataFrame:
    """Every source message of a relayed topic once: ``src_topic, src_partition, src_offset, value``.

    ``relayed`` is a stream of the topic with its ``headers``, which name source positions."""
    messages = relayed.select(*source_position(F.col("headers")), "value")
    run_to_end(read_once_writer(messages, work))
    return messages_read(spark, work, messages.schema)


# ------------------------------------------------------------------ DuckDB statements of the results

HOURLY_FUNNEL_SQL = """
WITH rows_once AS (
    SELECT DISTINCT received_at, source_id, event.eventTime AS t, event.eventId AS i, event.eventType AS y, list_sort(map_entries(event.eventInfo)) AS m
    FROM ad_events WHERE event.eventTime IS NOT NULL AND upper(event.eventType) IN ('SHOW', 'CLICK', 'ACTIVE', 'SIGN')),
counts AS (
    SELECT to_timestamp(t // 3600000 * 3600) AS hour_start,
           count(*) FILTER (upper(y) = 'SHOW') AS shows, count(*) FILTER (upper(y) = 'CLICK') AS clicks,
           count(*) FILTER (upper(y) = 'ACTIVE') AS actives, count(*) FILTER (upper(y) = 'SIGN') AS signs
    FROM rows_once GROUP BY 1)
SELECT *, CASE WHEN shows > 0 THEN clicks / shows END AS click_rate FROM counts"""
