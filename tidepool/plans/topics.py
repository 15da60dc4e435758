"""Jobs over the topic log: reading, resuming, relaying, validating and summarizing messages.

Subscriptions used by the jobs:

* ingest: topics ``topic01`` and ``topic02`` for group ``ingest-main``; without a commit a
  partition starts at its end (new messages only).
* relay: topics ``topic1`` and ``topic2`` for group ``relay-main``; without a commit a partition
  starts at its first kept message.  Output goes to ``topic3``.
* ad-event JSON: topics ``topic02`` and ``topic1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.event_json import parse_ad_event
from tidepool.functions.text import utf8_bytes, utf8_text
from tidepool.operators import sketches
from tidepool.operators.tokenize import word_count
from tidepool.plans import sql_views
from tidepool.plans.word_counts import message_tokens
from tidepool.session import EVERY_AGE, new_work_dir
from tidepool.sinks.text import labelled
from tidepool.sources import topics
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.outputs import read_output
from tidepool.streaming.runner import exactly_once_files, run_to_end
from tidepool.schemas import WORD_COUNTS
from tidepool.streaming.totals import current_totals, keep_totals

INGEST_TOPICS = ["topic01", "topic02"]
INGEST_GROUP = "ingest-main"
RELAY_TOPICS = ["topic1", "topic2"]
RELAY_GROUP = "relay-main"
RELAY_TARGET = "topic3"
EVENT_TOPICS = ["topic02", "topic1"]
INGEST_LABEL = "kafkaSource"
# Values of the status partition of parse tables.
PARSED = "parsed"
QUARANTINED = "quarantined"


# ------------------------------------------------------------------ batch reads and checks


def topic_subscribe(spark: SparkSession, tables: str) -> DataFrame:
    """All messages of the ingest topics, every column unchanged."""
    return topics.subscribe(read_table(spark, tables, "topic_log"), INGEST_TOPICS)


def topic_decode_values(spark: SparkSession, tables: str) -> DataFrame:
    """``topic, partition, offset, value`` with every value decoded as UTF-8 text."""
    return topics.decode_values(read_table(spark, tables, "topic_log"))


def filter_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """``topic, partition, offset, value`` of messages whose value is not null."""
    log = read_table(spark, tables, "topic_log")
    return topics.non_null_values(log).select(*topics.POSITION, "value")


def group_sum(spark: SparkSession, tables: str) -> DataFrame:
    """``key, messages, value_bytes`` per exact message key (null keys form one group)."""
    log = read_table(spark, tables, "topic_log")
    return log.groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )


def topic_consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far each group's commit is behind its partition's end: one row per commit."""
    committed = read_table(spark, tables, "committed_offsets")
    ends = read_table(spark, tables, "partition_offsets").select("topic", "partition", "latest_offset")
    return committed.join(ends, ["topic", "partition"], "left").select(
        "group_id",
        "topic",
        "partition",
        "next_offset",
        "latest_offset",
        (F.col("latest_offset") - F.col("next_offset")).alias("lag"),
    )


def topic_value_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: messages, null, empty and invalid UTF-8 values, and the largest value."""
    log = read_table(spark, tables, "topic_log")
    value = F.col("value")
    return log.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(value.isNull(), 1)).alias("null_values"),
        F.count(F.when(F.octet_length(value) == 0, 1)).alias("empty_values"),
        F.count(F.when(~F.is_valid_utf8(value.cast("string")), 1)).alias("invalid_utf8"),
        F.max(F.octet_length(value)).cast("bigint").alias("max_value_bytes"),
    )


def topic_compacted_view(spark: SparkSession, tables: str) -> DataFrame:
    """What log compaction keeps: the latest message per ``(topic, partition, key)``; a latest
    null value deletes the key.  Messages without a key are never kept."""
    log = read_table(spark, tables, "topic_log").where(F.col("key").isNotNull())
    latest = log.groupBy("topic", "partition", "key").agg(
        F.max(F.col("offset")).alias("offset"), F.max_by(F.col("value"), F.col("offset")).alias("value")
    )
    return latest.where(F.col("value").isNotNull()).select("topic", "partition", "key", "offset", "value")


def topic_range_read(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill of the ingest topics from their first message up to the offsets of the
    snapshot (exclusive); the same rows whether the job then ends or stays idle."""
    log = topics.subscribe(read_table(spark, tables, "topic_log"), INGEST_TOPICS)
    stops = read_table(spark, tables, "partition_offsets").select(
        "topic", "partition", F.col("latest_offset").alias("stop_offset")
    )
    return topics.read_until(log, stops).select(*topics.POSITION, "value")


def topic_range_stream(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """:func:`topic_range_read` as a stream: inside :func:`tidepool.streaming.runner.until_stopped` it stays
    idle after the last message.  The stopping offsets are saved in ``work`` when it first starts, so
    a restart stops at the same ones."""
    work = work or new_work_dir(spark, "topic_range_stream")
    ends = read_table(spark, tables, "partition_offsets").select("topic", "partition", F.col("latest_offset").alias("stop_offset"))
    stops = topics.saved_start_offsets(spark, ends, f"{work}/stop_offsets")
    log = topics.subscribe(stream_table(spark, tables, "topic_log", max_files_per_trigger), INGEST_TOPICS)
    return _run_to_files(spark, topics.read_until(log, stops).select(*topics.POSITION, "value"), work)


def approx_distinct_keys_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic, an estimate of the distinct non-null message keys (about 0.5% error)."""
    log = read_table(spark, tables, "topic_log")
    return log.groupBy("topic").agg(sketches.approx_distinct(F.col("key"), 0.005).alias("distinct_keys"))


def approx_value_size_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic, estimates of the median and 99th percentile of non-null value sizes."""
    log = read_table(spark, tables, "topic_log").where(F.col("value").isNotNull())
    q = log.groupBy("topic").agg(
        sketches.approx_quantiles(F.octet_length("value").cast("bigint"), [0.5, 0.99]).alias("q")
    )
    return q.select("topic", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def topic_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """``word, cnt`` over all text messages of ``topic01``."""
    log = topics.subscribe(read_table(spark, tables, "topic_log"), ["topic01"])
    return word_count(message_tokens(log))


# ------------------------------------------------------------------ ad-event JSON messages


def parsed_event_messages(log: DataFrame) -> DataFrame:
    """Non-null messages of the ad-event topics with their parse: ``topic, partition, offset,
    text, p`` where ``p.ok`` tells whether the value parsed."""
    messages = topics.non_null_values(topics.subscribe(log, EVENT_TOPICS))
    return messages.select(
        *topics.POSITION,
        utf8_text(F.col("value")).alias("text"),
    ).withColumn("p", parse_ad_event(F.col("text")))


def topic_ad_events_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Typed ad-event rows from the JSON topics.  Values that do not parse are written to a
    quarantine table with their position and text; parsed rows are written as a table.

    Both go into one Parquet table partitioned by the parse result, in one pass over the log.
    """
    work = new_work_dir(spark, "topic_ad_events_parse")
    parsed = parsed_event_messages(read_table(spark, tables, "topic_log"))
    parsed.select(
        *topics.POSITION,
        F.col("p.eventTime").alias("eventTime"),
        F.col("p.eventId").alias("eventId"),
        F.col("p.eventType").alias("eventType"),
        F.col("p.eventInfo").alias("eventInfo"),
        F.when(~F.col("p.ok"), F.col("text")).alias("quarantined_text"),
        F.when(F.col("p.ok"), F.lit(PARSED)).otherwise(F.lit(QUARANTINED)).alias("status"),
    ).write.partitionBy("status").parquet(work)
    return quarantine_split(spark, work)[0]


def quarantine_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The parsed rows and the quarantined messages of a parse table written by
    :func:`topic_ad_events_parse`."""
    table = spark.read.parquet(folder)
    good = table.where(F.col("status") == PARSED).select(
        *topics.POSITION, "eventTime", "eventId", "eventType", "eventInfo"
    )
    bad = table.where(F.col("status") == QUARANTINED).select(
        *topics.POSITION, F.col("quarantined_text").alias("text")
    )
    return good, bad


def topic_ad_event_type_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``eventType, events`` over the ad-event messages that parse."""
    parsed = parsed_event_messages(read_table(spark, tables, "topic_log")).where(F.col("p.ok"))
    return parsed.groupBy(F.col("p.eventType").alias("eventType")).agg(F.count(F.lit(1)).alias("events"))


# ------------------------------------------------------------------ resumable streams


def resumed_messages(
    spark: SparkSession,
    tables: str,
    work: str,
    group: str,
    subscribed: list[str],
    fallback: str,
    use_snapshot: bool = True,
) -> DataFrame:
    """The topic log as a stream of the subscribed topics, each partition starting at the
    group's commit or else at its fallback.  Start offsets are resolved on the first run and
    saved in ``work``; a restart reads them back and resumes from its checkpoint."""
    committed = read_table(spark, tables, "committed_offsets")
    snapshot = read_table(spark, tables, "partition_offsets") if use_snapshot else None
    starts = topics.saved_start_offsets(
        spark,
        topics.resolve_start_offsets(committed, snapshot, group, subscribed, fallback),
        f"{work}/start_offsets",
    )
    log = topics.subscribe(stream_table(spark, tables, "topic_log"), subscribed)
    return topics.read_from(log, starts)


def _run_to_files(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    run_to_end(exactly_once_files(stream, f"{work}/output", f"{work}/checkpoint"))
    return read_output(spark, f"{work}/output", stream.schema)


def topic_resume_latest(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Ingest topics for ``ingest-main``: from each commit, or else from the partition's end at
    start; ``topic, partition, offset, value`` with null values kept."""
    work = work or new_work_dir(spark, "topic_resume_latest")
    stream = resumed_messages(spark, tables, work, INGEST_GROUP, INGEST_TOPICS, "latest")
    return _run_to_files(spark, stream.select(*topics.POSITION, "value"), work)


def topic_resume_earliest(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Relay topics for ``relay-main``: from each commit, or else from the first message."""
    work = work or new_work_dir(spark, "topic_resume_earliest")
    stream = resumed_messages(spark, tables, work, RELAY_GROUP, RELAY_TOPICS, "earliest", use_snapshot=False)
    return _run_to_files(spark, stream.select(*topics.POSITION, "value"), work)


def exactly_once_sink(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Non-null messages of the relay topics from the first offset, published once each with
    their source position, however often the stream stops, restarts or replays a batch."""
    work = work or new_work_dir(spark, "exactly_once_sink")
    log = topics.subscribe(stream_table(spark, tables, "topic_log"), RELAY_TOPICS)
    stream = topics.non_null_values(log).select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        "value",
    )
    return _run_to_files(spark, stream, work)


def topic_relay(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Copy non-null messages of the relay topics into ``topic3`` exactly once, resuming the
    ``relay-main`` group (commit, else first kept message).  Values are re-encoded as valid
    UTF-8; each output row keeps its source position."""
    work = work or new_work_dir(spark, "topic_relay")
    stream = resumed_messages(spark, tables, work, RELAY_GROUP, RELAY_TOPICS, "earliest")
    relayed = topics.non_null_values(stream).select(
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.lit(RELAY_TARGET).alias("topic"),
        utf8_bytes(utf8_text(F.col("value"))).alias("value"),
    )
    return _run_to_files(spark, relayed, work)


def topic_ingest(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Read the ingest topics as text for ``ingest-main`` (commit, else end at start) and label
    each message as ``kafkaSource> <text>``.  The labelled rows are committed exactly once, and
    the committed lines are also written as text files in ``work/lines``."""
    work = work or new_work_dir(spark, "topic_ingest")
    stream = resumed_messages(spark, tables, work, INGEST_GROUP, INGEST_TOPICS, "latest")
    lines = topics.non_null_values(stream).select(
        *topics.POSITION, labelled(utf8_text(F.col("value")), INGEST_LABEL).alias("line")
    )
    committed = _run_to_files(spark, lines, work)
    written = spark.readStream.schema(lines.schema).options(**EVERY_AGE).parquet(f"{work}/output").select("line")
    run_to_end(exactly_once_files(written, f"{work}/lines", f"{work}/lines_checkpoint", "text"))
    return committed


def topic_ingest_word_count(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Streaming word counts over ``topic01`` for ``ingest-main`` (commit, else end at start).

    Totals live in the stream's state store and changed totals are stored after each
    micro-batch, so the final counts are the same across restarts and batch boundaries."""
    work = work or new_work_dir(spark, "topic_ingest_word_count")
    stream = resumed_messages(spark, tables, work, INGEST_GROUP, ["topic01"], "latest")
    counts = word_count(message_tokens(stream))
    run_to_end(keep_totals(counts, ["word"], f"{work}/totals", f"{work}/checkpoint"))
    return current_totals(spark, f"{work}/totals", ["word"], WORD_COUNTS)


# ------------------------------------------------------------------ DuckDB statements of the results

def _names(topic_list: list[str]) -> str:
    return ", ".join(f"'{t}'" for t in topic_list)


KEY_MESSAGE_SUMS_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS messages,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes
FROM topic_log GROUP BY key"""

CONSUMER_LAG_SQL = """
SELECT c.group_id, c.topic, c."partition", c.next_offset, p.latest_offset,
       p.latest_offset - c.next_offset AS lag
FROM committed_offsets c LEFT JOIN partition_offsets p
  ON c.topic = p.topic AND c."partition" = p."partition\""""

COMPACTED_VIEW_SQL = """
SELECT topic, "partition", key, "offset", value FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
    FROM topic_log WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL"""

SUBSCRIBED_MESSAGES_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_log WHERE topic IN ({_names(INGEST_TOPICS)})"""

NON_NULL_VALUES_SQL = """
SELECT topic, "partition", "offset", value FROM topic_log WHERE value IS NOT NULL"""

RESUMED_AT_COMMIT_OR_END_SQL = f"""
SELECT topic, "partition", "offset", value FROM ({sql_views.resumed(
    INGEST_TOPICS, sql_views.group_starts(INGEST_GROUP, INGEST_TOPICS, 'latest'))})"""

RESUMED_AT_COMMIT_OR_FIRST_SQL = f"""
SELECT topic, "partition", "offset", value FROM ({sql_views.resumed(
    RELAY_TOPICS, sql_views.group_starts(RELAY_GROUP, RELAY_TOPICS, None))})"""

READ_BELOW_SNAPSHOT_SQL = f"""
SELECT l.topic, l."partition", l."offset", l.value
FROM topic_log l JOIN partition_offsets p ON l.topic = p.topic AND l."partition" = p."partition"
WHERE l.topic IN ({_names(INGEST_TOPICS)}) AND l."offset" < p.latest_offset"""

RELAY_SOURCE_MESSAGES_SQL = f"""
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset, value
FROM topic_log WHERE topic IN ({_names(RELAY_TOPICS)}) AND value IS NOT NULL"""


# ------------------------------------------------------------------ late messages

LATE_AFTER_MS = 60_000


def topic_late_messages(spark: SparkSession, tables: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Messages whose create time lies more than ``late_after_ms`` behind the newest create time
    of earlier messages of the same partition: ``topic, partition, offset, timestamp,
    behind_ms``.  Log-append times are left out, since the log sets them in order.  Sizes the
    lateness a windowed consumer of the topic must allow for.
    """
    from tidepool.operators.running import running_aggregate

    created = read_table(spark, tables, "topic_log").where(F.col("timestampType") == 0).select(
        *topics.POSITION, "timestamp"
    )
    with_newest = running_aggregate(
        created,
        ["topic", "partition"],
        ["offset"],
        F.unix_micros("timestamp"),
        "newest_before_us",
        how="max",
        include_current=False,
    )
    behind_us = (F.col("newest_before_us") - F.unix_micros("timestamp")).cast("decimal(20,0)")
    behind = F.floor(behind_us / F.lit(1000)).cast("bigint")
    return (
        with_newest.withColumn("behind_ms", behind)
        .where(behind_us > 1000 * late_after_ms)
        .select(*topics.POSITION, "timestamp", "behind_ms")
    )


LATE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", behind_ms FROM (
    SELECT *, epoch_us(newest) - epoch_us("timestamp") AS behind_us, behind_us // 1000 AS behind_ms FROM (
        SELECT topic, "partition", "offset", "timestamp",
               max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM topic_log WHERE timestampType = 0))
WHERE behind_us > 1000 * {LATE_AFTER_MS}"""


def topic_partition_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Integrity of each topic partition in the log: ``topic, partition, messages,
    first_offset, last_offset, missing`` (offsets from the first one kept to the last message
    that hold none), and ``latest_offset`` and ``unread_tail`` (offsets up to the snapshot's end
    beyond the log's last message).  A partition that only the snapshot has lost all its messages:
    its whole range is the unread tail."""
    log = read_table(spark, tables, "topic_log")
    per_partition = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    ends = read_table(spark, tables, "partition_offsets").select("topic", "partition", "earliest_offset", "latest_offset")
    joined = per_partition.join(ends, ["topic", "partition"], "full")
    start = F.least("earliest_offset", "first_offset")
    return joined.select(
        "topic",
        "partition",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        "first_offset",
        "last_offset",
        F.coalesce(F.col("last_offset") - start + 1 - F.col("messages"), F.lit(0)).alias("missing"),
        "latest_offset",
        F.greatest(F.col("latest_offset") - F.coalesce(F.col("last_offset") + 1, start), F.lit(0)).alias("unread_tail"),
    )


PARTITION_GAPS_SQL = """
SELECT topic, "partition", coalesce(messages, 0) AS messages, first_offset, last_offset,
       coalesce(last_offset - least(p.earliest_offset, first_offset) + 1 - messages, 0) AS missing,
       p.latest_offset,
       greatest(p.latest_offset - coalesce(last_offset + 1, p.earliest_offset), 0) AS unread_tail
FROM (SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages, min("offset") AS first_offset,
             max("offset") AS last_offset FROM topic_log GROUP BY topic, "partition") g
FULL JOIN partition_offsets p USING (topic, "partition")"""
