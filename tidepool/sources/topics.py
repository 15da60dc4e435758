"""Topic logs: subscribing, decoding values and choosing where each partition starts.

A topic log has the columns of Spark's Kafka source (``key, value, topic, partition, offset,
timestamp, timestampType``).  The operators work on a batch or streaming frame of that shape:
a Parquet log table, or ``readStream.format("kafka")`` where the connector is installed.

Start positions follow consumer-group rules: a committed offset is the next offset to read;
a partition without a commit falls back to its end (``latest``) or its first kept message
(``earliest``).  Start offsets are resolved once and saved, so a restarted job never looks up
the end again and never skips data that arrived in between.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import utf8_text
from tidepool.session import broadcast_if_small, write_once

# Offset tables hold one row per topic partition; a broadcast of them is bounded by this.
MAX_BROADCAST_PARTITIONS = 1_000_000

POSITION = ["topic", "partition", "offset"]


def subscribe(log: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Messages of the given topics (exact names), all columns unchanged."""
    return log.where(F.col("topic").isin(list(topics)))


def decode_values(log: DataFrame) -> DataFrame:
    """``topic, partition, offset, value`` with value decoded as UTF-8 text.

    Each maximal invalid byte subsequence becomes U+FFFD; null stays null, empty stays empty.
    """
    return log.select(*POSITION, utf8_text(F.col("value")).alias("value"))


def non_null_values(log: DataFrame) -> DataFrame:
    """Messages whose value is not null; empty values and null keys are kept."""
    return log.where(F.col("value").isNotNull())


def resolve_start_offsets(
    committed: DataFrame,
    partition_offsets: DataFrame | None,
    group_id: str,
    topics: Iterable[str],
    fallback: str,
) -> DataFrame:
    """``topic, partition, start_offset`` for the partitions of ``topics``.

    The start is the group's committed ``next_offset``; without a commit it is the partition's
    ``latest_offset`` (``fallback="latest"``: skip the backlog) or its ``earliest_offset``
    (``fallback="earliest"``).  With no offset snapshot, ``earliest`` leaves partitions without a
    commit out of the table, which means they are read from their first message.
    """
    if fallback not in ("latest", "earliest"):
        raise ValueError("fallback must be 'latest' or 'earliest'")
    topics = list(topics)
    commits = committed.where(
        (F.col("group_id") == group_id) & F.col("topic").isin(topics)
    ).select("topic", "partition", "next_offset")
    if partition_offsets is None:
        if fallback == "latest":
            raise ValueError("the latest fallback needs the partition offsets")
        return commits.select("topic", "partition", F.col("next_offset").alias("start_offset"))
    ends = partition_offsets.where(F.col("topic").isin(topics)).select(
        "topic", "partition", F.col(f"{fallback}_offset").alias("fallback_offset")
    )
    return commits.join(ends, ["topic", "partition"], "full_outer").select(
        "topic",
        "partition",
        F.coalesce(F.col("next_offset"), F.col("fallback_offset")).alias("start_offset"),
    )


def saved_start_offsets(spark: SparkSession, starts: DataFrame, folder: str) -> DataFrame:
    """Resolve ``starts`` once: the first call writes them to ``folder``, later calls (after a
    restart) read the saved table instead of looking up the current ends again."""
    return spark.read.schema(starts.schema).parquet(write_once(starts, folder))


def read_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start offset; partitions missing from ``starts``
    are read from their first message.  ``log`` may be a stream; ``starts`` is a small static
    table joined by broadcast."""
    bounded = broadcast_if_small(starts, MAX_BROADCAST_PARTITIONS)
    joined = log.join(bounded, ["topic", "partition"], "left")
    kept = joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset")))
    return kept.drop("start_offset")


def read_until(log: DataFrame, stops: DataFrame) -> DataFrame:
    """Messages below their partition's stopping offset (exclusive), for bounded backfills.

    ``stops`` has ``topic, partition, stop_offset``; a partition missing from it gives no rows.
    """
    bounded = broadcast_if_small(stops, MAX_BROADCAST_PARTITIONS)
    joined = log.join(bounded, ["topic", "partition"], "inner")
    return joined.where(F.col("offset") < F.col("stop_offset")).drop("stop_offset")


def kafka_starting_offsets(starts: DataFrame, partitions: DataFrame | None = None, fallback: str = "earliest") -> str:
    """The ``startingOffsets`` JSON of Spark's Kafka source for a table of start offsets.

    The source wants every partition of its topics named.  Those of ``partitions`` (``topic,
    partition``) that have no start offset get the ``fallback``, ``earliest`` or ``latest``.
    Collects one row per partition to the driver, which is bounded by the partition count.
    """
    other = {"earliest": -2, "latest": -1}[fallback]
    spec: dict[str, dict[str, int]] = {}
    for row in partitions.collect() if partitions is not None else []:
        spec.setdefault(row["topic"], {})[str(row["partition"])] = other
    for row in starts.collect():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return json.dumps(spec, sort_keys=True)


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """A live topic stream through Spark's Kafka connector, in the same column layout as a log
    table.  Needs the connector on the classpath; the operators above do not depend on it."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for name, value in options.items():
        reader = reader.option(name, value)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
