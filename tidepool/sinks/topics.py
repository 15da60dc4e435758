"""Turning rows into topic messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import utf8_bytes


def message_columns(topic: str, value: Column, key: Column | None = None) -> list[Column]:
    """``topic, key, value`` of messages for one fixed topic; keyless unless ``key`` is given.

    ``value`` must already be bytes (see :func:`text_message_value`).  No partition or timestamp is
    chosen here; the log or broker assigns them.
    """
    if key is None:
        key = F.lit(None).cast("binary")
    return [
        F.lit(topic).alias("topic"),
        key.cast("binary").alias("key"),
        value.alias("value"),
    ]


def text_message_value(text: Column) -> Column:
    """A message value holding ``text`` as UTF-8 bytes (an empty text gives an empty value)."""
    return utf8_bytes(text)


def with_source_headers(messages: DataFrame, topic: str = "src_topic", partition: str = "src_partition", offset: str = "src_offset") -> DataFrame:
    """Add Kafka message headers naming each message's source position.

    Spark's Kafka sink is at-least-once: a retried batch can publish a message again.  With the
    source ``topic``, ``partition`` and ``offset`` in the headers, consumers can drop repeats by
    position (never by value, since equal values are separate messages).
    """
    headers = F.array(
        F.struct(F.lit("src_topic").alias("key"), F.col(topic).cast("binary").alias("value")),
        F.struct(F.lit("src_partition").alias("key"), F.col(partition).cast("string").cast("binary").alias("value")),
        F.struct(F.lit("src_offset").alias("key"), F.col(offset).cast("string").cast("binary").alias("value")),
    )
    return messages.withColumn("headers", headers)


def kafka_writer(messages: DataFrame, bootstrap_servers: str, checkpoint: str):
    """A stream writer publishing ``topic, key, value[, headers]`` rows through Spark's Kafka
    sink (needs the connector on the classpath)."""
    columns = [c for c in ("topic", "key", "value", "headers") if c in messages.columns]
    return (
        messages.select(*columns)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
