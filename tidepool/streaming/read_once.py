"""Reading a relayed topic once, though the relay published some messages twice.

A relay that is at-least-once repeats messages after a failure.  Each message carries its source position
in its headers.  A relay copies every source partition in order and repeats a message only after its
first copy, so a message is new exactly if its source offset lies above all earlier ones of its source
partition.  One number per source partition is all that has to be remembered, however many messages pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import broadcast_if_small
from tidepool.sinks import keyed_log
from tidepool.sources.topics import MAX_BROADCAST_PARTITIONS
from tidepool.streaming.runner import each_batch

PARTITION = ["src_topic", "src_partition"]
MARKS = T.StructType([T.StructField("src_topic", T.StringType()), T.StructField("src_partition", T.IntegerType()), T.StructField("last", T.LongType())])


def source_position(headers: Column) -> list[Column]:
    """``src_topic, src_partition, src_offset`` from message headers, as
    :func:`tidepool.sinks.topics.with_source_headers` writes them."""
    value = lambda name: F.filter(headers, lambda h: h["key"] == name)[0]["value"].cast("string")
    kinds = {"src_topic": "string", "src_partition": "int", "src_offset": "bigint"}
    return [value(name).cast(kind).alias(name) for name, kind in kinds.items()]


def _highest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PARTITION).agg(F.max("last").alias("last"), F.max("batch_id").alias("batch_id"))


def read_once_writer(messages: DataFrame, work: str, compact_every: int = 50):
    """A stream writer for ``src_topic, src_partition, src_offset`` and other columns that keeps the first
    copy of each message in ``work/output``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = broadcast_if_small(keyed_log.current(spark, f"{work}/marks", MARKS, _highest, batch_id - 1), MAX_BROADCAST_PARTITIONS)
        new = batch.join(marks, PARTITION, "left").where(F.col("last").isNull() | (F.col("src_offset") > F.col("last")))
        keyed_log.append(new.drop("last").dropDuplicates([*PARTITION, "src_offset"]), batch_id, f"{work}/output")
        keyed_log.append(batch.groupBy(*PARTITION).agg(F.max("src_offset").alias("last")), batch_id, f"{work}/marks")
        if batch_id % compact_every == compact_every - 1:
            keyed_log.compact(spark, f"{work}/marks", MARKS, _highest, batch_id)

    return each_batch(messages, f"{work}/checkpoint", handle)


def messages_read(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    """What a :func:`read_once_writer` in ``work`` has kept so far."""
    return keyed_log.rows_of_batches(spark, f"{work}/output", schema).select(schema.names)
