"""Sessions of activity per key on a stream, right in any order of arrival.

A session ends after ``gap`` without a message.  A late message may lengthen a session or join two, so
sessions are not kept as such.  Time is cut into slots as long as the gap.  Messages of one key and
slot always belong to one session, so the first and last time and the number of messages of each slot
are all that is needed.  Each micro-batch adds its slots to a keyed log; slots of several batches
merge by minimum, maximum and sum, in any order.  Sessions are then chains of slots.

Slots are aggregated before the shuffle, and a key has at most one row per slot.  So the busiest key
costs a task no more than its number of slots, however many messages it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sinks import keyed_log
from tidepool.streaming.runner import each_batch

HALF_AN_HOUR = 30 * 60


def slots(messages: DataFrame, keys: Sequence[str], time: str, gap_seconds: int = HALF_AN_HOUR) -> DataFrame:
    """``*keys, slot, first, last, messages`` of every slot in which a key has messages."""
    slot = F.floor(F.unix_micros(time) / F.lit(gap_seconds * 1_000_000)).alias("slot")
    return messages.groupBy(*keys, slot).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("messages"))


def sessions_of_slots(slotted: DataFrame, keys: Sequence[str], gap_seconds: int = HALF_AN_HOUR) -> DataFrame:
    """``*keys, session_start, session_end, messages``: slots joined where at most the gap lies between."""
    in_order = Window.partitionBy(*keys).orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slotted.withColumn("_starts", F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_session", F.sum("_starts").over(in_order))
    joined = numbered.groupBy(*keys, "_session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("messages").alias("messages"))
    return joined.drop("_session")


def _merged(keys: Sequence[str]):
    def resolve(rows: DataFrame) -> DataFrame:
        sums = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"), F.max("batch_id").alias("batch_id")]
        return rows.groupBy(*keys, "slot").agg(*sums)

    return resolve


def _slots_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    times = [T.StructField(name, T.TimestampType()) for name in ("first", "last")]
    return T.StructType([*key_fields, T.StructField("slot", T.LongType()), *times, T.StructField("messages", T.LongType())])


def sessions_writer(stream: DataFrame, keys: Sequence[str], time: str, work: str, gap_seconds: int = HALF_AN_HOUR, compact_every: int = 50):
    """A stream writer that keeps the slots of ``stream`` in ``work/slots`` and progress in ``work/checkpoint``."""
    schema = _slots_schema([stream.schema[key] for key in keys])

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed_log.append(slots(batch, keys, time, gap_seconds), batch_id, f"{work}/slots")
        if batch_id % compact_every == compact_every - 1:
            keyed_log.compact(batch.sparkSession, f"{work}/slots", schema, _merged(keys), batch_id)

    return each_batch(stream, f"{work}/checkpoint", handle)


def current_sessions(spark: SparkSession, key_fields: Sequence[T.StructField], work: str, gap_seconds: int = HALF_AN_HOUR) -> DataFrame:
    """The sessions of all messages that a :func:`sessions_writer` in ``work`` has taken in so far."""
    keys = [field.name for field in key_fields]
    return sessions_of_slots(keyed_log.current(spark, f"{work}/slots", _slots_schema(key_fields), _merged(keys)), keys, gap_seconds)
