"""A key-value table that keeps the latest value per key, merged batch by batch.

Each batch of writes is reduced to its latest write per key (greatest ``seq``) and appended to
a keyed log (:mod:`tidepool.sinks.keyed_log`).  Reading the store resolves every key to its
write with the greatest ``seq`` over the newest snapshot and the later batches.  Both steps are
max-aggregations that combine on the map side, so a hot key costs one partial row per task.
Replayed writes are exact copies with the same ``seq``, so replaying a batch or reading writes
in any order gives the same store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sinks import keyed_log
from tidepool.streaming.runner import each_batch

STORE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)


def latest_per_key(writes: DataFrame) -> DataFrame:
    """``key, value, seq`` of the write with the greatest ``seq`` per exact key (other columns,
    such as ``batch_id``, come from the same write)."""
    others = [c for c in writes.columns if c not in ("key", "seq", "value")]
    latest = writes.groupBy("key").agg(F.max(F.struct("seq", "value", *others)).alias("w"))
    return latest.select("key", *[F.col(f"w.{c}").alias(c) for c in ["value", "seq", *others]])


def as_writes(df: DataFrame, key: Column, value: Column, seq: Column) -> DataFrame:
    """Derive the key, value and ordering of key-value writes from each record."""
    return df.select(
        key.cast("string").alias("key"), value.cast("string").alias("value"), seq.cast("bigint").alias("seq")
    )


def merge_into(store: str, compact_every: int | None = None):
    """A foreachBatch handler merging each batch of writes into the store at ``store``, and
    compacting the store every ``compact_every`` batches."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed_log.append(latest_per_key(batch.select("key", "value", "seq")), batch_id, store)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_store(batch.sparkSession, store, batch_id)

    return merge


def upsert_stream(writes: DataFrame, store: str, checkpoint: str, compact_every: int | None = 50):
    """Writer that merges a stream of ``key, value, seq`` writes into the store."""
    return each_batch(writes, checkpoint, merge_into(store, compact_every))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store's current contents: one row per key with its latest value."""
    return keyed_log.current(spark, store, STORE, latest_per_key)


def compact_store(spark: SparkSession, store: str, upto: int) -> None:
    """Fold the store's batches up to ``upto`` into a snapshot, so reads skip them."""
    keyed_log.compact(spark, store, STORE, latest_per_key, upto)
