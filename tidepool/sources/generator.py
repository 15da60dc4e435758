"""A repeatable synthetic ad-event source of any size, as a table or a stream.

Every field is computed from the row's own sequence number and a seed with 64-bit hashing, so
the rows do not depend on how the range is partitioned or batched, and no row needs another:
generation is a single map over ``spark.range`` with no shuffle.

Event times rise by 1000 to 1999 ms from one row to the next without a running sum: rows come in
pairs that last 2999 ms, and a pair's second row follows its first by 1000 to 1999 ms, drawn evenly.
The step to the next pair is what remains, which is as evenly spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The four ad-event types and the letters of the two-letter info keys and values.
EVENT_TYPES = ["CLICK", "SHOW", "ACTIVE", "SIGN"]
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _draw(seq: Column, seed: int, stream: int, size: int) -> Column:
    """A value in ``[0, size)`` from the hash of ``(seed, stream, seq)``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(stream), seq), F.lit(size))


def _letters(seq: Column, seed: int, stream: int) -> Column:
    pick = [
        F.lit(LETTERS).substr((_draw(seq, seed, stream + i, len(LETTERS)) + 1).cast("int"), F.lit(1))
        for i in range(2)
    ]
    return F.concat(*pick)


def ad_event_columns(seq: Column, seed: int, start_ms: int) -> list[Column]:
    """``seq, eventTime, eventId, eventType, eventInfo`` computed from ``seq`` alone."""
    pair = F.floor(seq / 2)
    within = F.when(seq % 2 == 1, 1000 + _draw(pair, seed, 1, 1000)).otherwise(0)
    return [
        seq.cast("bigint").alias("seq"),
        (F.lit(start_ms).cast("bigint") + pair * 2999 + within).cast("bigint").alias("eventTime"),
        (_draw(seq, seed, 2, 999) + 1).cast("bigint").alias("eventId"),
        F.element_at(F.array(*[F.lit(t) for t in EVENT_TYPES]), (_draw(seq, seed, 3, 4) + 1).cast("int")).alias(
            "eventType"
        ),
        F.create_map(_letters(seq, seed, 4), _letters(seq, seed, 6)).alias("eventInfo"),
    ]


def generate_ad_events(spark: SparkSession, n: int, seed: int, start_ms: int) -> DataFrame:
    """``n`` generated ad events, ``seq`` 0 to ``n - 1``."""
    return spark.range(n).select(*ad_event_columns(F.col("id"), seed, start_ms))


def stream_ad_events(spark: SparkSession, rows_per_batch: int, seed: int, start_ms: int) -> DataFrame:
    """Generated ad events as an unbounded stream; batch ``k`` holds the next ``rows_per_batch``
    sequence numbers, so the stream's rows equal the table's."""
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return rate.select(*ad_event_columns(F.col("value"), seed, start_ms))
