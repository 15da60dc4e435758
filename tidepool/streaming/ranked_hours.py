"""The most frequent words of each hour on a stream, published when the hour is over and corrected later.

Each micro-batch adds its counts per hour and word to a keyed log, together with the newest time it has
seen.  An hour is over once that time, less an allowance for late lines, has passed its end.  Hours that
are over are ranked when that happens and again whenever more of their lines arrive; each ranking
replaces the hour's last one.  Spark's own watermark would drop lines that come later than the
allowance, and here every line counts.

Everything is stored by batch id, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sinks import keyed_log
from tidepool.streaming.runner import each_batch
from tidepool.streaming.totals import added_up

COUNTS = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
RANKED = T.StructType([*COUNTS.fields, T.StructField("rank", T.IntegerType())])
NEWEST = T.StructType([T.StructField("newest", T.LongType())])
HOUR = 3_600_000_000
_summed = added_up(["hour_start", "word"])


def top_of_hours(counts: DataFrame, most: int) -> DataFrame:
    """Words of rank ``most`` or better in each hour; words with equal counts share a rank and all stay."""
    rank = F.rank().over(Window.partitionBy("hour_start").orderBy(F.desc("cnt")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= most).select("hour_start", "word", "cnt", "rank")


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy().agg(F.max("newest").alias("newest"), F.max("batch_id").alias("batch_id"))


def _newest(spark: SparkSession, work: str, upto: int | None = None) -> int | None:
    """The newest time seen, in microseconds."""
    row = keyed_log.current(spark, f"{work}/newest", NEWEST, _latest, upto).first()
    return row["newest"] if row else None


def _is_over(newest: int | None, late_seconds: int) -> Column:
    """Whether the hour that begins at ``hour_start`` has ended ``late_seconds`` before ``newest``."""
    if newest is None:
        return F.lit(False)
    return F.unix_micros("hour_start") <= newest - HOUR - late_seconds * 1_000_000


def top_words_writer(words: DataFrame, work: str, most: int, late_seconds: int, compact_every: int = 50):
    """A stream writer for ``words`` (``arrived_at, word``) that publishes hours to ``work/published``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = F.unix_micros("arrived_at")
        own = batch.groupBy(F.timestamp_micros(F.floor(arrived / F.lit(HOUR)) * HOUR).alias("hour_start"), "word")
        own = own.agg(F.count(F.lit(1)).alias("cnt"), F.max(arrived).alias("newest"))
        own.persist()
        try:
            keyed_log.append(own.select(COUNTS.names), batch_id, f"{work}/counts")
            keyed_log.append(own.agg(F.max("newest").alias("newest")), batch_id, f"{work}/newest")
            changed = F.broadcast(own.select("hour_start").distinct().withColumn("changed", F.lit(True)))
            over_before, over = (_is_over(_newest(spark, work, upto), late_seconds) for upto in (batch_id - 1, batch_id))
            totals = keyed_log.current(spark, f"{work}/counts", COUNTS, _summed, batch_id).where(over)
            due = totals.join(changed, "hour_start", "left").where(F.col("changed") | ~over_before)
            keyed_log.append(top_of_hours(due, most), batch_id, f"{work}/published")
        finally:
            own.unpersist()
        if batch_id % compact_every == compact_every - 1:
            keyed_log.compact(spark, f"{work}/counts", COUNTS, _summed, batch_id)
            keyed_log.compact(spark, f"{work}/newest", NEWEST, _latest, batch_id)
            keyed_log.compact(spark, f"{work}/published", RANKED, _last_ranking, batch_id)

    return each_batch(words, f"{work}/checkpoint", handle)


def _last_ranking(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("hour_start").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["hour_start", "batch_id"]).select(*RANKED.names, "batch_id")


def published_hours(spark: SparkSession, work: str) -> DataFrame:
    """The last ranking of every hour that is over."""
    return keyed_log.current(spark, f"{work}/published", RANKED, _last_ranking)


def open_hours(spark: SparkSession, work: str, most: int, late_seconds: int) -> DataFrame:
    """A ranking of the hours that are not over, from the lines so far."""
    counts = keyed_log.current(spark, f"{work}/counts", COUNTS, _summed)
    return top_of_hours(counts.where(~_is_over(_newest(spark, work), late_seconds)), most)
