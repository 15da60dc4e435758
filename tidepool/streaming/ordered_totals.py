"""Per-record running totals on a stream, computed on the JVM and safe for hot keys.

Each micro-batch is handled as a bounded table.  Rows get their running total
from :func:`tidepool.operators.running.running_aggregate`, which splits hot keys into ranges of
the order column and starts from the key's total after all earlier batches, read from a keyed log
of totals (:mod:`tidepool.sinks.keyed_log`).  The batch's output rows and its keys' new totals are
appended under the batch id.

Replays are exact: earlier totals are read only from batches before the current one, output of
a batch already committed is not written again, and totals rows of a replayed batch are copies.
The totals log is compacted every ``compact_every`` batches, so reading earlier totals costs one
snapshot plus a bounded number of batches.  Micro-batches must arrive in order (a live stream's
arrival order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.running import DEFAULT_RANGE_WIDTH, running_aggregate
from tidepool.sinks import keyed_log
from tidepool.streaming.runner import each_batch
from tidepool.streaming.totals import latest_batch


def running_totals_writer(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | None,
    out: str,
    work: str,
    range_width: int = DEFAULT_RANGE_WIDTH,
    compact_every: int = 50,
):
    """A stream writer adding ``out`` (the running sum of ``value``, or the count when None,
    per key in ``order``) to every row of ``stream``; rows go to ``work/output``, totals to
    ``work/totals`` and progress to ``work/checkpoint``."""
    keys, order = list(keys), list(order)
    key_fields = [stream.schema[k] for k in keys]
    totals_schema = T.StructType(key_fields + [T.StructField("total", T.LongType())])
    output, totals = f"{work}/output", f"{work}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        addend = F.col(value).cast("bigint") if value else F.lit(1).cast("bigint")
        before = keyed_log.current(spark, totals, totals_schema, latest_batch(keys), upto=batch_id - 1)
        rows = running_aggregate(batch, keys, order, addend, out, "sum", True, range_width, before).persist()
        try:
            keyed_log.append(rows, batch_id, output)
            changed = rows.groupBy(*keys).agg(F.max_by(F.col(out), F.struct(*order)).alias("total"))
            keyed_log.append(changed, batch_id, totals)
        finally:
            rows.unpersist()
        if compact_every and batch_id % compact_every == compact_every - 1:
            keyed_log.compact(spark, totals, totals_schema, latest_batch(keys), batch_id)

    return each_batch(stream, f"{work}/checkpoint", handle)


def read_running_totals(spark: SparkSession, work: str, schema: T.StructType) -> DataFrame:
    """The committed output rows of a :func:`running_totals_writer` run in ``work``."""
    rows = keyed_log.rows_of_batches(spark, f"{work}/output", schema)
    return rows.select(*[f.name for f in schema.fields])
