"""Approximate aggregates: distinct counts, quantiles, heavy hitters and frequency sketches.

All of them aggregate in small, mergeable summaries: each task summarizes its rows and only the
summaries are shuffled, so a hot key or a long tail costs the same small state per task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(col: Column, rsd: float) -> Column:
    """HyperLogLog++ estimate of the number of distinct non-null values, as a double.

    ``rsd`` is the relative standard deviation; the estimate stays well within 4 rsd.
    """
    return F.approx_count_distinct(col, rsd=rsd).cast("double")


def approx_quantiles(col: Column, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantile estimates of ``col``: an array, one value per probability.

    Each value is an element of the data whose rank is within ``n / accuracy`` of the target.
    """
    return F.percentile_approx(col, list(probabilities), accuracy)


# ---------------------------------------------------------------- heavy hitters (Misra-Gries)


def _misra_gries_summaries(capacity: int):
    """Per-partition Misra-Gries summaries: at most ``capacity`` items per partition.

    Subtracting the ``capacity + 1``-th largest count from every count (dropping those that reach
    zero) yields a valid Misra-Gries summary with at most ``capacity`` counters: each estimate
    undercounts by at most n_p / (capacity + 1), also when done again as more rows come.  So
    memory holds a few times ``capacity`` counters and one batch, whatever the partition's size.
    Also emits the partition's item total in a row flagged ``is_total``.
    """

    def trimmed(counts):
        if len(counts) <= capacity:
            return counts
        cut = counts.nlargest(capacity + 1).iloc[-1]
        return counts[counts > cut] - cut

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            new = batch["item"].value_counts()
            counts = pd.concat([counts, new]).groupby(level=0).sum() if len(counts) else new
            if len(counts) > 4 * capacity:
                counts = trimmed(counts)
        counts = trimmed(counts)
        yield pd.DataFrame(
            {
                "item": list(counts.index) + [None],
                "is_total": [False] * len(counts) + [True],
                "est": [int(v) for v in counts.values] + [total],
            }
        )

    return summarize


def heavy_hitters(items: DataFrame, item: str, phi: float, eps: float) -> DataFrame:
    """Items whose count is at least ``phi * N``, with estimates at most ``eps * N`` too low.

    ``N`` is the number of rows.  Summaries with ``ceil(1 / eps)`` counters per partition are
    merged by summing (Misra-Gries summaries are mergeable), which keeps the total undercount
    below ``eps * N``.  Reported are the items whose estimate reaches ``(phi - eps) * N``: every
    item with a count of ``phi * N`` or more, and none with less than ``(phi - eps) * N``.
    The summaries, at most ``ceil(1 / eps)`` rows per input partition, are checkpointed so that
    ``N`` and the merge read them without summarizing the input twice.  Returns ``item,
    est_cnt``.
    """
    import math

    capacity = math.ceil(1 / eps)
    schema = T.StructType(
        [
            T.StructField("item", items.schema[item].dataType),
            T.StructField("is_total", T.BooleanType()),
            T.StructField("est", T.LongType()),
        ]
    )
    summaries = (
        items.select(F.col(item).alias("item"))
        .mapInPandas(_misra_gries_summaries(capacity), schema)
        .checkpoint()
    )
    n = summaries.where("is_total").agg(F.sum("est")).first()[0] or 0
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("est").alias("est"))
    return merged.where(F.col("est") >= F.lit((phi - eps) * n)).select(
        F.col("item").alias(item), F.col("est").alias("est_cnt")
    )


# ---------------------------------------------------------------- count-min sketch


def count_min(items: DataFrame, item: str, width: int, depth: int) -> DataFrame:
    """A count-min sketch of ``item``: ``row, cell, cnt`` for ``depth`` rows of ``width`` cells.

    Each row hashes items with its own seed; the sketch has at most ``width * depth`` cells
    whatever the input size.
    """
    hashed = items.select(F.explode(_cells(F.col(item), width, depth)).alias("c"))
    return hashed.groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def _cell(row: int, value: Column, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), value), F.lit(width))


def _cells(value: Column, width: int, depth: int) -> Column:
    return F.array(*[F.struct(F.lit(r).alias("row"), _cell(r, value, width).alias("cell")) for r in range(depth)])


def count_min_estimates(items: DataFrame, item: str, width: int, depth: int) -> DataFrame:
    """``item, est_cnt`` for every distinct item: the smallest of its ``depth`` sketch cells.

    Never below the true count; above it by more than ``e * N / width`` with probability at
    most ``exp(-depth)`` per item.  All cells are one array, whose size is fixed by
    ``width`` and ``depth``, not by the data; items look their cells up in it without a shuffle.
    """
    spark = items.sparkSession
    at = F.col("row") * width + F.col("cell")
    every = spark.range(width * depth).join(count_min(items, item, width, depth).select(at.alias("id"), "cnt"), "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("cnt", F.lit(0)).alias("cnt"))))
    sketch = every.agg(F.transform(in_order, lambda c: c.cnt).alias("cells")).scalar()
    distinct = items.select(F.col(item).alias("item")).distinct().withColumn("cells", sketch)
    found = [F.get("cells", (r * width + _cell(r, F.col("item"), width)).cast("int")) for r in range(depth)]
    return distinct.select(F.col("item").alias(item), F.array_min(F.array(*found)).alias("est_cnt"))
