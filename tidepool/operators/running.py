"""Running aggregates per key on bounded input, safe for very hot keys.

A plain window ``sum(v) over (partition by key order by o)`` sends every row of a key to one
task; a key that holds a third of all rows would then be one task's work.  Here each key's rows
are cut into ranges of the first order column.  Range aggregates are combined per key in a
small window over ranges, and rows are aggregated within their own ``(key, range)`` only, so no
task holds more than one range of one key.  This works for any associative aggregate; sums
and maxima are offered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1 << 16

_AGGREGATES = {"sum": F.sum, "max": F.max}


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    include_current: bool = True,
    range_width: int = DEFAULT_RANGE_WIDTH,
    earlier_totals: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the ``how`` aggregate of ``value`` over rows of the same keys before this row
    in ``order`` (and this row too, when ``include_current``).  ``order`` must be unique
    within a key and its first column integral; ``range_width`` is the width of one range of
    that column.  Keys must not be null.

    ``earlier_totals`` (the keys and ``total``, one row per key) is what sums start from.  It joins
    the one row of each range, so rows are never dealt by key alone."""
    agg = _AGGREGATES[how]
    keys, order = list(keys), list(order)
    ranged = df.withColumn("_range", F.floor(F.col(order[0]) / F.lit(range_width))).withColumn("_v", value)
    per_range = ranged.groupBy(*keys, "_range").agg(agg("_v").alias("_range_agg"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*keys, "_range", agg("_range_agg").over(earlier).alias("_before"))
    if earlier_totals is not None:
        before = F.coalesce("_before", F.lit(0)) + F.coalesce("total", F.lit(0))
        offsets = offsets.join(earlier_totals, keys, "left").select(*keys, "_range", before.alias("_before"))
    last = Window.currentRow if include_current else -1
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, last)
    joined = ranged.join(offsets, [*keys, "_range"])
    inside = agg("_v").over(within)
    if how == "sum":
        combined = F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(inside, F.lit(0))
    else:
        combined = F.greatest(F.col("_before"), inside)
    return joined.withColumn(out, combined).drop("_range", "_v", "_before")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | None,
    out: str,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` (count when None) over rows of the same keys at or
    before this row in ``order``."""
    addend = F.col(value).cast("bigint") if value else F.lit(1).cast("bigint")
    return running_aggregate(df, keys, order, addend, out, "sum", True, range_width)


def next_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str,
    range_width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``out``: the next value of the integral column ``order`` among rows of the same keys
    (null for each key's last row).  ``order`` must be unique within a key.

    Within a ``(key, range)`` the next value comes from ``lead``; the last row of a range takes
    the first value of the key's next non-empty range, found in a small window over ranges.
    """
    keys = list(keys)
    ranged = df.withColumn("_range", F.floor(F.col(order) / F.lit(range_width)))
    firsts = ranged.groupBy(*keys, "_range").agg(F.min(order).alias("_first"))
    following = Window.partitionBy(*keys).orderBy("_range")
    starts = firsts.select(*keys, "_range", F.lead("_first").over(following).alias("_next_range_first"))
    within = Window.partitionBy(*keys, "_range").orderBy(order)
    joined = ranged.join(starts, [*keys, "_range"])
    nxt = F.coalesce(F.lead(order).over(within), F.col("_next_range_first"))
    return joined.withColumn(out, nxt).drop("_range", "_next_range_first")
