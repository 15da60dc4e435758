"""Dense 0-based positions of rows in a global order, computed without a single-task sort.

``row_number() over (order by c)`` moves every row into one partition.  Instead the rows are
range-partitioned and sorted within partitions, and that layout is checkpointed so that later
passes see the same partitions.  Each row's position is then the number of rows in earlier
partitions (one small count per partition, broadcast) plus its index within its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index above bit 33 of the id.
_PARTITION_SHIFT = 33


def with_position(df: DataFrame, order: str, out: str = "idx") -> DataFrame:
    """Add ``out``: the row's 0-based position when all rows are sorted by ``order``.

    Ties in ``order`` take an arbitrary but fixed relative order.
    """
    ranged = df.repartitionByRange(F.col(order)).sortWithinPartitions(F.col(order)).checkpoint()
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_id", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    local = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    # One row per partition of this frame: the broadcast is bounded by the partition count.
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(out, F.col("_before") + local).drop("_part", "_id", "_before")
