"""As-of joins: for each row, the latest row of another table at or before its time.

Joining on the key alone would pair all rows of a busy key.  Here both tables are put in one order of
time, and every row takes the latest other row so far.  That is a running maximum, which
:func:`tidepool.operators.running.running_aggregate` works out range by range, so a busy key is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.running import DEFAULT_RANGE_WIDTH, running_aggregate


def latest_before(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], time: str, other_time: str, values: Sequence[str] = (), range_width: int = DEFAULT_RANGE_WIDTH
) -> DataFrame:
    """``rows`` with ``other_time`` and ``values`` of the latest row of ``others`` with the same keys
    whose ``other_time`` is not after the row's ``time``; nulls where there is none.

    Both times are integers.  Of several latest rows that with the greatest values is taken.  Every row
    appears once; one with a null key or time matches nothing.
    """
    keys, found = list(keys), [other_time, *values]
    known = F.lit(True)
    for name in keys:
        known &= F.col(name).isNotNull()
    latest = others.where(known & F.col(other_time).isNotNull()).groupBy(*keys, other_time)
    latest = latest.agg(F.max(F.struct(*found)).alias("_found")).withColumn("_time", F.col(other_time).cast("bigint"))
    asking = rows.select(*keys, F.struct(*rows.columns).alias("_row"), F.col(time).cast("bigint").alias("_time"))
    both = latest.select(*keys, "_time", F.lit(0).alias("_asks"), "_found").unionByName(
        asking.where(known & F.col("_time").isNotNull()).withColumn("_asks", F.lit(1)), allowMissingColumns=True
    )
    matched = running_aggregate(both, keys, ["_time", "_asks"], F.col("_found"), "_latest", "max", True, range_width).where("_asks = 1")
    unmatched = asking.where(~(known & F.col("_time").isNotNull()))
    together = matched.select("_row", "_latest").unionByName(unmatched.select("_row"), allowMissingColumns=True)
    return together.select("_row.*", *[F.col(f"_latest.{name}").alias(name) for name in found])
