"""A table by day in which one day can be replaced as a whole.

Every write is a version in a folder of its own that says which day it replaces, or that it replaces
all.  Readers take each day from the newest finished version that covers it.  So a day changes in one
step, even if its new rows are none, a write cut off half-way changes nothing, and repeating a rerun
gives the same table.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import whole_writes, write_once

EVERY_DAY = "all"


def _versions(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Number, day and path of every finished version, newest first."""
    found = []
    for path in whole_writes(spark, f"{root}/version=*"):
        number, _, day = path.rsplit("/", 2)[1].partition("=")[2].partition("_")
        found.append((int(number), day, path))
    return sorted(found, reverse=True)


def replace(rows: DataFrame, root: str, day: dt.date | None = None) -> None:
    """Make ``rows``, which have a column ``day``, the table's content for ``day``, or for every day."""
    number = max((number for number, *_ in _versions(rows.sparkSession, root)), default=0) + 1
    write_once(rows, f"{root}/version={number}_{day.isoformat() if day else EVERY_DAY}", ["day"])


def read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table's current rows."""
    found, replaced = spark.createDataFrame([], schema), []
    for _, day, path in _versions(spark, root):
        if day in replaced:
            continue
        own = spark.read.schema(schema).parquet(path).select(schema.names)
        kept = own.where(~F.col("day").isin([dt.date.fromisoformat(other) for other in replaced])) if replaced else own
        found = found.unionByName(kept)
        if day == EVERY_DAY:
            break
        replaced.append(day)
    return found
