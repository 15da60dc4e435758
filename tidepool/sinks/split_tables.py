"""One stream written to several tables that are committed together.

Each micro-batch is one write, divided into a folder per table.  The batch counts for every table from
the moment that write has finished and for none before.  So a failure between two tables can't happen:
a batch cut off half-way is written again, and one that finished is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import whole_writes, write_once
from tidepool.streaming.runner import each_batch


def split_writer(stream: DataFrame, by: str, root: str, checkpoint: str):
    """A stream writer that puts each row into the table of ``root`` that its column ``by`` names."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{root}/batch_id={batch_id}", [by])

    return each_batch(stream, checkpoint, handle)


def split_tables(spark: SparkSession, root: str, schema: T.StructType, by: str, *names: str) -> DataFrame:
    """The committed rows of the tables ``names``, or of all tables.  Files of other tables are not read."""
    batches = whole_writes(spark, f"{root}/batch_id=*")
    if not batches:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", root).parquet(*batches)
    return (rows.where(F.col(by).isin(*names)) if names else rows).select(schema.names)
