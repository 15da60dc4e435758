"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a table below ``folder`` and read again, which cuts its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
