"""Reading landing-zone tables as batch or streaming DataFrames.

A landing folder holds one Parquet table per name, ``<folder>/<name>.parquet`` (a file or a
folder of files).  Batch reads use the explicit schema of :mod:`tidepool.schemas`; streaming reads
watch the folder and pick up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.schemas import TABLE_SCHEMAS
from tidepool.session import EVERY_AGE


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` in ``folder``, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``: every Parquet file named ``<name>.parquet`` directly in
    ``folder``, or every file in the folder ``<folder>/<name>.parquet``.

    New files are picked up as they land; the checkpoint of the query that consumes the stream
    records which files were read, so a restart neither repeats nor skips one.
    """
    import os

    schema = TABLE_SCHEMAS[name]
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).options(**EVERY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    # A single file: watch its folder and take only files of that name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(
        os.path.dirname(path) or "."
    )


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it (local
    paths are checked directly when no JVM gateway is at hand)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
    except Exception:
        import os

        return os.path.isdir(path.removeprefix("file:"))
