"""Session helpers: shared work folders, size-checked broadcasts and recommended settings."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings for large inputs.  Adaptive execution re-plans joins and partition counts from the
# sizes it measures at run time and splits skewed shuffle partitions; the file split size keeps
# scan tasks at a size that fits executor memory.  Batches for Python workers are bounded in bytes,
# as long texts would make 10,000 rows a large batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# A file stream drops files that are older than the newest it has seen by more than this
# (a week, if not set).  Files may land late with an old modification time, so none is too old.
EVERY_AGE = {"maxFileAge": "36500d"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep their outputs, stream checkpoints and saved start offsets below it, so that every
    executor and a restarted driver see them.  It is never a machine-local default.
    """
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tidepool/{job}/{uuid.uuid4().hex}"


def bound_python_batches(spark: SparkSession) -> None:
    """Bound the bytes that the session hands to a Python worker at once; a bound that it has stays.

    The setting stays too, because a result may be computed long after the call that returned it.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, RECOMMENDED_CONF[name])


def whole_writes(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the writes directly in ``folder`` (a path or a pattern) that finished, in order.

    Spark adds ``_SUCCESS`` to a folder after its last file.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(status.getPath().getParent().toString()) for status in found or [])


# Names of the folders that this process has written with write_once.
_written: set[str] = set()


def write_once(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a folder of its own in ``folder``, unless a write there has finished.

    Returns the path of the finished write.  What a cut-off write left stays and is never read.
    """
    if not whole_writes(df.sparkSession, folder):
        # Spark reads several folders with partitions together only if all levels are named like partitions.
        name = "write=" * bool(partition_by) + uuid.uuid4().hex
        _written.add(name)
        df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}")
    return whole_writes(df.sparkSession, folder)[0]


def remove_own_write(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`write_once` has written in this process; leave any other."""
    if path.rsplit("/", 1)[1] in _written:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count is taken on ``df`` itself (one cheap action on a small table such as a list of
    partition offsets).  Beyond the bound the frame is returned unchanged and the planner falls
    back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
