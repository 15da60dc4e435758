"""Starting streaming queries with durable checkpoints and exactly-once file outputs.

Every query keeps its source positions, state and sink commits in a checkpoint folder.  A query
stopped at any point and started again with the same folders resumes where the last committed
micro-batch ended: nothing is lost, and a batch whose commit was lost is replayed to the same
result.

Jobs end when they have handled the data present.  Inside :func:`until_stopped` the same jobs keep
running and take up new data, until they are told to stop.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepool.session import RECOMMENDED_CONF


_keep_running: ContextVar[tuple[threading.Event, str] | None] = ContextVar("keep_running", default=None)


@contextmanager
def until_stopped(stop: threading.Event, interval: str = "1 second") -> Iterator[None]:
    """Keep the streams of jobs called inside running until ``stop`` is set.

    A job then returns what it has committed.  Called again with the same ``work`` it resumes.
    """
    token = _keep_running.set((stop, interval))
    try:
        yield
    finally:
        _keep_running.reset(token)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries started inside keep their state on disk (RocksDB) and not in executor memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stop_between_batches(query: StreamingQuery, patience: float = 60) -> None:
    """Stop ``query`` as soon as no micro-batch is running, or after ``patience`` seconds.

    A batch that is cut off runs again when the query is started the next time.
    """
    deadline = time.monotonic() + patience
    while query.isActive and query.status["isTriggerActive"] and time.monotonic() < deadline:
        time.sleep(0.02)
    query.stop()


def start(writer: DataStreamWriter, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Start a configured stream writer.

    ``available_now`` processes what the sources hold at start, in as many micro-batches as
    their rate limits ask for, and then stops; otherwise the query runs with a processing-time
    ``interval`` (for example ``"1 second"``) until stopped.
    """
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval or "1 second").start()


def run_to_end(writer: DataStreamWriter) -> None:
    """Run a stream over the data available at start and wait until it has stopped.

    Inside :func:`until_stopped` it goes on with new data until told to stop; a stream that a job
    starts after that handles the data present.
    """
    stop, interval = _keep_running.get() or (None, None)
    endless = stop is not None and not stop.is_set()
    query = start(writer, available_now=not endless, interval=interval)
    if endless:
        while query.isActive and not stop.wait(0.1):
            pass
        stop_between_batches(query)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def exactly_once_files(
    stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet"
) -> DataStreamWriter:
    """A writer that appends the stream to files at ``out`` exactly once.

    Spark's file sink records each batch's files in ``out/_spark_metadata`` together with the
    batch id; readers that load ``out`` through Spark see committed batches only, and a replayed
    batch replaces its own files instead of adding rows.
    """
    return (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )


def each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """A writer that hands each micro-batch and its id to ``handler``.

    The handler must be idempotent per batch id, since a batch may run again after a failure.
    """
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
