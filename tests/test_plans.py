"""Plan properties: native jobs stay on the JVM, results do not depend on partitioning, and
the batch and streaming forms of a definition agree."""

import tempfile

import pytest

from tests.conftest import data_dir, rows_of
from tidepool.plans import files, lines
from tidepool.sources.tables import table_path
from pyspark.sql import types as T

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")


def test_word_counts_do_not_depend_on_partitioning(spark):
    from tidepool.operators.tokenize import tokenize, word_count

    arrivals = spark.read.parquet(table_path(data_dir("sf0.01"), "line_arrivals"))
    results = [rows_of(word_count(tokenize(arrivals.repartition(n), "line", " "))) for n in (1, 7, 31)]
    assert results[0] == results[1] == results[2]


def test_kafka_starting_offsets_from_resolved_starts(spark):
    import json

    from tidepool.sources.topics import kafka_starting_offsets, resolve_start_offsets

    # Offsets made up for the test.
    committed = spark.createDataFrame(
        [("g", "t1", 0, 5, None), ("other", "t1", 1, 9, None)], "group_id string, topic string, partition int, next_offset long, committed_at timestamp"
    )
    ends = spark.createDataFrame(
        [("t1", 0, 0, 10, None), ("t1", 1, 2, 20, None)],
        "topic string, partition int, earliest_offset long, latest_offset long, taken_at timestamp",
    )
    starts = resolve_start_offsets(committed, ends, "g", ["t1"], "latest")
    assert json.loads(kafka_starting_offsets(starts)) == {"t1": {"0": 5, "1": 20}}
    starts = resolve_start_offsets(committed, ends, "g", ["t1"], "earliest")
    assert json.loads(kafka_starting_offsets(starts)) == {"t1": {"0": 5, "1": 2}}
    every = spark.createDataFrame([("t1", 0), ("t1", 1), ("t1", 2)], "topic string, partition int")
    assert json.loads(kafka_starting_offsets(starts, every, "latest")) == {"t1": {"0": 5, "1": 2, "2": -1}}


def test_source_headers_name_each_position(spark):
    from tidepool.sinks.topics import with_source_headers

    rows = spark.createDataFrame([("topic1", 0, 41, "topic3", b"v")], "src_topic string, src_partition int, src_offset long, topic string, value binary")
    (row,) = with_source_headers(rows).collect()
    assert [(h.key, bytes(h.value)) for h in row.headers] == [("src_topic", b"topic1"), ("src_partition", b"0"), ("src_offset", b"41")]
