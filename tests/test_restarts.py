"""Restarts after late files and cut-off writes, and other odd input.  All rows are made up."""

import glob
import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidepool.functions.csv import parse_line
from tidepool.functions.event_json import parse_ad_event
from tidepool.operators.running import running_aggregate
from tidepool.plans import topics
from tidepool.sources.files import read_folder_lines
from tidepool.sources.generator import generate_ad_events
from tidepool.sources.topics import saved_start_offsets
from tidepool.plans.files import stream_once


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(folder: str, name: str, text: str, days_old: float) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write(text)
    stamp = time.time() - days_old * 86_400
    os.utime(f"{folder}/{name}", (stamp, stamp))


def test_a_late_file_with_an_old_time_is_read_after_a_restart(spark):
    root = fresh()
    land(f"{root}/in", "a.txt", "one\n", 0)
    stream_once(spark, f"{root}/in", f"{root}/work")
    land(f"{root}/in", "b.txt", "two\n", 30)
    land(f"{root}/in", "c.txt", "three\n", 0)
    got = stream_once(spark, f"{root}/in", f"{root}/work")
    assert sorted(row.line for row in got.collect()) == ["one", "three", "two"]


def test_only_the_last_path_segment_hides_a_file_and_paths_are_decoded(spark):
    root = fresh()
    land(f"{root}/in", "a b+c.txt", "shown\n", 0)
    land(f"{root}/in", "_a=1.txt", "hidden\n", 0)
    expected = [(f"file:{root}/in/a b+c.txt", "shown")]
    streamed = stream_once(spark, f"{root}/in", f"{root}/work")
    batch = read_folder_lines(spark, f"{root}/in")
    assert [(r.path.replace("file://", "file:"), r.line) for r in batch.collect()] == expected
    assert [(r.path.replace("file://", "file:"), r.line) for r in streamed.collect()] == expected


def test_start_offsets_survive_a_cut_off_first_write(spark):
    folder = f"{fresh()}/starts"
    os.makedirs(f"{folder}/cut-off")
    first, later = spark.range(3), spark.range(5)
    assert saved_start_offsets(spark, first, folder).count() == 3
    assert saved_start_offsets(spark, later, folder).count() == 3


def test_a_very_long_quoted_field_is_parsed(spark):
    line = f'1,2,CLICK,k,"{"x" * 150_000}""{"y" * 150_000}"'
    row = spark.createDataFrame([(line,)], "line string").select(parse_line(F.col("line")).alias("c")).first().c
    assert row.ok and len(row.infoValue) == 300_001


def test_large_event_ids_stay_exact_beside_nulls(spark):
    texts = [('{"eventId":9007199254740993}',), ('{"eventId":null}',)]
    got = spark.createDataFrame(texts, "t string").coalesce(1).select(parse_ad_event(F.col("t")).eventId.alias("id"))
    assert {row.id for row in got.collect()} == {9007199254740993, None}


def test_generated_steps_are_spread_evenly(spark):
    times = [row.eventTime for row in generate_ad_events(spark, 20_001, 3, 0).orderBy("seq").collect()]
    steps = [b - a for a, b in zip(times, times[1:])]
    assert min(steps) >= 1000 and max(steps) <= 1999
    assert all(1_600 < sum(k <= step < k + 100 for step in steps) < 2_400 for k in range(1000, 2000, 100))


def test_a_partition_that_lost_everything_is_reported(spark):
    folder = fresh()
    log = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame([(None, None, "t", 0, 12, None, 0)], log).write.parquet(f"{folder}/topic_log.parquet")
    ends = "topic string, partition int, earliest_offset bigint, latest_offset bigint, taken_at timestamp"
    spark.createDataFrame([("t", 0, 10, 13, None), ("t", 1, 5, 9, None)], ends).write.parquet(f"{folder}/partition_offsets.parquet")
    got = topics.topic_partition_gaps(spark, folder).select("partition", "messages", "missing", "unread_tail")
    assert rows_of(got) == [(0, 1, 2, 0), (1, 0, 0, 4)]


def test_running_totals_never_deal_rows_by_key_alone(spark):
    rows = spark.range(1000).selectExpr("'hot' word", "id seq")
    earlier = spark.createDataFrame([("hot", 10)], "word string, total bigint")
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        out = running_aggregate(rows, ["word"], ["seq"], F.lit(1), "n", range_width=100, earlier_totals=earlier)
        got = out.select("seq", "n", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.seq: r.n for r in got} == {k: k + 11 for k in range(1000)}
    assert len({r.task for r in got}) > 1
