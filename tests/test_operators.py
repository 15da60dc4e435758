"""Operators against brute-force versions on rows built by the tests."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tidepool.operators.indexing import with_position
from tidepool.operators.running import running_total
from tidepool.sources.generator import generate_ad_events, stream_ad_events


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_running_total_with_hot_key_matches_window(spark, width):
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, key string, v int").repartition(7)
    got = running_total(df, ["key"], ["seq"], "v", "total", range_width=width)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("total", F.sum("v").over(w).cast("bigint"))
    assert rows_of(got.select("seq", "key", "v", "total")) == rows_of(want)


def test_position_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 1001, str(i)) for i in range(1001)], "k long, v string").repartition(9)
    got = with_position(df, "k", "idx").select("idx", "k").collect()
    assert sorted((r.idx, r.k) for r in got) == [(i, k) for i, k in enumerate(sorted(r.k for r in got))]


def test_generated_events_are_repeatable(spark):
    a = generate_ad_events(spark, 5000, 11, 1_772_409_849_237)
    b = spark.range(0, 5000, 1, 13).select("id").transform(lambda d: d)
    from tidepool.sources.generator import ad_event_columns

    b = b.select(*ad_event_columns(F.col("id"), 11, 1_772_409_849_237))
    rows = rows_of(a)
    assert rows == rows_of(b)
    assert rows != rows_of(generate_ad_events(spark, 5000, 12, 1_772_409_849_237))
    ordered = sorted(a.collect(), key=lambda r: r.seq)
    assert ordered[0].eventTime == 1_772_409_849_237
    for prev, cur in zip(ordered, ordered[1:]):
        assert 1000 <= cur.eventTime - prev.eventTime <= 1999
    for r in ordered:
        assert 1 <= r.eventId <= 999
        assert r.eventType in ("CLICK", "SHOW", "ACTIVE", "SIGN")
        ((k, v),) = r.eventInfo.items()
        assert len(k) == len(v) == 2 and (k + v).isascii() and (k + v).isalpha()
    assert len({r.eventType for r in ordered}) == 4
    assert len({r.eventId for r in ordered}) > 900


def test_generated_stream_equals_table(spark, tmp_path):
    from tidepool.streaming.runner import exactly_once_files

    stream = stream_ad_events(spark, 250, 11, 1_772_409_849_237)
    query = exactly_once_files(stream, str(tmp_path / "out"), str(tmp_path / "ck")).trigger(processingTime="0 seconds").start()
    import time

    deadline = time.time() + 120
    while query.isActive and time.time() < deadline and sum(p["numInputRows"] for p in query.recentProgress) < 1000:
        time.sleep(0.2)
    query.stop()
    got = spark.read.parquet(str(tmp_path / "out"))
    n = got.count()
    assert n >= 1000
    assert rows_of(got) == rows_of(generate_ad_events(spark, n, 11, 1_772_409_849_237))


@pytest.mark.parametrize("width", [1, 4, 1000])
def test_running_max_before_matches_window(spark, width):
    from tidepool.operators.running import running_aggregate

    rows = [(i, "hot" if i % 4 else "cold", (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key string, v long").repartition(5)
    got = running_aggregate(df, ["key"], ["seq"], F.col("v"), "m", how="max", include_current=False, range_width=width)
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert rows_of(got.select("seq", "key", "v", "m")) == rows_of(want)


@pytest.mark.parametrize("width", [1, 5, 1000])
def test_next_in_order_matches_lead(spark, width):
    from tidepool.operators.running import next_in_order

    rows = [(i * 3, "hot" if i % 5 else f"k{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, key string").repartition(6)
    got = next_in_order(df, ["key"], "seq", "nxt", range_width=width)
    want = df.withColumn("nxt", F.lead("seq").over(Window.partitionBy("key").orderBy("seq")))
    assert rows_of(got.select("seq", "key", "nxt")) == rows_of(want)
