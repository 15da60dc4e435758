"""Ad events split into tables, counted by hour and day, and a relayed topic read once."""

import collections
import datetime as dt
import glob
import os

import pytest

from tests.conftest import data_dir, duckdb_rows, rows_of
from tests.landing import land_in_parts, new_folder
from tests.plain import ad_event, table
from tidepool.plans import event_feeds
from tidepool.schemas import TOPIC_LOG
from tidepool.sinks import dated_table
from tidepool.sinks.split_tables import split_tables
from tidepool.sinks.topics import with_source_headers


def both_feeds(folder: str) -> list[tuple]:
    found = []
    events = [("landed", row["event"], None) for row in table(folder, "ad_events") if row["event"] is not None]
    events += [("topic", ad_event(row["value"]), row["value"]) for row in table(folder, "topic_log") if row["topic"] in ("topic02", "topic1") and row["value"] is not None]
    for feed, event, value in events:
        time, name, kind = ((event or {}).get(field) for field in ("eventTime", "eventId", "eventType"))
        stream = (kind or "").upper()
        side = stream not in ("SHOW", "CLICK", "ACTIVE", "SIGN")
        found.append((feed, time, name, kind, value if side else None, "side" if side else stream))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_event_is_in_the_table_of_its_type(spark, scale):
    work, want = new_folder(), both_feeds(data_dir(scale))
    got = event_feeds.ad_event_split(spark, data_dir(scale), work)
    assert rows_of(got) == sorted(((feed, stream, *fields) for feed, *fields, _, stream in want), key=repr)
    for name in ("CLICK", "SHOW", "ACTIVE", "SIGN", "side"):
        own = split_tables(spark, f"{work}/tables", event_feeds.SPLIT_EVENTS, "stream", name)
        assert rows_of(own) == sorted((row for row in want if row[-1] == name), key=repr)


def test_a_failure_between_two_tables_loses_and_repeats_nothing(spark):
    folder, work = new_folder(), new_folder()
    land_in_parts(data_dir("sf0.01"), folder, "topic_log", 3)
    land_in_parts(data_dir("sf0.01"), folder, "ad_events", 3)
    split = lambda: event_feeds.ad_event_split(spark, folder, work, max_files_per_trigger=1)
    split()
    # As if the last batch had written some of its tables only, and had never been committed.
    last = max(int(path.rsplit("=", 1)[1]) for path in glob.glob(f"{work}/tables/batch_id=*"))
    for path in [*glob.glob(f"{work}/tables/batch_id={last}/*/_SUCCESS"), *glob.glob(f"{work}/tables/batch_id={last}/*/stream=C*/part-*"), f"{work}/checkpoint/commits/{last}", f"{work}/checkpoint/commits/.{last}.crc"]:
        os.remove(path)
    assert split_tables(spark, f"{work}/tables", event_feeds.SPLIT_EVENTS, "stream").count() < len(both_feeds(data_dir("sf0.01")))
    assert sorted(row.eventTime or 0 for row in split().collect()) == sorted(row[1] or 0 for row in both_feeds(data_dir("sf0.01")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_funnel_counts_repeated_rows_once_whatever_the_batches(spark, scale):
    folder = new_folder()
    land_in_parts(data_dir(scale), folder, "ad_events", 4, shuffled=True)
    want = duckdb_rows(data_dir(scale), event_feeds.HOURLY_FUNNEL_SQL)
    assert rows_of(event_feeds.ad_event_funnel_hourly(spark, folder, max_files_per_trigger=1)) == want


def test_a_copy_that_lands_much_later_counts_once(spark):
    folder, work = new_folder(), new_folder()
    land_in_parts(data_dir("sf0.01"), folder, "ad_events", 1)
    first = rows_of(event_feeds.ad_event_funnel_hourly(spark, folder, work))
    land_in_parts(data_dir("sf0.01"), folder, "ad_events", 2)
    assert rows_of(event_feeds.ad_event_funnel_hourly(spark, folder, work)) == first
    assert glob.glob(f"{work}/checkpoint/state/0/*/*.zip")


def daily_counts(folder: str, day: dt.date) -> list[tuple]:
    ends = {(row["topic"], row["partition"]): row["latest_offset"] for row in table(folder, "partition_offsets")}
    counts = collections.Counter()
    for row in table(folder, "topic_log"):
        event = ad_event(row["value"]) if row["topic"] == "topic02" else None
        own = row["timestamp"].date()
        if event is not None and (own == day or row["offset"] < ends.get(("topic02", row["partition"]), 0)):
            counts[own, event.get("eventType")] += 1
    return sorted(((*key, n) for key, n in counts.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_day_is_run_again_alone(spark, scale):
    folder, work = data_dir(scale), new_folder()
    want = daily_counts(folder, event_feeds.RERUN_DAY)
    assert rows_of(event_feeds.topic_ad_events_day_rerun(spark, folder, work)) == want
    messages = spark.read.schema(TOPIC_LOG).parquet(f"{folder}/topic_log.parquet").where("topic = 'topic02'")
    current = lambda: rows_of(dated_table.read(spark, f"{work}/daily", event_feeds.DAILY))
    event_feeds.rerun_day(messages, f"{work}/daily", event_feeds.RERUN_DAY)
    assert current() == want
    # A rerun that was cut off, and one that finds nothing.
    event_feeds.rerun_day(messages.limit(0), f"{work}/daily", event_feeds.RERUN_DAY)
    assert current() == [row for row in want if row[0] != event_feeds.RERUN_DAY]
    os.remove(glob.glob(f"{work}/daily/version=4_*/*/_SUCCESS")[0])
    assert current() == want


def test_a_relayed_topic_is_read_once_across_restarts(spark):
    folder, work = new_folder(), new_folder()
    kinds = "src_topic string, src_partition int, src_offset bigint, value binary"
    messages = [("t", part, offset, b"same" if offset % 2 else None) for part in (0, 1) for offset in range(5, 25)]

    def relay(rows):
        with_source_headers(spark.createDataFrame(rows, kinds)).select("value", "headers").coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("value binary, headers array<struct<key: string, value: binary>>").parquet(folder)
        return rows_of(event_feeds.read_relayed_once(spark, stream, work))

    assert relay(messages[:10] + messages[5:12]) == sorted(messages[:12], key=repr)
    assert relay(messages[8:]) == sorted(messages, key=repr) == relay(messages[3:30])
