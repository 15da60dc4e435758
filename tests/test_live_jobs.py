"""Jobs over endless streams: late rows, any batching, stops and restarts.  Small rows are made up."""

import collections
import datetime as dt
import glob
import random
import threading
import time

import pyarrow as pa
import pytest

from tests.conftest import data_dir, duckdb_rows, rows_of
from tests.landing import land, land_in_parts, new_folder
from tests.plain import ad_event, java_split, message_lines, table
from tidepool.operators.asof import latest_before
from tidepool.plans import devices, lines, topics
from tidepool.sources.custom import read_ad_events
from tidepool.streaming.runner import exactly_once_files, run_to_end, until_stopped

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
TIME = pa.timestamp("us", "UTC")
LINES = pa.schema([("line_seq", pa.int64()), ("arrived_at", TIME), ("conn_id", pa.string()), ("line", pa.string())])
LOG = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", TIME), ("timestampType", pa.int32())])


def minutes(n: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=n)


def message(offset: int, minute: float, key: bytes | None = b"dev", value: bytes | None = b"x", topic: str = "topic01") -> dict:
    return {"key": key, "value": value, "topic": topic, "partition": 0, "offset": offset, "timestamp": minutes(minute), "timestampType": 0}


def line(seq: int, minute: float, text: str) -> dict:
    return {"line_seq": seq, "arrived_at": minutes(minute), "conn_id": "c", "line": text}


@pytest.mark.parametrize("shuffled", [False, True])
def test_sessions_do_not_depend_on_order_or_batches(spark, shuffled):
    folder = new_folder()
    land_in_parts(data_dir("sf0.01"), folder, "topic_log", 5, shuffled)
    got = devices.topic_device_sessions(spark, folder, f"{folder}/work", max_files_per_trigger=1)
    assert rows_of(got) == duckdb_rows(data_dir("sf0.01"), devices.DEVICE_SESSIONS_SQL)


def test_a_late_message_joins_two_sessions_after_a_restart(spark):
    folder = new_folder()
    sessions = lambda: [(row.messages, row.session_end - row.session_start) for row in devices.topic_device_sessions(spark, folder, f"{folder}/work").orderBy("session_start").collect()]
    land(folder, "topic_log", [message(1, 0), message(2, 0), message(3, 60), message(4, 90.001), message(5, 0, None)], LOG)
    assert sessions() == [(2, dt.timedelta(0)), (1, dt.timedelta(0)), (1, dt.timedelta(0))]
    land(folder, "topic_log", [message(6, 30)], LOG)
    assert sessions() == [(4, dt.timedelta(hours=1)), (1, dt.timedelta(0))]


def test_a_hot_device_costs_a_task_its_slots_only(spark):
    from tidepool.streaming.sessions import slots

    busy = spark.range(200_000).selectExpr("'hot' key", "timestamp_micros(id * 1000000) t")
    assert slots(busy, ["key"], "t").count() == -(-200_000 // 1_800)


def test_latest_before_matches_brute_force(spark):
    rng = random.Random(8)
    some = lambda n: [(k, rng.choice(["hot", "hot", "a", None]), rng.choice([None, *range(300)]), k) for k in range(n)]
    rows, others = some(500), some(60)
    left = spark.createDataFrame(rows, "id int, k string, t long, x int").repartition(4)
    right = spark.createDataFrame([row[1:] for row in others], "k string, seen int, y int")
    got = latest_before(left, right, ["k"], "t", "seen", ["y"], range_width=50)

    def latest(key, at):
        found = [(seen, y) for _, k, seen, y in others if None not in (k, at, seen) and k == key and seen <= at]
        return max(found, default=(None, None))

    assert got.columns == ["id", "k", "t", "x", "seen", "y"]
    assert rows_of(got) == sorted(((*row, *latest(row[1], row[2])) for row in rows), key=repr)
    assert latest_before(left, right.limit(0), ["k"], "t", "seen").where("seen is null").count() == 500


def ad_events(folder: str) -> list[tuple]:
    """Key, position, upper-case type and time of the timed ad events with a key."""
    found = []
    for row in table(folder, "topic_log"):
        event = ad_event(row["value"]) if row["topic"] in ("topic02", "topic1") and row["key"] is not None else None
        if event and event.get("eventTime") is not None:
            found.append((row["key"], (row["topic"], row["partition"], row["offset"]), (event.get("eventType") or "").upper(), event["eventTime"]))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clicks_find_the_latest_show_of_their_device(spark, scale):
    shows, want = collections.defaultdict(list), []
    events = ad_events(data_dir(scale))
    for key, _, kind, at in events:
        if kind == "SHOW":
            shows[key].append(at)
    for key, position, kind, at in events:
        if kind == "CLICK":
            want.append((*position, at, max((show for show in shows[key] if show <= at), default=None)))
    assert rows_of(devices.topic_click_attribution(spark, data_dir(scale))) == sorted(want, key=repr) and want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_devices_convert_in_order(spark, scale):
    times, want = collections.defaultdict(lambda: collections.defaultdict(list)), []
    for key, _, kind, at in ad_events(data_dir(scale)):
        times[key][kind].append(at)
    for key, own in times.items():
        steps, last = [], -(2**63)
        for kind in devices.FUNNEL:
            last = None if last is None else min((at for at in own[kind] if at >= last), default=None)
            steps.append(last)
        if steps[0] is not None:
            want.append((key, *steps))
    assert rows_of(devices.topic_device_conversions(spark, data_dir(scale))) == sorted(want, key=repr)


def in_background(job):
    """Run ``job`` until stopped; returns a function that stops it and gives its result."""
    stop, found = threading.Event(), []

    def run():
        with until_stopped(stop, "0 seconds"):
            found.append(job())

    thread = threading.Thread(target=run)
    thread.start()

    def end():
        stop.set()
        thread.join(120)
        assert found, "the job did not end"
        return found[0]

    return end


def wait_for(condition) -> None:
    deadline = time.time() + 120
    while not condition():
        assert time.time() < deadline
        time.sleep(0.2)


def test_an_endless_job_takes_up_new_data_and_resumes(spark):
    folder = new_folder()
    work = f"{folder}/work"
    land(folder, "line_arrivals", [line(1, 0, "a b")], LINES)
    end = in_background(lambda: lines.line_stream(spark, folder, work))
    committed = lambda: len(glob.glob(f"{work}/checkpoint/commits/[0-9]*"))
    wait_for(lambda: committed() >= 1)
    land(folder, "line_arrivals", [line(2, 1, "c")], LINES)
    wait_for(lambda: committed() >= 2)
    assert [row.line_seq for row in end().orderBy("line_seq").collect()] == [1, 2]
    land(folder, "line_arrivals", [line(3, 2, "d")], LINES)
    assert sorted(row.line_seq for row in lines.line_stream(spark, folder, work).collect()) == [1, 2, 3]


def test_an_idle_range_read_gives_the_rows_of_the_one_that_ends(spark):
    folder, source = new_folder(), data_dir("sf0.01")
    land_in_parts(source, folder, "topic_log", 2)
    land_in_parts(source, folder, "partition_offsets", 1)
    end = in_background(lambda: topics.topic_range_stream(spark, folder, f"{folder}/work"))
    wait_for(lambda: glob.glob(f"{folder}/work/checkpoint/commits/[0-9]*"))
    past_the_end = table(source, "partition_offsets")[0]
    land(folder, "topic_log", [{**message(past_the_end["latest_offset"] + 9, 0, topic=past_the_end["topic"]), "partition": past_the_end["partition"]}], LOG)
    wait_for(lambda: len(glob.glob(f"{folder}/work/checkpoint/commits/[0-9]*")) >= 2)
    assert rows_of(end()) == rows_of(topics.topic_range_read(spark, source))


def test_source_ids_may_hold_commas_or_nothing(spark):
    folder, ids = new_folder(), ["a", "b", "a,b", "", '"', "[x"]
    event = pa.struct([("eventTime", pa.int64()), ("eventId", pa.int64()), ("eventType", pa.string()), ("eventInfo", pa.map_(pa.string(), pa.string()))])
    kinds = pa.schema([("received_at", TIME), ("source_id", pa.string()), ("event", event)])
    land(folder, "ad_events", [{"received_at": NOON, "source_id": name, "event": {"eventId": k}} for k, name in enumerate(ids)], kinds)
    path, want = f"file://{folder}/ad_events.parquet", sorted(enumerate(ids))
    for known in (ids, ["a", "b"], []):
        assert sorted((row.eventId, row.source_id) for row in read_ad_events(spark, path, known).collect()) == want
        out = new_folder()
        run_to_end(exactly_once_files(read_ad_events(spark, path, known, f"{out}/log"), f"{out}/out", f"{out}/checkpoint"))
        assert sorted((row.eventId, row.source_id) for row in spark.read.parquet(f"{out}/out").collect()) == want
