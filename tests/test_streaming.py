"""Streams over small multi-file inputs built by the tests: results must not depend on how rows
fall into micro-batches, and stops, restarts and replayed batches must lose and repeat nothing."""

import collections
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import rows_of
from tests.plain import java_split
from tidepool.operators.tokenize import tokenize
from tidepool.plans import lines as line_jobs
from tidepool.schemas import KV_UPDATES, LINE_ARRIVALS
from tidepool.sinks import kv_store
from tidepool.streaming.runner import run_to_end

# Lines made up for the test, with the odd cases of the live stream.
LINES = ["a b a", "b a c", "", "   ", "a  b", " a", "x\ty a", "ß ẞ ss", "a b a", "Σ σ ς", "a"] * 3


def write_files(folder, rows, schema, per_file, fields):
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 1000
    for i in range(0, len(rows), per_file):
        chunk = rows[i : i + per_file]
        path = os.path.join(folder, f"part-{i:06d}.parquet")
        table = pa.table({f: [r[j] for r in chunk] for j, f in enumerate(fields)})
        pq.write_table(table, path)
        os.utime(path, (start + i, start + i))
    return folder


@pytest.fixture()
def line_folder():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, None, f"c{i % 3}", line) for i, line in enumerate(LINES)]
    return work, write_files(f"{work}/lines", rows, LINE_ARRIVALS, 4, ["line_seq", "arrived_at", "conn_id", "line"])


def line_stream(spark, folder, per_trigger=1):
    schema = LINE_ARRIVALS
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def drop_last_commit(checkpoint):
    """Delete the newest commit record of a query, as if the driver died before writing it."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def expected_running_counts():
    seen = collections.Counter()
    out = []
    for seq, line in enumerate(LINES):
        for pos, w in enumerate(java_split(line, " ")):
            seen[w] += 1
            out.append((seq, pos, w, seen[w]))
    return sorted(out, key=repr)


def test_word_totals_survive_restarts(spark, line_folder):
    work, folder = line_folder
    first = line_jobs.word_totals_writer(line_stream(spark, folder), work).trigger(processingTime="0 seconds").start()
    while len(first.recentProgress) < 2 and first.isActive:
        time.sleep(0.1)
    first.stop()
    line_jobs.streaming_word_totals(line_stream(spark, folder), work)
    want = collections.Counter(w for line in LINES for w in java_split(line, " "))
    assert rows_of(line_jobs.word_totals(spark, work)) == sorted(want.items(), key=repr)


def test_kv_store_keeps_latest_per_key_and_ignores_replays(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Writes made up for the test; "k1 " and "K1" are keys of their own.
    writes = [("k1", "a", 1), ("k2", "b", 2), ("k1", "c", 3), ("k1 ", None, 4), ("K1", "", 5), ("k2", "b", 2)]
    rows = [(k, v, s, None) for k, v, s in writes]
    folder = write_files(f"{work}/kv", rows, KV_UPDATES, 2, ["key", "value", "seq", "written_at"])

    def run():
        stream = spark.readStream.schema(KV_UPDATES).option("maxFilesPerTrigger", 1).parquet(folder)
        run_to_end(kv_store.upsert_stream(stream.select("key", "value", "seq"), f"{work}/store", f"{work}/ck"))

    run()
    drop_last_commit(f"{work}/ck")
    run()
    got = rows_of(kv_store.read_store(spark, f"{work}/store"))
    assert got == sorted([("k1", "c", 3), ("k2", "b", 2), ("k1 ", None, 4), ("K1", "", 5)], key=repr)


def test_kv_store_compaction_keeps_contents(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = f"{work}/store"
    batches = [
        [("a", "1", 1), ("b", "2", 2)],
        [("a", "3", 3), ("c", None, 4)],
        [("b", "5", 5), ("a", "3", 3)],
    ]
    merge = kv_store.merge_into(store)
    for batch_id, rows in enumerate(batches[:2]):
        merge(spark.createDataFrame(rows, "key string, value string, seq bigint"), batch_id)
    kv_store.compact_store(spark, store, 1)
    merge(spark.createDataFrame(batches[2], "key string, value string, seq bigint"), 2)
    want = sorted([("a", "3", 3), ("b", "5", 5), ("c", None, 4)], key=repr)
    assert rows_of(kv_store.read_store(spark, store)) == want
    # A replay of an already compacted batch changes nothing.
    merge(spark.createDataFrame(batches[0], "key string, value string, seq bigint"), 0)
    assert rows_of(kv_store.read_store(spark, store)) == want


def _ordered_counts(spark, folder, work, per_trigger):
    from tidepool.streaming.ordered_totals import read_running_totals, running_totals_writer

    tokens = tokenize(line_stream(spark, folder, per_trigger), "line", " ", "line_seq")
    return running_totals_writer(tokens, ["word"], ["line_seq", "pos"], None, "cnt", work, range_width=3, compact_every=2)


@pytest.mark.parametrize("per_trigger", [1, 4, 100])
def test_jvm_running_counts_do_not_depend_on_batches(spark, line_folder, per_trigger):
    from tidepool.streaming.ordered_totals import read_running_totals

    work, folder = line_folder
    run_to_end(_ordered_counts(spark, folder, f"{work}/w{per_trigger}", per_trigger))
    got = rows_of(read_running_totals(spark, f"{work}/w{per_trigger}", tokenize(line_stream(spark, folder), "line", " ", "line_seq").schema.add("cnt", "long")).select("line_seq", "pos", "word", "cnt"))
    assert got == expected_running_counts()


def test_jvm_running_counts_survive_restart_and_replay(spark, line_folder):
    from tidepool.streaming.ordered_totals import read_running_totals

    work, folder = line_folder
    first = _ordered_counts(spark, folder, f"{work}/w", 1).trigger(processingTime="0 seconds").start()
    while len(first.recentProgress) < 3 and first.isActive:
        time.sleep(0.1)
    first.stop()
    drop_last_commit(f"{work}/w/checkpoint")
    run_to_end(_ordered_counts(spark, folder, f"{work}/w", 1))
    schema = tokenize(line_stream(spark, folder), "line", " ", "line_seq").schema.add("cnt", "long")
    got = rows_of(read_running_totals(spark, f"{work}/w", schema).select("line_seq", "pos", "word", "cnt"))
    assert got == expected_running_counts()


def test_kv_store_compacts_itself(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Writes made up for the test.
    rows = [(f"k{i % 3}", f"v{i}", i, None) for i in range(9)]
    folder = write_files(f"{work}/kv", rows, KV_UPDATES, 2, ["key", "value", "seq", "written_at"])
    stream = spark.readStream.schema(KV_UPDATES).option("maxFilesPerTrigger", 1).parquet(folder)
    run_to_end(kv_store.upsert_stream(stream.select("key", "value", "seq"), f"{work}/store", f"{work}/ck", compact_every=2))
    assert os.path.isdir(f"{work}/store/snapshots/upto=3")
    assert rows_of(kv_store.read_store(spark, f"{work}/store")) == [("k0", "v6", 6), ("k1", "v7", 7), ("k2", "v8", 8)]


def test_line_jobs_over_a_folder_table_one_file_per_batch(spark):
    """A landing folder whose line_arrivals table is a folder of files, streamed one file per
    micro-batch, gives the same results as one batch."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = f"{work}/tables"
    rows = [(i, None, f"c{i % 3}", line) for i, line in enumerate(LINES)]
    write_files(f"{tables}/line_arrivals.parquet", rows, LINE_ARRIVALS, 4, ["line_seq", "arrived_at", "conn_id", "line"])
    got = rows_of(line_jobs.word_count_stream(spark, tables, f"{work}/wcs", max_files_per_trigger=1))
    assert got == expected_running_counts()
    totals = rows_of(line_jobs.word_count_stream_totals(spark, tables, f"{work}/wct", max_files_per_trigger=1))
    assert totals == sorted(collections.Counter(w for line in LINES for w in java_split(line, " ")).items(), key=repr)
    assert len(rows_of(line_jobs.line_stream(spark, tables, f"{work}/ls", max_files_per_trigger=1))) == len(LINES)
