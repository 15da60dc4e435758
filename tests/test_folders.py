"""Real folders of files written by the test: batch reads, and a run-once stream that is
stopped and restarted part way."""

import os
import tempfile
import time

from tests.conftest import rows_of
from tidepool.plans.files import stream_once
from tidepool.sources.files import lines_of, read_folder

# File contents made up for the test, with the odd line ends of landed files.
FILES = {
    "a/one.txt": b"x,y\r\nz\n",
    "a/b/two.txt": b"\n\nlast",
    "three.txt": b"p\rq\r",
    "a/_SUCCESS": b"",
    "a/.in-flight.txt": b"hidden\n",
    "four.txt": b"",
}
VISIBLE = {
    "/a/one.txt": ["x,y", "z"],
    "/a/b/two.txt": ["", "", "last"],
    "/three.txt": ["p\rq"],
    "/four.txt": [],
}


def make_folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "landing")
    stamp = time.time() - 1000
    for i, (name, content) in enumerate(sorted(FILES.items())):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(content)
        os.utime(path, (stamp + i, stamp + i))
    return root, folder


def expected(prefix):
    return sorted(((prefix + p, n, line) for p, lines in VISIBLE.items() for n, line in enumerate(lines)), key=repr)


def test_read_folder_skips_hidden_files_at_any_depth(spark):
    _, folder = make_folder()
    got = rows_of(lines_of(read_folder(spark, folder)))
    assert got == expected(f"file:{folder}")


def test_stream_once_restarted_part_way_reads_each_line_once(spark):
    root, folder = make_folder()
    work = os.path.join(root, "work")
    from tidepool.plans.files import folder_stream_lines
    from tidepool.streaming.runner import exactly_once_files

    lines = folder_stream_lines(spark, folder, f"file:{folder}", max_files_per_trigger=1)
    first = exactly_once_files(lines, f"{work}/output", f"{work}/checkpoint").trigger(processingTime="0 seconds").start()
    while len(first.recentProgress) < 2 and first.isActive:
        time.sleep(0.1)
    first.stop()
    got = rows_of(stream_once(spark, folder, work, f"file:{folder}", max_files_per_trigger=1))
    assert got == expected("")


def test_split_folder_lines_match_whole_file_lines(spark):
    from tidepool.sources.files import read_folder_lines

    root, folder = make_folder()
    # A longer file, so that tiny splits cut it in many places.
    with open(os.path.join(folder, "a", "long.txt"), "wb") as handle:
        handle.write(b"".join(f"line {i},{'x' * (i % 7)}\r\n".encode() for i in range(300)) + b"tail\r")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        scan = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
        assert scan.rdd.getNumPartitions() > 10
        got = rows_of(read_folder_lines(spark, folder))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == rows_of(lines_of(read_folder(spark, folder)))
