"""The folder watch on listings built by the test: a changed file is read again whole."""

import datetime as dt
import tempfile

from tests.conftest import rows_of
from tidepool.plans.files import watch_folder
from tidepool.schemas import FILE_LISTING


def listing(spark, rows):
    return spark.createDataFrame(rows, FILE_LISTING)


def test_changed_file_is_read_again(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0, t1 = dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 1, 0)
    first = [
        ("/landing/lines/a.txt", t0, 4, b"x y\n"),
        ("/landing/lines/_SUCCESS", t0, 0, b""),
        ("/landing/other/b.txt", t0, 2, b"z\n"),
    ]
    got = rows_of(watch_folder(spark, listing(spark, first), "/landing/lines/", work))
    assert got == [("/landing/lines/a.txt", t0, 0, "x y")]
    # The same file appended to: the new version repeats the old line.
    second = first + [("/landing/lines/a.txt", t1, 8, b"x y\nw\r\n")]
    got = rows_of(watch_folder(spark, listing(spark, second), "/landing/lines/", work))
    assert got == [("/landing/lines/a.txt", t1, 0, "x y"), ("/landing/lines/a.txt", t1, 1, "w")]
    assert rows_of(watch_folder(spark, listing(spark, second), "/landing/lines/", work)) == []
