"""A four-line comma-separated word file, made up for the test, counted on both delimiters."""

from tests.conftest import rows_of
from tidepool.operators.tokenize import tokenize, word_count
from tidepool.sources.files import lines_of
from tidepool.schemas import FILE_LISTING

DEMO = b"pear,fig,,plum\nfig,plum\npear,fig,,plum\nquince"


def demo_lines(spark):
    import datetime as dt

    listing = spark.createDataFrame([("/landing/words/demo.txt", dt.datetime(2026, 3, 2), len(DEMO), DEMO)], FILE_LISTING)
    return lines_of(listing)


def test_golden_comma_counts(spark):
    got = rows_of(word_count(tokenize(demo_lines(spark), "line", ",")))
    assert got == [("", 2), ("fig", 3), ("pear", 2), ("plum", 3), ("quince", 1)]


def test_golden_space_counts_count_whole_lines(spark):
    got = rows_of(word_count(tokenize(demo_lines(spark), "line", " ")))
    assert got == [("fig,plum", 1), ("pear,fig,,plum", 2), ("quince", 1)]


def test_empty_input_gives_empty_counts(spark):
    empty = spark.createDataFrame([], FILE_LISTING)
    assert word_count(tokenize(lines_of(empty), "line", ",")).count() == 0
