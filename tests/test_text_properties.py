"""Text rules checked exhaustively or on generated inputs against plain Python."""

import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plain import file_lines, java_split
from tidepool.functions.text import split_tokens
from tidepool.schemas import FILE_LISTING
from tidepool.sources.files import lines_of


def test_split_matches_java_on_every_short_string(spark):
    strings = ["".join(p) for n in range(6) for p in itertools.product("a, ", repeat=n)]
    df = spark.createDataFrame([(s,) for s in strings], "s string")
    got = df.select("s", split_tokens(F.col("s"), ",").alias("c"), split_tokens(F.col("s"), " ").alias("p")).collect()
    assert len(got) == len(strings)
    for r in got:
        assert r.c == java_split(r.s, ","), r.s
        assert r.p == java_split(r.s, " "), r.s


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=12).map(lambda b: bytes(b"a\r\n,"[x % 4] for x in b)), min_size=1, max_size=40))
def test_file_lines_match_python(spark, contents):
    rows = [(f"/f/{i}", dt.datetime(2026, 3, 2), len(c), c) for i, c in enumerate(contents)]
    got = lines_of(spark.createDataFrame(rows, FILE_LISTING)).collect()
    want = sorted((f"/f/{i}", n, line) for i, c in enumerate(contents) for n, line in enumerate(file_lines(c)))
    assert sorted((r.path, r.line_no, r.line) for r in got) == want
