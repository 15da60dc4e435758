"""Column functions on small rows built by the tests, including odd ones."""

import json

import pytest
from pyspark.sql import functions as F

from tidepool.functions.event_json import parse_ad_event
from tidepool.functions.text import file_text_lines, drop_one_trailing_cr, message_lines, split_tokens, utf8_text
from tests.plain import java_split


SPLIT_CASES = ["", ",,", ",a", "a,,a", "a,,", "a, a", "a", ",", "a,b,", " ", "  ", " a", "a  b", "a ", "\t", "ß,Σ"]


@pytest.mark.parametrize("delimiter", [",", " ", ".", "|", "\\", "a"])
def test_split_tokens_matches_java_split(spark, delimiter):
    rows = [(s,) for s in SPLIT_CASES] + [(None,)]
    got = spark.createDataFrame(rows, "s string").select("s", split_tokens(F.col("s"), delimiter).alias("t")).collect()
    for r in got:
        if r.s is None:
            assert r.t is None
        else:
            assert r.t == java_split(r.s, delimiter), r.s


def test_split_edge_cases_for_comma(spark):
    want = {"": [""], ",,": [], ",a": ["", "a"], "a,,a": ["a", "", "a"], "a,,": ["a"], "a, a": ["a", " a"]}
    got = spark.createDataFrame([(k,) for k in want], "s string").select("s", split_tokens(F.col("s"), ",").alias("t"))
    assert {r.s: r.t for r in got.collect()} == want


def test_file_lines_rules(spark):
    cases = {
        b"": [],
        b"\n": [""],
        b"a": ["a"],
        b"a\n": ["a"],
        b"a\r\n": ["a"],
        b"a\r": ["a"],
        b"a\r\r\n": ["a\r"],
        b"a\rb\nc": ["a\rb", "c"],
        b"a\n\nb\n\n": ["a", "", "b", ""],
        b"x\r\ny\r": ["x", "y"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "c binary")
    exploded = df.select("c", F.posexplode(file_text_lines(utf8_text(F.col("c")))).alias("n", "raw"))
    got = {}
    for r in exploded.select("c", "n", drop_one_trailing_cr(F.col("raw")).alias("line")).collect():
        got.setdefault(bytes(r.c), []).append((r.n, r.line))
    for content, want in cases.items():
        assert [line for _, line in sorted(got.get(content, []))] == want, content


def test_message_lines(spark):
    cases = {"": [""], "a\r\nb": ["a", "b"], "a\n": ["a", ""], "a\r": ["a\r"], "a\r\r\n": ["a\r", ""]}
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", message_lines(F.col("s")).alias("l"))
    assert {r.s: r.l for r in df.collect()} == cases


def test_invalid_utf8_is_replaced_per_maximal_subpart(spark):
    # Byte strings made up for the test: overlong forms, surrogates, truncated and stray bytes.
    cases = [b"\xc0\xaf", b"\xed\xa0\x80", b"\xe0\x80\x80", b"\xf0\x9f\x98", b"a\x80b", b"\xf4\x90\x80\x80", b"ok", b""]
    got = spark.createDataFrame([(c,) for c in cases] + [(None,)], "b binary").select("b", utf8_text(F.col("b")).alias("t"))
    for r in got.collect():
        assert r.t == (None if r.b is None else bytes(r.b).decode("utf-8", "replace"))


# Message texts made up for the test; some are deliberately broken JSON.
PARSE_CASES = {
    '{"eventId":7,"eventInfo":{"aB":"Cd"},"eventTime":1772409849237,"eventType":"CLICK"}': (True, 1772409849237, 7, "CLICK", '{"aB": "Cd"}'),
    ' { "eventId" : 7 , "x": [1, 2] } ': (True, None, 7, None, None),
    '{"eventId":7,"eventId":8}': (False,),
    '{"eventId":"7"}': (False,),
    '{"eventId":7.0}': (False,),
    '{"eventId":1e3}': (False,),
    '{"eventId":99999999999999999999}': (False,),
    '{"eventInfo":{"a":1}}': (False,),
    '{"eventInfo":{"a":null,"b":"c"}}': (True, None, None, None, '{"a": null, "b": "c"}'),
    '{"eventInfo":{}}': (True, None, None, None, "{}"),
    "[1]": (False,),
    '{"a":1} x': (False,),
    '{"a":1}{"b":2}': (False,),
    '{"eventId":null,"eventType":null,"eventInfo":null}': (True, None, None, None, None),
    '{"eventType":5}': (False,),
    '{"eventId":true}': (False,),
    '{"eventTime":NaN}': (False,),
    '{"eventTime":"12"': (False,),
    "plain words": (False,),
    "": (False,),
}


def test_strict_event_parse(spark):
    df = spark.createDataFrame([(t,) for t in PARSE_CASES], "s string")
    got = {r.s: tuple(r.p) for r in df.select("s", parse_ad_event(F.col("s")).alias("p")).collect()}
    for text, want in PARSE_CASES.items():
        info = json.loads(want[4]) if want[0] and want[4] is not None else None
        assert got[text] == ((*want[:4], info) if want[0] else (False, None, None, None, None)), text
    plan = df.select(parse_ad_event(F.col("s")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


@pytest.mark.parametrize("text", ['{"eventId":1} x', "{},{}", "{}] x", "{}} x", '{},"y":1', "{}]}", "", "[]", "1", "null", "{'eventId':1}"])
def test_only_one_whole_object_is_an_event(spark, text):
    assert not spark.createDataFrame([(text,)], "s string").select(parse_ad_event(F.col("s")).ok).first()[0]


def test_event_parse_column(spark):
    df = spark.createDataFrame([(t,) for t in PARSE_CASES], "s string")
    got = {r.s: r.p for r in df.select("s", parse_ad_event(F.col("s")).alias("p")).collect()}
    assert got['{"eventInfo":{"a":null,"b":"c"}}'].eventInfo == {"a": None, "b": "c"}
    assert got['{"eventInfo":{}}'].eventInfo == {}
    assert sum(p.ok for p in got.values()) == sum(w[0] for w in PARSE_CASES.values())
