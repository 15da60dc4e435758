"""Jobs whose results SQL cannot state exactly, checked against plain-Python statements."""

import collections

import pytest

from tests import plain as ref
from tests.conftest import data_dir, rows_of
from tidepool.plans import files, lines, topics

SCALES = ["sf0.01", "odd"]


def sorted_rows(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_case_mapping(spark, scale):
    folder = data_dir(scale)
    arrivals = ref.table(folder, "line_arrivals")
    assert rows_of(lines.to_upper(spark, folder)) == sorted_rows((r["line_seq"], r["line"].upper()) for r in arrivals)
    assert rows_of(lines.to_lower(spark, folder)) == sorted_rows((r["line_seq"], r["line"].lower()) for r in arrivals)


@pytest.mark.parametrize("scale", SCALES)
def test_case_change_job(spark, scale):
    folder = data_dir(scale)
    want = [(label, i, c.upper()) for label in ("numStream1Sink", "numStream2Sink") for i, c in enumerate("abcdef")]
    want += [("numStream3Sink", r["line_seq"], r["line"].lower()) for r in ref.table(folder, "line_arrivals")]
    assert rows_of(lines.case_change_job(spark, folder)) == sorted_rows(want)


def decoded_topic(folder, topic_names=None):
    for r in ref.table(folder, "topic_log"):
        if topic_names is None or r["topic"] in topic_names:
            yield r, None if r["value"] is None else r["value"].decode("utf-8", "replace")


@pytest.mark.parametrize("scale", SCALES)
def test_decoded_values(spark, scale):
    folder = data_dir(scale)
    want = [(r["topic"], r["partition"], r["offset"], text) for r, text in decoded_topic(folder)]
    assert rows_of(topics.topic_decode_values(spark, folder)) == sorted_rows(want)


@pytest.mark.parametrize("scale", SCALES)
def test_topic_word_count(spark, scale):
    folder = data_dir(scale)
    counts = collections.Counter(
        w
        for _, text in decoded_topic(folder, {"topic01"})
        if text is not None
        for line in ref.message_lines(text)
        for w in ref.java_split(line, " ")
    )
    assert rows_of(topics.topic_word_count(spark, folder)) == sorted_rows(counts.items())


@pytest.mark.parametrize("scale", SCALES)
def test_value_quality(spark, scale):
    folder = data_dir(scale)
    stats = collections.defaultdict(lambda: [0, 0, 0, 0, None])
    for r in ref.table(folder, "topic_log"):
        s = stats[r["topic"]]
        s[0] += 1
        v = r["value"]
        if v is None:
            s[1] += 1
            continue
        s[2] += len(v) == 0
        try:
            v.decode("utf-8")
        except UnicodeDecodeError:
            s[3] += 1
        s[4] = len(v) if s[4] is None else max(s[4], len(v))
    want = sorted_rows((t, *s) for t, s in stats.items())
    assert rows_of(topics.topic_value_quality(spark, folder)) == want


def resumed_python(folder, group, names, fallback):
    commits = {(c["topic"], c["partition"]): c["next_offset"] for c in ref.table(folder, "committed_offsets") if c["group_id"] == group}
    ends = {(p["topic"], p["partition"]): p[f"{fallback}_offset"] for p in ref.table(folder, "partition_offsets")}
    for r in ref.table(folder, "topic_log"):
        if r["topic"] not in names:
            continue
        start = commits.get((r["topic"], r["partition"]), ends.get((r["topic"], r["partition"])))
        if start is None or r["offset"] >= start:
            yield r


@pytest.mark.parametrize("scale", SCALES)
def test_relay_and_ingest(spark, scale):
    folder = data_dir(scale)
    relayed = [
        (r["topic"], r["partition"], r["offset"], "topic3", r["value"].decode("utf-8", "replace").encode())
        for r in resumed_python(folder, "relay-main", {"topic1", "topic2"}, "earliest")
        if r["value"] is not None
    ]
    assert rows_of(topics.topic_relay(spark, folder)) == sorted_rows(relayed)
    ingested = [
        (r["topic"], r["partition"], r["offset"], "kafkaSource> " + r["value"].decode("utf-8", "replace"))
        for r in resumed_python(folder, "ingest-main", {"topic01", "topic02"}, "latest")
        if r["value"] is not None
    ]
    assert rows_of(topics.topic_ingest(spark, folder)) == sorted_rows(ingested)
    counts = collections.Counter(
        w
        for r in resumed_python(folder, "ingest-main", {"topic01"}, "latest")
        if r["value"] is not None
        for line in ref.message_lines(r["value"].decode("utf-8", "replace"))
        for w in ref.java_split(line, " ")
    )
    assert rows_of(topics.topic_ingest_word_count(spark, folder)) == sorted_rows(counts.items())


@pytest.mark.parametrize("scale", SCALES)
def test_text_scan_lines(spark, scale):
    folder = data_dir(scale)
    want = [(f["path"], no, line) for f in ref.newest_visible(folder, "/landing/lines/") for no, line in enumerate(ref.file_lines(f["content"]))]
    assert rows_of(files.text_scan(spark, folder)) == sorted_rows(want)
