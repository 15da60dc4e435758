"""Approximate jobs against their stated error bounds, computed from exact counts."""

import collections
import math

import pytest

from tests import plain as ref
from tests.conftest import data_dir
from tidepool.plans import lines, topics


def exact_tokens(folder):
    return collections.Counter(w for r in ref.table(folder, "line_arrivals") for w in ref.java_split(r["line"], " "))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_words_within_two_percent(spark, scale):
    folder = data_dir(scale)
    exact = len(exact_tokens(folder))
    (estimate,) = lines.approx_distinct_words(spark, folder).first()
    assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_words_bounds(spark, scale):
    folder = data_dir(scale)
    counts = exact_tokens(folder)
    n = sum(counts.values())
    phi, eps = 0.001, 0.0001
    got = {r["word"]: r["est_cnt"] for r in lines.approx_heavy_words(spark, folder).collect()}
    for word, c in counts.items():
        if c >= phi * n:
            assert word in got
    for word, est in got.items():
        assert counts[word] >= (phi - eps) * n
        assert counts[word] - eps * n <= est <= counts[word]


def test_heavy_words_on_skewed_partitions(spark):
    """One word holding a third of all rows, spread over many partitions, keeps the bounds."""
    from tidepool.operators.sketches import heavy_hitters

    words = ["hot"] * 3000 + [f"w{i % 700}" for i in range(6000)] + [f"rare{i}" for i in range(2000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(16)
    got = {r["word"]: r["est_cnt"] for r in heavy_hitters(df, "word", 0.001, 0.0001).collect()}
    exact = collections.Counter(words)
    n = len(words)
    assert set(got) == {w for w, c in exact.items() if c >= 0.001 * n}
    for w, est in got.items():
        assert exact[w] - 0.0001 * n <= est <= exact[w]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_frequencies_never_undercount(spark, scale):
    folder = data_dir(scale)
    counts = exact_tokens(folder)
    n = sum(counts.values())
    got = {r["word"]: r["est_cnt"] for r in lines.approx_word_frequencies(spark, folder).collect()}
    assert set(got) == set(counts)
    close = sum(got[w] - c <= 0.0005 * n for w, c in counts.items())
    assert all(got[w] >= c for w, c in counts.items())
    assert close >= 0.99 * len(counts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_keys_per_topic(spark, scale):
    folder = data_dir(scale)
    keys = collections.defaultdict(set)
    for r in ref.table(folder, "topic_log"):
        keys[r["topic"]]
        if r["key"] is not None:
            keys[r["topic"]].add(r["key"])
    got = {r["topic"]: r["distinct_keys"] for r in topics.approx_distinct_keys_per_topic(spark, folder).collect()}
    assert set(got) == set(keys)
    for t, ks in keys.items():
        assert abs(got[t] - len(ks)) <= 0.03 * len(ks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_size_quantile_ranks(spark, scale):
    folder = data_dir(scale)
    sizes = collections.defaultdict(list)
    for r in ref.table(folder, "topic_log"):
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    got = {r["topic"]: (r["p50"], r["p99"]) for r in topics.approx_value_size_quantiles(spark, folder).collect()}
    assert set(got) == set(sizes)
    for t, values in sizes.items():
        values.sort()
        n = len(values)
        for q, est in zip((0.5, 0.99), got[t]):
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert est in values[lo - 1 : hi]
