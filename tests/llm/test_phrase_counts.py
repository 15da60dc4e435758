"""Collocations and count transducers against plain Python, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import data_dir
from tidepool.llm import phrase_counts, queries

WORDS = ["the", "of", "New", "york", "City", "hall", "été", "漢字", "a.b", "\U0001f600", "x", "y"]


def brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, language in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            for size in range(1, 6):
                counts.update((language, *words[k : k + size]) for k in range(len(words) - size + 1))
    frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= least}
    inside = set()
    for (language, *words), a in frequent.items():
        for size in range(2, len(words)):
            inside |= {part for k in range(len(words) - size + 1) if counts[part := (language, *words[k : k + size])] == a}
    found = {}
    for phrase, a in frequent.items():
        if phrase not in inside:
            language, *words = phrase
            cuts = [(counts[(language, *words[:k])], counts[(language, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[language] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(language, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((language, rank, phrase.decode(), -a, left, right, totals[language], -score) for language, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:most], 1))


def made_up_texts(n: int) -> list[tuple]:
    rng = random.Random(6)
    text = lambda: "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rng.randint(0, 60)))
    rows = [(text() + "New York city hall " * rng.randint(0, 2), rng.choice(["en", "en", "de", None])) for _ in range(n)]
    return [*rows, *rows[:20], (None, "en"), ("", None), ("one", "fr"), ("long " * 3_000, "de"), (".,;", ""), ("a b", "")]


@pytest.mark.parametrize(("least", "most", "windows"), [(5, 2_000, 4_000_000), (3, 10, 500)])
def test_collocations_match_brute_force(spark, monkeypatch, least, most, windows):
    monkeypatch.setattr(phrase_counts, "TASK_WINDOWS", windows)
    rows = made_up_texts(400)
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(5)
    got = phrase_counts.collocations(docs, "text", "lang", least, most)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, least, most)


def test_no_texts_give_no_phrases(spark):
    assert phrase_counts.collocations(spark.createDataFrame([], "text string, lang string"), "text", "lang").count() == 0


def test_packed_transducers_keep_paths_and_weights():
    rng = np.random.default_rng(7)
    own = []
    for _ in range(3):
        symbols = rng.integers(0, 6, 3_000).astype(np.uint64) << np.uint64(60)
        lengths = np.minimum(rng.integers(1, 6, 3_000), 3_000 - np.arange(3_000))
        ((_, layers),) = phrase_counts.transducers(symbols, np.zeros(3_000, np.uint64), np.arange(3_000), lengths, np.zeros(0, np.uint64))
        again = phrase_counts.unpacked(phrase_counts.packed(layers))
        assert all((a == b).all() for one, two in zip(layers, again, strict=True) for a, b in zip(one, two, strict=True))
        own.append((layers, Counter(tuple(symbols[k : k + size]) for k, most in enumerate(lengths) for size in range(1, most + 1))))
    paths = np.zeros((1, 0), np.uint64)
    for size, (parent, symbol, weight) in enumerate(phrase_counts.united([layers for layers, _ in own])):
        paths = np.column_stack((paths[parent], symbol))
        want = sum((counts for _, counts in own), Counter())
        assert {tuple(path[1:]): n for path, n in zip(paths, weight.tolist(), strict=True)} == {path: n for path, n in want.items() if len(path) == size} or size == 0


def test_windows_of_any_length_are_united():
    symbols, start = np.arange(1, 6, dtype=np.uint64), np.zeros(1, np.int64)
    own = [dict(phrase_counts.transducers(symbols, np.zeros(5, np.uint64), start, start + size, np.zeros(0, np.uint64)))[0] for size in (2, 5, 3)]
    assert [weight.tolist() for _, _, weight in phrase_counts.united(own)] == [[3], [3], [3], [2], [1], [1]]


def test_long_windows_are_counted_together(monkeypatch):
    """Words outside long windows don't fill a task's share, so that few transducers leave it."""
    monkeypatch.setattr(phrase_counts, "TASK_WINDOWS", 500)
    texts = pa.array([f"a b c . {' '.join(f'w{k}x{n}' for n in range(1_000))}" for k in range(50)])
    languages = pa.array(["en"] * 50)
    pairs = phrase_counts.Pieces(texts[:1], languages[:1], 5).pairs()[:2] >> np.uint64(64 - phrase_counts.MARK_BITS)
    marks = np.zeros(1 << (phrase_counts.MARK_BITS - 6), np.uint64)
    for pair in pairs:
        marks[pair >> np.uint64(6)] |= np.uint64(1) << (pair & np.uint64(63))
    count = phrase_counts._shards(np.zeros(0, np.uint64), 5, marks)
    batch = pa.record_batch([texts, languages], ["text", "language"])
    found = [data for out in count(batch.slice(k, 1) for k in range(50)) for data in out["transducer"].to_pylist() if data]
    assert [layers[-1][2].tolist() for layers in map(phrase_counts.unpacked, found)] == [[50]]


def test_every_document_counts(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, queries.phrase_collocations(spark, data_dir("sf0.01")).collect())) == brute_force(docs, 100, 2_000)
