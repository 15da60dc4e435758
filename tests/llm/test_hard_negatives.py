"""Hard negatives against brute force on vectors made up for the test."""

import numpy as np
import pytest

from tests.conftest import rows_of
from tidepool.llm import hard_negatives

SCHEMA = "vec_id bigint, v array<double>, label int, id string, vector string"


def brute_force(rows: list[tuple], positives: int = 5, negatives: int = 3) -> list[tuple]:
    used = {k: (label, [int(np.floor(256 * x)) for x in vector]) for k, vector, label in rows if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector)}
    out = []
    for anchor, (label, own) in used.items():
        if anchor % 50:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, vector, strict=True)), k, other) for k, (other, vector) in used.items() if k != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out += [(anchor, positive, n, k, -score, -s) for n, (s, k, _) in enumerate(near[:negatives], 1)]
    return sorted(out, key=repr)


def search(spark, rows):
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(3)
    return hard_negatives.hard_negatives(frame, "vec_id", "v", "label", "id % 50 = 0")


@pytest.mark.parametrize("tile", [None, 64])
def test_hard_negatives_match_brute_force(spark, monkeypatch, tile):
    if tile:
        monkeypatch.setattr(hard_negatives, "ROW_TILE", tile)
        monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 5)
        monkeypatch.setattr(hard_negatives, "MOST_SCORES", 100)
    rng = np.random.default_rng(4)
    rows = [(k, (rng.normal(size=16) * 0.2 + (k % 3 == 0)).tolist(), k % 4) for k in range(600)]
    rows += [(650, rows[0][1], 0), (651, rows[0][1], 1), (652, rows[0][1], 1), (700, None, 1), (750, [float("nan")] * 16, 1), (800, [None] * 16, 2), (850, [0.1] * 16, None), (900, [0.0] * 16, 9), (950, [0.0] * 16, 9)]
    got = rows_of(search(spark, rows))
    assert got == brute_force(rows) and len(got) > 50


def test_few_rows_give_few_negatives(spark):
    assert rows_of(search(spark, [])) == [] == rows_of(search(spark, [(0, [1.0], 1)]))
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.7, 0.5], 2), (3, [1.0], 2)]
    assert rows_of(search(spark, rows)) == brute_force(rows[:3])


def test_products_are_exact_for_large_parts():
    rng = np.random.default_rng(5)
    left, right = (rng.integers(-(10**7), 10**7, (20, 700)) for _ in range(2))
    largest = 700 * 10**14
    want = left.astype(object) @ right.astype(object).T
    assert (hard_negatives.exact_products(left, right, hard_negatives.primes_for(largest)) == want).all()
    with pytest.raises(ValueError, match="64-bit"):
        hard_negatives.primes_for(2**70)
