"""Toxicity scores from Kneser-Ney word models of toxic and of ordinary texts.

Counts are numbers of distinct predecessors of a word (continuation counts), so a passage that is
copied many times counts once.  Each class discounts its own counts and gives the mass to counts
shared by both classes, which smooth rare expressions alike.  A word's gain is the log-likelihood
of the toxic model less that of the ordinary one.  An expression of two to four words has the mean
of its words' gains, that is, both likelihoods normalised by length.  A text is as toxic as its most
toxic expression: the mean over a whole text would hide an insult in a long one.  Isotonic regression
on examples kept out of the counts turns that into a probability.

All labelled texts are counted, in Spark.  The models keep the counts in a count-min table of fixed size,
so neither the driver nor the tasks hold more as the vocabulary grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.session import broadcast_if_small

DISCOUNT = 0.75
SHARED_PRIOR = 60.0
# About so many labelled texts, and at most half of them, are kept out of the counts for the curve.
CURVE_EXAMPLES = 4_000
EXPRESSIONS = (2, 3, 4)
# The count-min table: so many rows of two to the power of so many cells.  A word counts in one cell of each row.
TABLE_ROWS, CELL_BITS = 2, 20
# A pair is one integer: bits of the word, then of the one before it, then one for the class.
WORD_BITS = TABLE_ROWS * CELL_BITS
MOST_LABELS = 500_000


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters in lower case, end to end, and the limits of the texts."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    block = words.TextBlock(letters)
    starts, ends, first = block.words()
    return block.hashes(starts, ends), first


class ToxicityModel:
    """Counts of each class by cell, and the curve from a text's most toxic expression to its score."""

    def __init__(self, cells: np.ndarray, known: int, totals: np.ndarray, seen: np.ndarray, texts: list[np.ndarray], toxic: np.ndarray):
        """``cells[row, cell, label]`` are continuation counts, ``known`` is the number of different words.

        ``totals[label]`` is the sum of a class's counts and ``seen[label]`` the number of its words.
        ``texts`` are the word hashes of the examples for the curve.
        """
        self.cells, self.known, self.totals, self.seen = cells, known, totals, seen
        self.at, self.scores = np.zeros(1), np.zeros(1)
        self.fitted = bool(totals.all() and texts)
        if self.fitted:
            limits = np.concatenate(([0], np.cumsum([len(text) for text in texts])))
            self.at, self.scores = isotonic(self.most_toxic(self.word_gains(np.concatenate(texts)), limits), toxic)

    def word_gains(self, hashes: np.ndarray) -> np.ndarray:
        """Gain of each word; 0 for one that no labelled text holds."""
        if not self.fitted:
            return np.zeros(len(hashes))
        cell = [(hashes >> np.uint64(64 - CELL_BITS * (row + 1)) & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64) for row in range(TABLE_ROWS)]
        counts = np.minimum.reduce([self.cells[row][own] for row, own in enumerate(cell)])
        both = counts.sum(1)
        shared = (both + SHARED_PRIOR) / (self.totals.sum() + SHARED_PRIOR * self.known)
        likely = [(np.maximum(counts[:, k] - DISCOUNT, 0) + DISCOUNT * self.seen[k] * shared) / self.totals[k] for k in (0, 1)]
        return np.where(both > 0, np.log(likely[1] / likely[0]), 0)

    def most_toxic(self, gains: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The highest mean gain of an expression in each text, at least 0.  A single word is one if it is all."""
        out, size = np.zeros(len(first) - 1), np.diff(first)
        single = size == 1
        out[single] = np.maximum(gains[first[:-1][single]], 0)
        sums = np.concatenate(([0.0], np.cumsum(gains)))
        left = np.repeat(first[1:], size) - np.arange(len(gains))
        filled = size > 0
        for length in EXPRESSIONS:
            mean = np.zeros(len(gains))
            whole = np.flatnonzero(left >= length)
            mean[whole] = (sums[whole + length] - sums[whole]) / length
            if filled.any():
                out[filled] = np.maximum(out[filled], np.maximum.reduceat(mean, first[:-1][filled]))
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Score and mean gain of each text."""
        hashes, first = word_hashes(texts)
        gains = self.word_gains(hashes)
        sums = np.concatenate(([0.0], np.cumsum(gains)))
        mean = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
        return np.interp(self.most_toxic(gains, first), self.at, self.scores), mean


def isotonic(values: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that fits the share of hits best (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, hit in sorted(zip(values.tolist(), hits.tolist(), strict=True)):
        pools.append([hit, 1, value, value])
        while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1] or pools[-2][3] == pools[-1][2]):
            hit, n, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + hit, pools[-1][1] + n, pools[-1][2], last]
    return np.array([x for pool in pools for x in pool[2:]]), np.repeat([pool[0] / pool[1] for pool in pools], 2)


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> ToxicityModel:
    """A model from the texts of ``docs`` whose id ``labels`` marks with 1 or 0.

    Of an id with several labels the highest holds.  All labelled texts are counted but those kept
    for the curve.  Without examples of both kinds every score is 0.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).alias("toxic"))
    share = min(0.5, CURVE_EXAMPLES / max(labels.count(), 1))
    for_curve = (F.xxhash64("labelled") % 1_000_000 + 1_000_000) / 2_000_000 < share
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).cast("string").alias("text"))
    texts = texts.join(broadcast_if_small(labels.withColumn("for_curve", for_curve), MOST_LABELS), "labelled")

    def hashes(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            parts = [words.ragged(found.view(np.int64), limits) for found, limits in map(word_hashes, words.blocks(array))]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int64()))

    pairs = texts.where("not for_curve").select("toxic", "text").mapInArrow(_pairs, "pair bigint").distinct()
    word = F.shiftrightunsigned("pair", 64 - WORD_BITS).alias("word")
    counted = pairs.groupBy(word).agg(F.count_if(F.expr("pair & 1 = 0")).alias("ordinary"), F.count_if(F.expr("pair & 1 = 1")).alias("toxic"))
    # Places of the table, then three for sums over all words: counts, words of each class, words.
    place = lambda at, *values: F.struct(at.cast("int").alias("at"), *[value.cast("bigint").alias(name) for name, value in zip(("ordinary", "toxic"), values, strict=True)])
    counts, size = (F.col("ordinary"), F.col("toxic")), 1 << CELL_BITS
    own = [place(F.shiftright("word", CELL_BITS * (TABLE_ROWS - 1 - row)).bitwiseAND(F.lit(size - 1)) + row * size, *counts) for row in range(TABLE_ROWS)]
    own += [place(F.lit(TABLE_ROWS * size + k), *values) for k, values in enumerate((counts, [count > 0 for count in counts], [F.lit(1)] * 2))]
    sums = counted.select(F.inline(F.array(*own))).groupBy("at").agg(*[F.sum(name).cast("float").alias(name) for name in ("ordinary", "toxic")]).toArrow()
    cells = np.zeros((TABLE_ROWS * size + 3, 2), np.float32)
    for label, name in enumerate(("ordinary", "toxic")):
        cells[sums["at"].to_numpy(), label] = sums[name].to_numpy()
    del sums
    totals, seen, known = cells[-3:].astype(float)

    examples = texts.where("for_curve").select("labelled", "toxic", F.arrow_udf(hashes, "array<bigint>")("text").alias("words")).toArrow()
    examples = examples.take(pc.sort_indices(pc.cast(examples["labelled"], pa.string())))
    found = [x.values.to_numpy().view(np.uint64) for x in examples["words"]]
    return ToxicityModel(cells[:-3].reshape(TABLE_ROWS, size, 2), int(known[0]), totals, seen, found, examples["toxic"].to_numpy() == 1)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of a word and the one before it, by class, as integers."""
    for batch in batches:
        for label in (1, 0):
            for part in words.blocks(batch.filter(pc.equal(batch["toxic"], label))["text"]):
                word, first = word_hashes(part)
                before = np.append(np.uint64(0), word[:-1])[: len(word)]
                before[first[:-1][np.diff(first) > 0]] = 0
                left = np.uint64(64 - WORD_BITS)
                pair = word >> left << left | words.mix(before) >> np.uint64(WORD_BITS + 1) << np.uint64(1) | np.uint64(label)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(pair).view(np.int64))], ["pair"])


def score_column(text, model: ToxicityModel):
    """Column ``struct<score, mean_gain>``; a null text or one without known words scores lowest."""

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            found = [model.score(part) for part in words.blocks(texts)]
            columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.zeros(0)] * 2
            yield pa.StructArray.from_arrays([pa.array(column) for column in columns], ["score", "mean_gain"])

    return F.arrow_udf(score, "struct<score: double, mean_gain: double>").asNondeterministic()(text)
