"""Language identification that weighs several pieces of evidence by Bayes' rule.

A text's byte 4-grams give each language a likelihood.  The language that the markup or record
declares, and a prior for the text's host, join it.  Host priors come from grouped sums of the
text evidence: a host leans on the addresses that share its last label (such as ``de``), and those
lean on the whole corpus, the more so the fewer texts they have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.session import broadcast_if_small

BUCKET_BITS = 14
# 4-grams overlap, so a text counts as at most this many independent ones.
MOST_EVIDENCE = 60
DECLARED_RIGHT = 0.9
PRIOR_WEIGHT = 20.0
LEAST_CONFIDENCE = 0.5
MOST_HOSTS = 100_000
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all 4-grams of bytes, and the first and end position of each text's own."""
    block = words.TextBlock(texts, lower=True)
    data = block.data.astype(np.uint32)
    n = max(0, block.size - 3)
    gram = data[:n] | data[1 : n + 1] << 8 | data[2 : n + 2] << 16 | data[3 : n + 3] << 24
    first = np.minimum(block.limits[:-1], n)
    return (gram * np.uint32(2654435761)) >> (32 - BUCKET_BITS), first, np.maximum(np.minimum(block.limits[1:] - 3, n), first)


class LanguageModel:
    """Log-probability of each 4-gram bucket in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.logs = np.log((counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * counts.shape[1]))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood of each text (row) in each language (column), scaled to ``MOST_EVIDENCE``."""
        grams, first, end = _grams(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for k, log in enumerate(self.logs):
            total = np.concatenate(([0.0], np.cumsum(log[grams])))
            out[:, k] = total[end] - total[first]
        count = end - first
        return out * (np.minimum(count, MOST_EVIDENCE) / np.maximum(count, 1))[:, None]


def fit(docs: DataFrame, text_col: str, lang_col: str) -> LanguageModel:
    """4-gram counts of all texts by the language given for them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch["lang"], lang))["text"]
                for part in words.blocks(texts):
                    grams, first, end = _grams(part)
                    inside = np.zeros(len(grams) + 1, np.int64)
                    np.add.at(inside, first, 1)
                    np.add.at(inside, end, -1)
                    found = np.bincount(grams[np.cumsum(inside[:-1]) > 0], minlength=1 << BUCKET_BITS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, found in totals.items():
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(found[some])], ["lang", "bucket", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), 1 << BUCKET_BITS))
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] = counts["n"]
    return LanguageModel(languages, table)


def _evidence(model: LanguageModel, text: Column) -> Column:
    def evidence(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        n = len(model.languages)
        for texts in arrays:
            parts = [words.ragged(model.evidence(part).reshape(-1), np.arange(len(part) + 1) * n) for part in words.blocks(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.float64()))

    return F.arrow_udf(evidence, "array<double>").asNondeterministic()(text)


def _shares(logs: Column) -> Column:
    """Probabilities from log-weights."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def host_priors(docs: DataFrame, model: LanguageModel, text: Column, host: Column) -> DataFrame:
    """``(prior_host, prior)``: log-probability of each language for a text of the host, before reading it."""
    n = len(model.languages)
    sums = lambda name="p": [F.sum(F.col(name)[k]).alias(f"s{k}") for k in range(n)]
    again = [F.sum(f"s{k}").alias(f"s{k}") for k in range(n)]
    whole = F.array(*[F.col(f"s{k}") for k in range(n)])
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
    lean = lambda own, wider: F.zip_with(own, wider, lambda a, b: (a + PRIOR_WEIGHT * b) / (total(own) + PRIOR_WEIGHT))

    read = docs.select(host.alias("prior_host"), _evidence(model, text).alias("e")).select("prior_host", _shares(F.col("e")).alias("p"))
    hosts = read.groupBy("prior_host").agg(*sums()).withColumn("suffix", F.regexp_extract("prior_host", r"[^.]*$", 0))
    hosts = hosts.checkpoint()
    suffixes = hosts.groupBy("suffix").agg(*again).select(F.col("suffix").alias("of"), whole.alias("suffix_sums"))
    corpus = hosts.agg(*again).select(whole.alias("all_sums"))
    corpus = corpus.select(F.transform("all_sums", lambda x: (x + 1) / (total(F.col("all_sums")) + n)).alias("all_shares"))
    suffixes = suffixes.crossJoin(F.broadcast(corpus)).select("of", lean(F.col("suffix_sums"), F.col("all_shares")).alias("suffix_shares"))
    joined = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of")))
    return joined.select("prior_host", F.transform(lean(whole, F.col("suffix_shares")), lambda x: F.log(x)).alias("prior"))


def with_language(docs: DataFrame, model: LanguageModel, text: Column, declared: Column, host: Column) -> DataFrame:
    """``docs`` with a column ``found_language``: ``struct<language, confidence, kept>``.

    ``kept`` is false where no language reaches a probability of one half, or the text is null or
    has fewer than four bytes and so no evidence of its own; its language is then ``und``.  A null
    or unknown declared language and a null host add nothing.  A column of the same name is replaced.
    """
    docs = docs.drop("found_language")
    if not model.languages:
        return docs.withColumn("found_language", F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept")))
    priors = broadcast_if_small(host_priors(docs, model, text, host), MOST_HOSTS)
    names = F.array(*map(F.lit, model.languages))
    wrong = (1 - DECLARED_RIGHT) / max(len(model.languages) - 1, 1)
    said = F.transform(names, lambda x: F.when(x == declared, np.log(DECLARED_RIGHT)).otherwise(np.log(max(wrong, 1e-3))))
    said = F.when(F.array_contains(names, declared), said)
    add = lambda a, b: F.coalesce(F.zip_with(a, b, lambda x, y: x + y), a)
    rows = docs.select(F.struct(*docs.columns).alias("row"), host.alias("host"), said.alias("said"), (F.length(F.encode(text, "utf-8")) > 3).alias("read"), _evidence(model, text).alias("e"))
    rows = rows.join(priors, F.col("host").eqNullSafe(F.col("prior_host")), "left")
    rows = rows.select("row", "read", _shares(add(add(F.col("e"), F.col("said")), F.col("prior"))).alias("p"))
    best = F.array_max("p")
    sure = F.coalesce(F.col("read") & (best >= LEAST_CONFIDENCE), F.lit(False))
    language = F.when(sure, F.element_at(names, F.array_position("p", best).cast("int"))).otherwise(UNKNOWN)
    return rows.select("row.*", F.struct(language.alias("language"), best.alias("confidence"), sure.alias("kept")).alias("found_language"))
