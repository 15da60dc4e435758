"""Quality rules whose limits adapt to each language and source.

Every text is measured once.  Mergeable quantile sketches (KLL) of each measure are built per
language and source and merged into one per language and one for all.  A measure's limit is read
from the sketch of the text's own group, or of the next wider one while the group is small.  The
limits are joined to the texts and decide which stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.work import stored
from tidepool.session import broadcast_if_small, new_work_dir

WINDOW = 5
MEASURES = ("symbol_share", "repeat_share", "duplicate_line_share", "mean_word_length")
LEAST_GROUP = 200
MOST_GROUPS = 100_000
# How far a measure may lie above its group's median: this many times the distance from the
# median to the upper quantile, and never less than the slack given for the measure.
UPPER_QUANTILE = 0.75
SPREAD = 4.0
SLACK = {"symbol_share": 0.05, "repeat_share": 0.15, "duplicate_line_share": 0.25, "mean_word_length": 4.0}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks each key that occurs more than once."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """Words, their code points, symbols, repeated lines, words in repeated windows and lines with words, per text."""
    block = words.TextBlock(texts)
    starts, ends, first = block.words()
    n_words = np.diff(first)
    text = np.repeat(np.arange(block.n), n_words)
    body = block.data[: block.size]
    space = np.zeros(256, bool)
    space[list(words.WHITE_SPACE)] = True
    chars = block.count(((body & 0xC0) != 0x80) & ~space[body])

    line_starts, line_ends, line_text = block.lines()
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = line_text[filled]
    keys = words.mix(block.hashes(line_starts[filled], line_ends[filled]) + words.mix(line_text.astype(np.uint64)))
    lines = np.bincount(line_text, minlength=block.n)
    _, at = np.unique(keys, return_index=True)
    duplicate_lines = lines - np.bincount(line_text[at], minlength=block.n)

    covered = np.zeros(len(starts), bool)
    windows = words.runs(block.hashes(starts, ends), WINDOW)
    if len(windows):
        whole = text[: len(windows)] == text[WINDOW - 1 :]
        index = np.flatnonzero(whole)
        again = index[_repeats(words.mix(windows[index] + words.mix(text[index].astype(np.uint64))))]
        for k in range(WINDOW):
            covered[again + k] = True
    return [n_words, chars, block.count(_SYMBOL[body]), duplicate_lines, np.bincount(text[covered], minlength=block.n), lines]


def _counts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in arrays:
        parts = [text_counts(part) for part in words.blocks(texts)]
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else [[]] * len(_COUNTS)
        yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(_COUNTS))


def measure(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``(id, lang, source)`` and the counts and shares of each text; other columns are left out."""
    count = F.arrow_udf(_counts, "struct<" + ", ".join(f"{name}: bigint" for name in _COUNTS) + ">")
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
        F.col(source_col).cast("string").alias("source"), count(F.col(text_col).cast("string")).alias("c"),
    ).select("id", "lang", "source", "c.*")
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return rows.withColumns({
        "symbol_share": per("n_symbols", "word_chars"),
        "repeat_share": per("n_repeat_words", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "mean_word_length": per("word_chars", "n_words"),
    })


def _limits(sketches: DataFrame, prefix: str, keys: list[str]) -> DataFrame:
    """The group's size and the limit of each measure, read from its sketches."""
    columns = [F.col("size").alias(f"{prefix}_size")]
    for name in MEASURES:
        middle = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
        upper = F.kll_sketch_get_quantile_double(name, F.lit(UPPER_QUANTILE))
        columns.append((middle + F.greatest(SPREAD * (upper - middle), F.lit(SLACK[name]))).alias(f"{prefix}_{name}"))
    return sketches.select(*keys, *columns)


def adaptive_quality(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` per row.

    ``base_failed`` marks texts under 10 words or with over 20% of their words in repeated
    5-word windows.  Of the others, those beyond a limit of their group are not kept.  A null text
    has no words.  Null languages and sources form groups of their own.  Repeated rows are judged
    each on their own.
    """
    folder = new_work_dir(docs.sparkSession, "quality")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = stored(measure(docs, id_col, text_col, lang_col, source_col).withColumn("base_failed", failed), folder, "measures")

    sketches = [F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]
    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    groups = rows.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("size"), *sketches)
    groups = stored(groups, folder, "sketches")
    langs = groups.groupBy("lang").agg(F.sum("size").alias("size"), *merged)
    everything = groups.agg(F.sum("size").alias("size"), *merged)
    same = lambda a, b, keys: [F.col(f"{a}.{key}").eqNullSafe(F.col(f"{b}.{key}")) for key in keys]
    limits = _limits(groups, "own", ["lang", "source"]).alias("g").join(_limits(langs, "lang", ["lang"]).alias("l"), same("g", "l", ["lang"]))
    limits = limits.crossJoin(F.broadcast(_limits(everything, "all", [])))
    chosen = [
        F.when(F.col("own_size") >= LEAST_GROUP, F.col(f"own_{name}"))
        .when(F.col("lang_size") >= LEAST_GROUP, F.col(f"lang_{name}"))
        .otherwise(F.col(f"all_{name}")).alias(f"most_{name}")
        for name in MEASURES
    ]
    limits = broadcast_if_small(limits.select("g.lang", "g.source", *chosen), MOST_GROUPS)
    judged = rows.alias("r").join(limits.alias("m"), same("r", "m", ["lang", "source"]), "left")
    beyond = F.lit(False)
    for name in MEASURES:
        beyond = beyond | (F.col(name) > F.col(f"most_{name}"))
    kept = ~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False))
    return judged.select("id", *_COUNTS[:5], "base_failed", kept.alias("kept"))
