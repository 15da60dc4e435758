"""Tokenizing lines into one row per token, and counting tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import split_tokens


def tokenize(lines: DataFrame, text: str, delimiter: str, *keep: str) -> DataFrame:
    """One row per token of column ``text``: ``*keep, pos, word``.

    Tokens come from :func:`split_tokens` (trailing empty tokens dropped, an empty line giving
    one empty token); ``pos`` is the 0-based index among all tokens of the line.  Works on batch
    and streaming frames alike.
    """
    return lines.select(
        *keep, F.posexplode(split_tokens(F.col(text), delimiter)).alias("pos", "word")
    )


def with_one(tokens: DataFrame) -> DataFrame:
    """Pair every token with the count 1, the input of a keyed sum."""
    return tokens.withColumn("one", F.lit(1))


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """``word, cnt``: occurrences of each distinct token.

    Counting is combined on the map side before the shuffle, so a very frequent word costs one
    partial row per task rather than one row per occurrence.
    """
    return tokens.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))
