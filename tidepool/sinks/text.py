"""Writing results as tables or as labelled text lines.

A labelled line is what a console printer would show for a record, ``label> (word,2)``; here
the lines are written as text files by the executors instead of being printed on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled(text: Column, label: str | None) -> Column:
    """``label> text``, or ``text`` alone when there is no label."""
    if not label:
        return text
    return F.concat(F.lit(f"{label}> "), text)


def pair_text(first: Column, second: Column) -> Column:
    """A pair as ``(first,second)``, with both parts written unchanged (no quoting)."""
    return F.concat(F.lit("("), first, F.lit(","), second.cast("string"), F.lit(")"))


def write_table(df: DataFrame, out: str) -> None:
    """Write ``df`` as a Parquet table at ``out`` (a new folder)."""
    df.write.parquet(out)


def write_lines(df: DataFrame, text: str, out: str) -> None:
    """Write the string column ``text`` of ``df`` as text files at ``out``, one line per row."""
    df.select(F.col(text).alias("value")).write.text(out)
