"""Text expressions: UTF-8 repair, line splitting, tokenizing and case mapping.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty_strings() -> Column:
    """An empty array of strings."""
    return F.array().cast(T.ArrayType(T.StringType()))


def _literal_pattern(delimiter: str) -> str:
    """A regular expression that matches ``delimiter`` literally.

    A backslash before any non-alphanumeric character makes it literal in Java patterns;
    letters and digits are never special on their own.
    """
    if len(delimiter) != 1:
        raise ValueError(f"delimiter must be one character, got {delimiter!r}")
    return delimiter if delimiter.isalnum() else "\\" + delimiter


def split_tokens(text: Column, delimiter: str) -> Column:
    """Split ``text`` at every ``delimiter`` and drop the trailing empty pieces.

    This is the split of the Java standard library with limit 0: leading and inner empty pieces
    stay, trailing ones go.  Two cases follow from it: an empty string gives ``[""]`` and a
    string of only delimiters gives ``[]``.  The delimiter is taken literally.
    """
    trimmed = F.rtrim(text, F.lit(delimiter))
    pieces = F.split(trimmed, _literal_pattern(delimiter), -1)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", empty_strings())
        .otherwise(pieces)
    )


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence by U+FFFD.

    Valid input is kept exactly; null stays null.
    """
    return F.make_valid_utf8(data.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def drop_one_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the end of ``line``."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def file_text_lines(text: Column) -> Column:
    """The lines of a file's text, before carriage returns are dropped.

    Lines end at LF; no line follows a final LF and empty content has no lines.  Apply
    :func:`drop_one_trailing_cr` to each exploded line: every line then loses one CR that stood
    before its LF or at the end of the content.
    """
    body = F.when(text.endswith("\n"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return F.when(text == "", empty_strings()).otherwise(F.split(body, "\n", -1))


def message_lines(text: Column) -> Column:
    """The lines of a message: split at LF after dropping one CR right before each LF.

    An empty message is one empty line, and a final LF is followed by one empty line.
    """
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n", -1)


def code_points(text: Column) -> Column:
    """Length of ``text`` in Unicode code points (not bytes, not UTF-16 units)."""
    return F.char_length(text)


def full_upper(text: Column) -> Column:
    """Upper-case by the Unicode default full case mapping ('ß' becomes 'SS')."""
    return F.upper(text)


def full_lower(text: Column) -> Column:
    """Lower-case by the Unicode default full case mapping (final sigma becomes 'ς')."""
    return F.lower(text)
