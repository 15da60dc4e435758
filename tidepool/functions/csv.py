"""Parsing delimited ad-event lines with a fixed five-column layout.

A line has exactly five comma-separated fields: ``eventTime, eventId, eventType, infoKey,
infoValue``.  A field that starts with a double quote runs to its closing quote, with ``""``
standing for one quote; other fields run to the next comma.  An empty field is null, the two
numbers must be decimal integers that fit 64 bits, and text is kept as is.  Any other line,
including a header, is malformed.  The check is one anchored regular expression evaluated on
the JVM; nothing about the layout is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLUMNS = ["eventTime", "eventId", "eventType", "infoKey", "infoValue"]
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*|)'
LINE_PATTERN = r"\A" + ",".join([_FIELD] * len(COLUMNS)) + r"\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text != "", text)


def parse_line(line: Column) -> Column:
    """Struct ``ok, eventTime, eventId, eventType, infoKey, infoValue`` for one line."""
    shaped = line.rlike(LINE_PATTERN)
    fields = [_unquote(F.regexp_extract(line, LINE_PATTERN, i + 1)) for i in range(len(COLUMNS))]
    numbers = [F.when(f.rlike(_INTEGER), f.try_cast("bigint")) for f in fields[:2]]
    numbers_ok = F.lit(True)
    for field, number in zip(fields[:2], numbers):
        numbers_ok = numbers_ok & (field.isNull() | number.isNotNull())
    ok = F.coalesce(shaped & numbers_ok, F.lit(False))
    values = numbers + fields[2:]
    return F.struct(
        ok.alias("ok"),
        *[F.when(ok, v).alias(name) for v, name in zip(values, COLUMNS)],
    )
