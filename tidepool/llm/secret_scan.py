"""Secrets in texts, found with built-in column functions only.

Three kinds have a fixed form: a password, token or key that is assigned a value, an access key id and
a long hexadecimal run.  Other secrets are random strings, so every long string of letters and digits
is scored by its Shannon entropy.  A window slides over the string; each step changes the counts of
the character that enters and of the one that leaves, and only their terms of the entropy change.  The
most random window decides, against a limit for the character class that the string is made of.
Strings that look random but are no secrets, such as UUIDs and alphabets, are on an allow list.

Positions are code points.  Spark has no function for the positions of matches, so the texts between
them are found too, and the lengths of both are summed up.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex", "random"]
# Per kind of fixed form: pattern, group that holds the secret, least length of that group.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
CANDIDATES = r"(?<![A-Za-z0-9+/_=-]|base64,)[A-Za-z0-9+/_=-]{%d,}" % WINDOW
# Character classes, narrowest first, with the bits a character that the most random window must reach.
CLASSES = [
    (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.0),
    (r"^[0-9a-z]+=*$|^[0-9A-Z]+=*$", 3.4),
    (r"^[0-9A-Za-z]+=*$", 3.6),
    (r"", 3.9),
]
# A secret mixes letters and digits.
MIXED = r"[0-9][^0-9]*[A-Za-z]+[^0-9]*[0-9]|[A-Za-z][^A-Za-z]*[0-9]+[^A-Za-z]*[A-Za-z]"
ALLOWED = [
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefghij|0123456789|example|placeholder|changeme",
    r"^[A-Za-z]+([-_/=+]?[A-Za-z]{3,})*[-_/=+]?[0-9]{0,8}$",
    r"^([-_/=+]*([A-Za-z]{2,}|[0-9]+)[-_/=+]+)+([A-Za-z]{2,}|[0-9]+)?$",
]
_PIECE = 500


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _running_sums(sizes: Column) -> Column:
    """The sum up to each item.  Long arrays are summed in pieces, as each step copies what it has so far."""

    def sums(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size)))

    def joined(pieces: Column) -> Column:
        totals = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0).cast("bigint"), lambda total, size: total + size))
        starts = F.slice(sums(totals, F.lit(0).cast("bigint")), 1, F.size(pieces))
        return F.flatten(F.zip_with(pieces, starts, lambda piece, start: F.slice(sums(piece, start), 2, _PIECE)))

    last = F.floor((F.greatest(F.size(sizes), F.lit(1)) - 1) / _PIECE).cast("int")
    return _let(F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(sizes, k * _PIECE + 1, _PIECE)), joined)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start: bigint, end: bigint, kind: string, secret: string>>")


def matches(text: Column, pattern: str, group: int, kind: str) -> Column:
    """Every match as ``start, end, kind`` and ``secret``, the text of ``group``, leftmost first without overlap."""
    length = lambda part: F.char_length(part).cast("bigint")

    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = _running_sums(F.zip_with(between, found, lambda gap, match: length(gap) + length(match)))
        secrets = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        spans = F.arrays_zip(found.alias("found"), ends.alias("end"), secrets.alias("secret"))
        return F.transform(spans, lambda s: F.struct((s.end - length(s.found)).alias("start"), s.end.alias("end"), F.lit(kind).alias("kind"), s.secret.alias("secret")))

    return F.when(text.rlike(pattern), _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(_no_spans())


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """Bits a character in the most random window of ``width`` characters; 0 for shorter strings.

    With ``c`` the counts of a window's characters, its entropy is ``log2(width) - sum(c * log2(c)) / width``.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(width + 2)])
    count = lambda window, character: F.length(window) - F.length(F.replace(window, character, F.lit("")))

    def enter(state: Column, character: Column) -> Column:
        grown = _let(count(state.window, character), lambda c: terms[c + 1] - terms[c])
        return F.struct(F.concat(state.window, character).alias("window"), (state.total + grown).alias("total"), state.least.alias("least"))

    def leave(state: Column) -> Column:
        first = F.substring(state.window, 1, 1)
        total = _let(count(state.window, first), lambda c: state.total + terms[c - 1] - terms[c])
        window = F.substring(state.window, 2, width)
        return _let(total, lambda t: F.struct(window.alias("window"), t.alias("total"), F.least(state.least, t).alias("least")))

    def step(state: Column, character: Column) -> Column:
        full = lambda s: F.length(s.window) > width
        now = _let(enter(state, character), lambda s: F.when(full(s), leave(s)).otherwise(s))
        first_full = lambda s: F.struct(s.window.alias("window"), s.total.alias("total"), F.when(F.length(s.window) == width, F.least(s.least, s.total)).otherwise(s.least).alias("least"))
        return _let(now, first_full)

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(math.inf).alias("least"))
    least = F.aggregate(F.split(string, ""), start, step, lambda state: state.least)
    return F.when(F.length(string) >= width, math.log2(width) - least / width).otherwise(0.0)


def _is_random(string: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= string.rlike(pattern)
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(string.rlike(pattern), bits).otherwise(limit)
    return F.when(string.rlike(MIXED) & ~allowed, window_entropy(string) >= limit).otherwise(False)


def secrets_column(text: Column) -> Column:
    """``fixed`` and ``added``: arrays of ``start, end, kind, secret``.

    ``fixed`` holds the kinds of fixed form, which may overlap each other.  ``added`` holds random
    strings that no fixed span touches.  Both are empty for a null or empty text.
    """
    text = F.coalesce(text, F.lit(""))

    def form(kind: str) -> Column:
        pattern, group, least = FORMS[kind]
        return F.filter(matches(text, pattern, group, kind), lambda s: F.length(s.secret) >= least)

    def with_random(fixed: Column) -> Column:
        apart = lambda s: ~F.exists(fixed, lambda own: (own.start < s.end) & (s.start < own.end))
        added = F.filter(matches(text, CANDIDATES, 0, "random"), lambda s: apart(s) & _is_random(s.secret))
        return F.struct(fixed.alias("fixed"), added.alias("added"))

    return _let(F.concat(*map(form, FORMS)), with_random)
