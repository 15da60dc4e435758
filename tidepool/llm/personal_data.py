"""Personal data in texts: fixed patterns, and a linear-chain conditional random field beside them.

The patterns find e-mail addresses, IP addresses, payment cards and international phone numbers.
The field labels every word of a text by its shape, by words near it that announce something ("phone", "Mrs",
"password") and by its neighbours' labels.  So it finds numbers, credentials, names and addresses that have no fixed form.
Lines are labelled apart from each other.  Long ones are decoded in overlapping windows, many at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidepool.llm import words

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", "account", "local_phone", "secret", "name", "address")
# Words decoded at once in one window, and those before and after that only give context.
WINDOW, MARGIN = 200, 20
# Characters of a text that are labelled at once; bounds the memory that a long text takes.
PART = 1_000_000
# Bytes of short texts that are labelled together.
BLOCK_BYTES = 300_000

# Runs of characters that may start a match are consumed whole, so that long runs take linear time.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Words that announce a kind of data in one of the next words, or belong to a street's name.
CUES = {
    "phone": "phone call ring text tel telephone mobile fax desk anrufen telefon téléphone teléfono",
    "account": "account card iban acct transfer pay konto compte cuenta",
    "secret": "password passwd passphrase secret token key api_key apikey pwd passwort contraseña",
    "person": "mr mrs ms dr prof dear herr frau monsieur madame señor señora",
    "name": "name named signed sincerely",
    "street": "street st road rd avenue ave lane drive square boulevard rue calle platz",
    "count": "order version isbn invoice ticket item no release build serial tracking part page model shipped",
}

# Labelled lines, made up for training: {label|span}.
EXAMPLES = """
my account number is {account|4402 7719 3056 1182} since spring
transfer it to {account|7741903355120846} and write back
card {account|9912004518837261} was declined twice
the {account|5500773100926418} on file is old
then {account|3081226594470013} again
pay from {account|60113320957481} or {account|880154402291734} today
he read out {account|9070645512083377}, then hung up
call me at {local_phone|555-0182} after six
ring {local_phone|(020) 555-0147} or write
our desk {local_phone|030 555 0199} is open
phone {local_phone|(415) 555-0136} for a table
text {local_phone|212-555-0173} when you land
password = {secret|"c81f04ab77e29d3350b6"} in the file
token = {secret|"4be19f7702ac5d8836e0f1a97b3c2d445a6e8f01"} was leaked
key = {secret|"99ab03fe5c7714d2e8806b3fa1c5d72e"} here
api_key: {secret|a7f3908bc2de4415f60978ab} expires soon
secret: {secret|0fd93be1772ac8465e10} then restart
token = {secret|"7d20c9e4f18b6a3357fe0192ac84d6b5"} la la
version 3. of the licence
licensed under 4.0.
see version 2.0. for terms
in 1998 the town grew to 41,000 people
chapter 12 has 30 pages
on 14 March 2011 at 10:45 they met
the score was 3-2 after 90 minutes
it costs 19.99 or 2,400 a year
room 204 on floor 2
from 1914-1918 and 1939-1945
about 1,250,000 tonnes in 2020
sections 4.2.1 and 4.2.2 apply
run 10k steps in 7 days
it took 350 ms on 64 cores
in 2019, 2020 and 2021 sales rose
the 21st and 22nd floors
item no. 7 costs 5 euros
flight LH400 leaves at 9:05
ISO 9001 and A4 paper
password = {secret|bluelampriver} in the old file
the password: {secret|mountaincopperlily} still works
passphrase: {secret|quietharbourstone}
token={secret|QwkLmZrTyPbnVx} was printed
secret = {secret|"velvetorchardnine"} there
pwd={secret|tr0mbone!sky}
the password must be changed every month
your password is required to log in
a secret garden behind the house
the key to the door was lost
each token is a word of the text
the secret: work hard and rest
please ask Mr {name|Harlan Whitcombe} about it
we met Mrs {name|Oduya} in the hall
Dr. {name|Lena Marquardt} will see you now
my name is {name|Tobias Fenwick} and I live here
name: {name|Priya Raman}
Dear {name|Margit Solberg}, thank you for the letter
signed, {name|Joel Castellan}
Herr {name|Ruprecht} und Frau {name|Anneliese Vogt} kommen
Madame {name|Claire Dubreuil} est ici
the name of the town is old
The Old Town Hall was built by the river
On Monday the Prime Minister spoke in Paris
Dear friends, we are glad to write
in the name of the law
she lives at {address|48 Larkspur Street} near the park
send it to {address|1207 Old Mill Road}, please
our office is at {address|9 Juniper Lane} now
he moved to {address|315 Copperfield Avenue} in May
{address|22 rue Lamartine} est fermée
the street was empty at 9
the road to the north is 40 miles long
Main Street was closed for 3 days
order 20240318775501 shipped today
order number 11830042977 has arrived
invoice 4400192837465 was paid
ISBN 9780306406157 is out of print
isbn 978-0-306-40615-7 in hard cover
version 10.15.7 build 19123456 is current
tracking 883014572290 is on its way
ticket 555-0190 was closed
serial 77120938841256 is on the back
part 4471209338 fits this model
call me when you can
The Quick Brown Fox Jumps Over Lazy Dogs And Runs Away From All Of Them Again
Of Of Of Of Of Of Of Of Of Of Of Of Of Of Of Of Of Of Of Of
Near. Near. Near. Near. Near. Near. Near. Near. Near. Near. Near. Near.
St St St St St St St St St St St St St St
Annual Report Of The Board Of Trade And Industry For All Members
pay for the room in cash
the card was lost on the way
""".strip().split("\n")
_SPAN = re.compile(r"\{(\w+)\|([^}]*)\}")


def _table(of: str) -> np.ndarray:
    return np.isin(np.arange(256), list(of.encode()))


_DIGITS, _LOWERS, _UPPERS = _table("0123456789"), _table("abcdefghijklmnopqrstuvwxyz"), _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LATER = np.arange(256) >= 128  # bytes of letters outside ASCII, for the most part
_HEX, _QUOTES, _ENDS = _table("0123456789abcdef"), _table("\"'"), _table("\"'.,;:!?*#$%&")


def _hashes(texts: list[str]) -> np.ndarray:
    block = words.TextBlock(pa.array(texts), lower=True)
    return block.hashes(block.limits[:-1], block.limits[1:])


class Words:
    """The words of a block of texts: their spans in bytes without marks around them, lines, and features (one row each).

    A word ends at white space or after ``=``.
    """

    def __init__(self, texts: pa.Array):
        block = words.TextBlock(texts)
        data = block.data
        self.lower = words.TextBlock(texts, lower=True)
        starts, ends, _ = block.words()
        cuts = np.flatnonzero(data[: block.size] == 61) + 1
        begins = np.minimum(np.searchsorted(starts, cuts), len(starts) - 1)
        cuts = cuts[~np.isin(data[cuts], list(words.WHITE_SPACE)) & (starts[begins] != cuts) & (cuts < block.size)] if len(starts) else cuts
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
        self.block, self.n = block, len(starts)
        self.text = np.searchsorted(block.limits, starts, "right") - 1
        self.line = np.searchsorted(np.flatnonzero(data == 10), starts) + self.text
        announced = np.isin(data[ends - 1], [58, 61])
        quoted = _QUOTES[data[starts]]
        for _ in range(3):
            ends = ends - (_ENDS[data[ends - 1]] & (ends - starts > 1))
        for _ in range(2):
            starts = starts + (_QUOTES[data[starts]] & (ends - starts > 1))
        self.starts, self.ends = starts, ends
        self.features = self._features(announced, quoted)

    def _counts(self, *tables: np.ndarray) -> list[np.ndarray]:
        """How many bytes of each word are in each table; two tables share a running sum."""
        out = []
        for one, two in zip(tables[::2], tables[1::2], strict=True):
            weights = one.astype(np.int64) + (two.astype(np.int64) << 32)
            total = np.concatenate(([0], np.cumsum(weights[self.block.data])))
            both = total[self.ends] - total[self.starts]
            out += [both & 0xFFFFFFFF, both >> 32]
        return out

    def _near(self, values: np.ndarray, step: int) -> np.ndarray:
        """The value of the word ``step`` places on in the same line; 0 beyond its ends."""
        out = np.zeros_like(values)
        here, there = (slice(None, -step), slice(step, None)) if step > 0 else (slice(-step, None), slice(None, step))
        out[here] = np.where(self.line[here] == self.line[there], values[there], 0)
        return out

    def _features(self, announced: np.ndarray, quoted: np.ndarray) -> np.ndarray:
        size = self.ends - self.starts
        data, near = self.block.data, self._near
        digits, hexes, uppers, later, hyphens, brackets, dots, colons = self._counts(_DIGITS, _HEX, _UPPERS, _LATER, *map(_table, ("-", "()", ".", ",:")))
        lowers, _ = self._counts(_LOWERS, _ENDS)
        letters = lowers + uppers + later
        name = _UPPERS[data[self.starts]] & (uppers < 3) & (lowers + later > 0) & (digits == 0)
        hexadecimal = (hexes == size) & (size >= 16)
        some = digits > 0
        # Cues are short, so the hashes of long words are not needed.
        hashes = self.lower.hashes(self.starts, np.minimum(self.ends, self.starts + 32))
        cue = {kind: np.isin(hashes, _hashes(of.split())) for kind, of in CUES.items()}
        is_named = cue["person"] | cue["name"]
        before = lambda of: near(of, -1) | near(of, -2) | near(of, -3)
        secret = near(announced, -1) & (near(cue["secret"], -1) | near(cue["secret"], -2))
        columns = (
            np.ones(self.n, bool), digits == size, digits == 0, some & (digits <= 2), digits == 3, digits == 4, (digits >= 5) & (digits <= 7), (digits >= 8) & (digits <= 11), digits >= 12,
            some & (hyphens > 0), some & (brackets > 0), some & (dots > 0), some & (colons > 0), some & (letters > 0), some & (letters > 0) & hexadecimal, some & (size >= 16),
            (digits == 7) & (hyphens == 1) & (size == 8), (brackets == 2) & (digits == size - 2) & some, (digits == 4) & (near(some, -1) | near(some, 1)), near(some, -1), near(some, 1),
            quoted & some, some & near(announced, -1), secret, secret & some, secret & (size >= 8), name, name & near(name, -1), name & near(name, 1),
            name & near(cue["person"], -1), name & near(cue["person"], -2) & near(name, -1), name & near(is_named, -1), name & near(cue["name"], -2), name & near(cue["name"], -3) & near(name, -1),
            some & before(cue["phone"]), some & before(cue["account"]), some & before(cue["count"]), (digits >= 8) & before(cue["count"]),
            cue["street"], cue["street"] & near(name, -1), cue["street"] & near(name, 1) & near(some, -1), name & near(cue["street"], 1), name & near(cue["street"], 2) & near(name, 1),
            some & near(name, 1) & near(cue["street"], 2), some & near(name, 1) & near(name, 2) & near(cue["street"], 3), some & near(cue["street"], 1) & near(name, 2), name & near(cue["street"], -1) & near(some, -2),
        )
        return np.stack(columns)


def _padded(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(run) for run in runs])
    out = np.zeros((len(runs), sizes.max(), runs[0].shape[1]))
    for k, run in enumerate(runs):
        out[k, : len(run)] = run
    return out, sizes


class Field:
    """Weights of a linear-chain conditional random field, fitted to labelled lines."""

    def __init__(self, examples: list[str] = EXAMPLES, turns: int = 400, rate: float = 0.3, decay: float = 0.002):
        texts, marks = [], []
        for line in examples:
            text, own, at = "", [], 0
            for found in _SPAN.finditer(line):
                text += line[at : found.start()]
                own.append((len(text.encode()), len((text + found[2]).encode()), LABELS.index(found[1])))
                text, at = text + found[2], found.end()
            texts.append(text + line[at:])
            marks.append(own)
        found = Words(pa.array(texts))
        first = found.block.limits[found.text]
        spans = zip((found.starts - first).tolist(), (found.ends - first).tolist(), found.text.tolist(), strict=True)
        label = np.array([next((c for a, b, c in marks[k] if a < end and start < b), 0) for start, end, k in spans])
        limits = np.searchsorted(found.text, np.arange(len(texts) + 1))
        runs = [found.features[:, a:b].T for a, b in zip(limits, limits[1:], strict=False)]
        labels = [label[a:b] for a, b in zip(limits, limits[1:], strict=False)]
        features, sizes = _padded(runs)
        n, steps, width = features.shape
        count = len(LABELS)
        gold = np.zeros((n, steps, count))
        for k, run in enumerate(labels):
            gold[k, np.arange(len(run)), run] = 1
        self.emit, self.move = np.zeros((width, count)), np.zeros((count, count))
        inside = np.arange(steps) < sizes[:, None]
        seen_moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
        for _ in range(turns):
            one, two = self._expected(features, inside)
            self.emit += rate * (np.einsum("ntf,ntc->fc", features, gold - one) / n**0.5 - decay * self.emit)
            self.move += rate * ((seen_moves - two) / n**0.5 - decay * self.move)

    def _expected(self, features: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label and label-pair probabilities by the forward-backward sums."""
        score = features @ self.emit
        ahead, back = [score[:, 0]], [np.zeros_like(score[:, 0])]
        log_sum = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        for t in range(1, score.shape[1]):
            new = log_sum(ahead[-1][:, :, None] + self.move, 1) + score[:, t]
            ahead.append(np.where(inside[:, t, None], new, ahead[-1]))
        total = log_sum(ahead[-1], 1)
        for t in range(score.shape[1] - 1, 0, -1):
            new = log_sum(self.move + (score[:, t] + back[0])[:, None, :], 2)
            back.insert(0, np.where(inside[:, t, None], new, back[0]))
        one = np.stack([np.exp(a + b - total[:, None]) for a, b in zip(ahead, back, strict=True)], 1) * inside[:, :, None]
        two = np.zeros_like(self.move)
        for t in range(1, score.shape[1]):
            pair = ahead[t - 1][:, :, None] + self.move + (score[:, t] + back[t])[:, None, :] - total[:, None, None]
            two += (np.exp(pair) * inside[:, t, None, None]).sum(0)
        return one, two

    def _scores(self, features: np.ndarray) -> np.ndarray:
        """Each label's score for each word, some words at a time."""
        emit = self.emit.T.astype(np.float32)
        return np.concatenate([emit @ features[:, k : k + 20_000].astype(np.float32) for k in range(0, features.shape[1], 20_000)], 1)

    def decode(self, found: Words) -> np.ndarray:
        """The likeliest label of each word (Viterbi), in overlapping windows that are decoded together."""
        if not found.n:
            return np.zeros(0, int)
        at = np.arange(0, found.n, WINDOW) + np.arange(-MARGIN, WINDOW + MARGIN)[:, None]
        inside = (at >= 0) & (at < found.n)
        at = at.clip(0, found.n - 1)
        score = self._scores(found.features)[:, at]  # label, place in the window, window
        # Labels depend on the one before in the same line only.
        linked = inside[1:] & inside[:-1] & (found.line[at[1:]] == found.line[at[:-1]])
        move = self.move.astype(np.float32)[:, :, None]
        best, came = score[:, 0], []
        for t in range(1, len(at)):
            paths = best[:, None] + move * linked[t - 1]
            came.append(paths.argmax(0).astype(np.int8))
            best = paths.max(0) + score[:, t]
        labels = np.zeros(at.shape, int)
        labels[-1] = best.argmax(0)
        for t in range(len(at) - 1, 0, -1):
            labels[t - 1] = came[t - 1][labels[t], np.arange(at.shape[1])]
        return labels[MARGIN : MARGIN + WINDOW].T.reshape(-1)[: found.n]


def _luhn(digits: str) -> bool:
    doubled = [int(c) * 2 for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Matches of the fixed patterns, by start and then kind."""
    out = []
    if "@" in text:
        out += [(*m.span(), "email") for m in EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        out += [(*m.span(), "ip") for m in IP.finditer(text) if m[1] and all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                out.append((*m.span(), "card"))
        if "+" in text:
            out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(out, key=lambda x: (x[0], KINDS.index(x[2])))


def parts(text: str, size: int = PART) -> Iterator[tuple[int, str]]:
    """Parts of a long text and where they start; they end after a line if they hold one, else after a word."""
    at = 0
    while len(text) - at > size:
        end = text.rfind("\n", at, at + size) + 1 or text.rfind(" ", at, at + size) + 1 or at + size
        yield at, text[at:end]
        at = end
    yield at, text[at:]


def find(texts: list[str], field: Field) -> list[tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]]:
    """For each text the spans of the patterns, and those that the field adds beside them."""
    fixed = [pattern_spans(text) for text in texts]
    pieces = [(k, at, part) for k, text in enumerate(texts) for at, part in parts(text)]
    added: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    # Texts come in blocks of bounded size; only a long text has several parts, and these go one by one.
    step = len(pieces) if len(pieces) == len(texts) else 1
    for k in range(0, len(pieces), max(1, step)):
        some = pieces[k : k + step]
        for (owner, at, _), new in zip(some, _labelled([part for _, _, part in some], field), strict=True):
            added[owner] += [(at + a, at + b, kind) for a, b, kind in new]
    return [(own, [x for x in new if not any(a < x[1] and x[0] < b for a, b, _ in own)]) for own, new in zip(fixed, added, strict=True)]


def _labelled(texts: list[str], field: Field) -> list[list[tuple[int, int, str]]]:
    """The spans that the field labels in each text."""
    found = Words(pa.array(texts, pa.string()))
    labels = field.decode(found)
    added: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    rows = np.flatnonzero(labels)
    if len(rows):
        # Neighbours in a line with the same label are one span; bytes that begin a character give its code points.
        joined = (np.diff(rows) == 1) & (np.diff(labels[rows]) == 0) & (np.diff(found.line[rows]) == 0)
        first, last = rows[np.concatenate(([True], ~joined))], rows[np.concatenate((~joined, [True]))]
        points = np.concatenate(([0], np.cumsum((found.block.data & 0xC0) != 0x80)))
        zero = points[found.block.limits[found.text[first]]]
        spans = points[found.starts[first]] - zero, points[found.ends[last]] - zero
        for k, a, b, label in zip(found.text[first].tolist(), *(x.tolist() for x in spans), labels[first].tolist(), strict=True):
            added[k].append((a, b, LABELS[label]))
    return added


def spans_column(text, field: Field):
    """Column ``struct<fixed, added>`` of arrays ``struct<start, end, kind>`` in code points.

    ``fixed`` holds the patterns' matches, ``added`` those of the field that overlap none of them.
    A null or empty text has none.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def spans(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            found = [x for part in words.blocks(texts, BLOCK_BYTES) for x in find(part.fill_null("").to_pylist(), field)]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), x, strict=True)) for x in row[side]] for row in found], span) for side in (0, 1)]
            yield pa.StructArray.from_arrays(columns, ["fixed", "added"])

    item = "array<struct<start: int, end: int, kind: string>>"
    return F.arrow_udf(spans, f"struct<fixed: {item}, added: {item}>").asNondeterministic()(text)


def masked_column(text, spans):
    """``text`` with each span of ``array<struct<start, end, kind>>`` replaced by ``<kind>``.

    Of spans that overlap the one that starts first is replaced, and what the others reach beyond it.
    A null text stays null.
    """
    ordered = F.array_sort(spans)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done, span):
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["end"] > done["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["out"], gap, mark).alias("out"))

    done = F.aggregate(ordered, start, step)
    return F.when(F.size(ordered) == 0, text).otherwise(F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
