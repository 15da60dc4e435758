"""Phrases whose words keep company more often than chance, counted with weighted acyclic automata.

A window is the language of a text followed by up to five neighbouring words.  Each task deals the
windows of its texts to prefix ranges and builds a count transducer for each, layer by layer: a path is
a phrase, its weight the number of windows that start with it, and states with equal continuations are
shared.  Borders are the same everywhere, so transducers of one prefix range meet in one task, which
unites them and sums their weights.  Borders follow a sample of windows and fall inside the
windows of a frequent word where needed.  They only balance the work: a phrase that lies across a border
is counted on both sides and added up.

Pairs are counted first.  A longer phrase is counted only where all its pairs are frequent, as it can't
be frequent otherwise.  Frequent pairs are marked in a table of fixed size; a wrong mark costs time and
no result.  At last every phrase asks for the counts of its parts.  Questions are sorted into the same
prefix ranges and composed with the transducer of frequent phrases there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.work import stored
from tidepool.session import new_work_dir

MOST_WORDS = 5
NO_LANGUAGE = "und"
# Words whose windows a task counts at a time.
TASK_WINDOWS = 2_000_000
# Windows whose prefix range is looked up at a time.
RANGED_WINDOWS = 250_000
# Texts that the borders of prefix ranges are taken from, as an expected number.
MOST_SAMPLED = 2_000
# Marks for frequent pairs, in bits.
MARK_BITS = 26
# Places of windows in their order: bits of the language, then of each of the first three words.
LANGUAGE_BITS, WORD_BITS = 10, 18
# Parts of a language that are ranked on their own first.
RANKED_PARTS = 100
_BREAKS = np.arange(256, dtype=np.uint8)
_BREAKS[list(b".,;:!?\x0b\x0c\r")] = 10

Layer = tuple[np.ndarray, np.ndarray, np.ndarray]  # parent, symbol and weight of each arc, in order


class Pieces:
    """Word hashes of a block of texts, with the language and the number of words left in the piece."""

    def __init__(self, texts: pa.Array, languages: pa.Array, longest: int):
        self.block = words.TextBlock(texts, lower=True)
        self.block.data = _BREAKS[self.block.data]
        self.starts, self.ends, first = self.block.words()
        self.words = self.block.hashes(self.starts, self.ends)
        names = words.TextBlock(pc.fill_null(languages, NO_LANGUAGE))
        self.languages = np.repeat(names.hashes(names.limits[:-1], names.limits[1:]), np.diff(first))
        pieces = np.cumsum(self.block.data == 10)[self.starts] + np.repeat(np.arange(self.block.n), np.diff(first))
        self.follows = np.zeros(len(self.words), bool)
        self.follows[:-1] = pieces[1:] == pieces[:-1]
        self.room = room(self.follows, longest)

    def pairs(self) -> np.ndarray:
        return pair_hashes(self.languages[:-1], self.words[:-1], self.words[1:])


def room(follows: np.ndarray, longest: int) -> np.ndarray:
    """Words of the window at each word: one, and more as long as the next word follows."""
    n = len(follows)
    out, going, padded = np.ones(n, np.int8), follows.copy(), np.concatenate((follows, np.zeros(longest, bool)))
    for k in range(1, longest):
        out += going
        going &= padded[k : k + n]
    return out


def in_long_windows(room_: np.ndarray) -> np.ndarray:
    """Whether each word is in a window of three words or more; these windows stay whole without the other words."""
    long = np.concatenate((np.zeros(2, bool), room_ > 2))
    return long[2:] | long[1:-1] | long[:-2]


def pair_hashes(language: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return words.mix(words.mix(words.mix(language) + first) + second)


def places(symbols: list[np.ndarray]) -> np.ndarray:
    """Where windows stand among all, as numbers: equal beginnings stand together."""
    out, left = symbols[0] >> np.uint64(64 - LANGUAGE_BITS) << np.uint64(64 - LANGUAGE_BITS), 64 - LANGUAGE_BITS
    for symbol in symbols[1:4]:
        left -= WORD_BITS
        out = out | symbol >> np.uint64(64 - WORD_BITS) << np.uint64(left)
    return out


def ranges(symbols: list[np.ndarray], borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last prefix range that holds windows with these beginnings."""
    low = places(symbols)
    rest = np.uint64((1 << (64 - LANGUAGE_BITS - WORD_BITS * min(3, len(symbols) - 1))) - 1)
    return np.searchsorted(borders, low, "right"), np.searchsorted(borders, low | rest, "right")


# ------------------------------------------------------------------ transducers


def _grouped(parent: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First arc and number of arcs of each of ``n`` states."""
    limits = np.searchsorted(parent, np.arange(n + 1))
    return limits[:-1], np.diff(limits)


def _members(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start`` to ``start + size`` of each group, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def packed(layers: list[Layer]) -> bytes:
    """A transducer as bytes, with states shared that have the same continuations."""
    alphabet = np.unique(np.concatenate([symbol for _, symbol, _ in layers]))
    arrays, state = [], np.zeros(len(layers[-1][1]), np.int64)
    for k in range(len(layers) - 1, -1, -1):
        parent, symbol, weight = layers[k]
        n = len(layers[k - 1][1]) if k else 1
        starts, sizes = _grouped(parent, n)
        mark = words.mix(symbol + words.mix(weight.astype(np.uint64) + words.mix(state.astype(np.uint64))))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(mark, dtype=np.uint64)))
        _, kept, states = np.unique(sums[starts + sizes] - sums[starts], return_index=True, return_inverse=True)
        arcs = _members(starts[kept], sizes[kept])
        arrays = [sizes[kept], np.searchsorted(alphabet, symbol[arcs]), weight[arcs], state[arcs], *arrays]
        state = states
    parts = []
    for array in [alphabet, *arrays]:
        array = array.astype(np.min_scalar_type(int(array.max(initial=0))))
        parts += [np.array([len(array), array.itemsize], "<u4").tobytes(), array.tobytes()]
    return b"".join(parts)


def unpacked(data: bytes) -> list[Layer]:
    """The paths of a packed transducer as a tree."""
    arrays, at = [], 0
    while at < len(data):
        n, size = np.frombuffer(data, "<u4", 2, at).tolist()
        arrays.append(np.frombuffer(data, f"<u{size}", n, at + 8).astype(np.uint64 if not arrays else np.int64))
        at += 8 + n * size
    alphabet, layers, states = arrays[0], [], np.zeros(1, np.int64)
    for k in range(1, len(arrays), 4):
        sizes, symbol, weight, state = arrays[k : k + 4]
        starts = np.cumsum(sizes) - sizes
        arcs = _members(starts[states], sizes[states])
        layers.append((np.repeat(np.arange(len(states)), sizes[states]), alphabet[symbol[arcs]], weight[arcs]))
        states = state[arcs]
    return layers


def united(transducers: list[list[Layer]]) -> list[Layer]:
    """One transducer with the paths of all and the sums of their weights."""
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    depth = max(map(len, transducers))
    transducers = [layers + [none] * (depth - len(layers)) for layers in transducers]
    layers, roots = [], [np.zeros(1, np.int64) for _ in transducers]
    for k in range(depth):
        parent = np.concatenate([own[layers_[k][0]] for own, layers_ in zip(roots, transducers, strict=True)])
        symbol = np.concatenate([layers_[k][1] for layers_ in transducers])
        weight = np.concatenate([layers_[k][2] for layers_ in transducers])
        order = np.lexsort((symbol, parent))
        parent, symbol = parent[order], symbol[order]
        new = np.ones(len(order), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (symbol[1:] != symbol[:-1])
        ids = np.empty(len(order), np.int64)
        ids[order] = np.cumsum(new) - 1
        roots = np.split(ids, np.cumsum([len(layers_[k][1]) for layers_ in transducers])[:-1])
        layers.append((parent[new], symbol[new], np.add.reduceat(weight[order], np.flatnonzero(new)) if len(order) else weight))
    return layers


def own_ranges(symbols: np.ndarray, languages: np.ndarray, at: np.ndarray, lengths: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The prefix range of each window."""
    last = len(symbols) - 1
    words_ = (np.where(lengths > k, symbols[np.minimum(at + k, last)], np.uint64(0)) for k in range(3))
    return np.searchsorted(borders, places([languages[at], *words_]), "right").astype(np.int32)


def transducer(symbols: np.ndarray, languages: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> list[Layer]:
    """Counts of the windows that start ``at`` these symbols, and of their beginnings."""
    names, node, weight = np.unique(languages[at], return_inverse=True, return_counts=True)
    layers: list[Layer] = [(np.zeros(len(names), np.int64), names, weight)]
    for k in range(int(lengths.max())):
        longer = lengths > k
        at, lengths, node = at[longer], lengths[longer], node[longer]
        alphabet, rank = np.unique(symbols[at + k], return_inverse=True)
        key, node, weight = np.unique(node * len(alphabet) + rank, return_inverse=True, return_counts=True)
        layers.append((key // len(alphabet), alphabet[key % len(alphabet)], weight))
    return layers


def transducers(symbols: np.ndarray, languages: np.ndarray, at: np.ndarray, lengths: np.ndarray, borders: np.ndarray) -> Iterator[tuple[int, list[Layer]]]:
    """For each prefix range the transducer of the windows that start ``at`` these symbols.

    Windows are dealt to their ranges first, so only those of one range are sorted at a time.
    """
    if not len(at):
        return
    steps = range(0, len(at), RANGED_WINDOWS)
    number = np.concatenate([own_ranges(symbols, languages, at[k : k + RANGED_WINDOWS], lengths[k : k + RANGED_WINDOWS], borders) for k in steps])
    order = np.argsort(number, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(number[order])) + 1):
        yield int(number[own[0]]), transducer(symbols, languages, at[own], lengths[own])


# ------------------------------------------------------------------ counting


def _shards(borders: np.ndarray, longest: int, marks: np.ndarray | None):
    """Count transducers of a task's texts.  With ``marks``, only windows of three words and more
    whose pairs are all marked, and beside them the words that marked pairs are made of."""

    def flush(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        symbols, languages, lengths = (np.concatenate(part) for part in zip(*parts, strict=True))
        parts.clear()
        at = np.flatnonzero(lengths > (0 if marks is None else 2))
        found = [(number, packed(layers)) for number, layers in transducers(symbols, languages, at, lengths[at], borders)]
        return _batch(found, [])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting, known = [], 0, set()
        for batch in batches:
            at = 0
            for texts in words.blocks(batch["text"]):
                languages = batch["language"].slice(at, len(texts))
                at += len(texts)
                own = Pieces(texts, languages, longest)
                if marks is not None and len(own.words):
                    own.follows[:-1] &= _marked(own.pairs(), marks)
                    own.room = room(own.follows, longest)
                    new = _names(own, languages, known)
                    if new:
                        yield _batch([], new)
                kept = slice(None) if marks is None else in_long_windows(own.room)
                parts.append((own.words[kept], own.languages[kept], own.room[kept]))
                waiting += len(parts[-1][0])
                if waiting > TASK_WINDOWS:
                    yield flush(parts)
                    waiting = 0
        if parts:
            yield flush(parts)

    return shards


_SHARDS = "range int, transducer binary, symbol bigint, name string"


def _batch(found: list[tuple[int, bytes]], names: list[tuple[int, str]]) -> pa.RecordBatch:
    none = [None] * len(found), [None] * len(names)
    columns = [[k for k, _ in found] + none[1], [data for _, data in found] + none[1], none[0] + [k for k, _ in names], none[0] + [name for _, name in names]]
    kinds = [pa.int32(), pa.binary(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(*pair) for pair in zip(columns, kinds, strict=True)], ["range", "transducer", "symbol", "name"])


def _names(own: Pieces, languages: pa.Array, known: set[int]) -> list[tuple[int, str]]:
    """Symbols of marked pairs, and of languages, that are not ``known`` yet, with their text."""
    used = own.follows.copy()
    used[1:] |= own.follows[:-1]
    symbols, first = np.unique(own.words[used], return_index=True)
    places_ = np.flatnonzero(used)[first]
    raw, out = own.block.data.tobytes(), []
    for symbol, at in zip(symbols.view(np.int64).tolist(), places_.tolist(), strict=True):
        if symbol not in known:
            out.append((symbol, raw[own.starts[at] : own.ends[at]].decode()))
    names = pc.fill_null(languages, NO_LANGUAGE).unique()
    block = words.TextBlock(names)
    hashes = block.hashes(block.limits[:-1], block.limits[1:]).view(np.int64).tolist()
    out += [(symbol, name) for symbol, name in zip(hashes, names.to_pylist(), strict=True) if symbol not in known]
    known.update(symbol for symbol, _ in out)
    return list(dict(out).items())


def _marked(pairs: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slot = pairs >> np.uint64(64 - MARK_BITS)
    return (marks[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrase_array(symbols: np.ndarray) -> pa.Array:
    """Rows of a matrix of symbols as bytes."""
    data = np.ascontiguousarray(symbols, "<u8")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * data.shape[1]), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())


def _summed(borders: np.ndarray, shortest: int, least: int):
    """Phrases of a prefix range with their counts: the frequent ones, and those with a part in another range."""

    def summed(group: pa.Table) -> pa.Table:
        layers = united([unpacked(data) for data in group["transducer"].to_pylist()])
        phrases, weights = [pa.array([], pa.binary())], [np.zeros(0, np.int64)]
        path = np.zeros((1, 0), np.uint64)
        for k, (parent, symbol, weight) in enumerate(layers):
            path = np.column_stack((path[parent], symbol))
            if k >= shortest:
                first, last = ranges(list(path.T), borders)
                kept = (weight >= least) | (first < last)
                phrases.append(_phrase_array(path[kept]))
                weights.append(weight[kept])
        return pa.table([pa.chunked_array(phrases), pa.array(np.concatenate(weights))], ["phrase", "n"])

    return summed


def _borders(texts: DataFrame, parts: int) -> np.ndarray:
    """Borders between prefix ranges that hold about equally many windows of a sample of texts."""

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in words.blocks(batch["text"]):
                own = Pieces(part, batch["language"].slice(at, len(part)), 3)
                at += len(part)
                padded = np.concatenate((own.words, np.zeros(3, np.uint64)))
                windows = [own.languages, *[np.where(own.room > k, padded[k : k + len(own.words)], np.uint64(0)) for k in range(3)]]
                yield pa.RecordBatch.from_arrays([pa.array((places(windows) ^ np.uint64(1 << 63)).view(np.int64))], ["place"])

    share = MOST_SAMPLED / max(1, texts.count())
    some = texts.sample(share, seed=1) if share < 1 else texts
    cuts = [k / parts for k in range(1, parts)]
    found = some.mapInArrow(sampled, "place bigint").agg(F.percentile_approx("place", cuts, 20 * parts).alias("cuts")).first()["cuts"]
    return np.unique(np.array(found or [], np.int64)).view(np.uint64) ^ np.uint64(1 << 63)


def _marks(pairs: DataFrame) -> np.ndarray:
    """Marks of frequent pairs, given as phrases of a language and two words."""

    def hashed(phrases: pa.Array) -> pa.Array:
        symbols = np.frombuffer(b"".join(phrases.to_pylist()), "<u8").reshape(-1, 3)
        return pa.array((pair_hashes(*symbols.T) >> np.uint64(64 - MARK_BITS)).astype(np.int64))

    slot = pairs.select(F.arrow_udf(hashed, "bigint")("phrase").alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = slot.groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.uint64)
    marks[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def frequent_phrases(texts: DataFrame, borders: np.ndarray, least: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(phrase, n)`` of languages and of phrases that occur ``least`` times, and ``(symbol, name)``.

    ``texts`` has the columns ``text`` and ``language``.  A phrase is its symbols end to end, eight bytes
    each, the language first; ``n`` of a language counts its words.
    """

    def counted(shards: DataFrame, shortest: int) -> DataFrame:
        parts = shards.where("range is not null").select("range", "transducer").groupBy("range").applyInArrow(_summed(borders, shortest, least), "phrase binary, n bigint")
        return parts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)

    short = stored(counted(texts.mapInArrow(_shards(borders, 2, None), _SHARDS), 0), folder, "short")
    marks = _marks(short.where("length(phrase) = 24"))
    shards = stored(texts.mapInArrow(_shards(borders, MOST_WORDS, marks), _SHARDS), folder, "shards")
    phrases = stored(short.union(counted(shards, 3)), folder, "phrases")
    return phrases, shards.where("symbol is not null").groupBy("symbol").agg(F.min("name").alias("name"))


# ------------------------------------------------------------------ parts


def _by_length(phrases: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of symbols, rows and matrix of symbols, for each length of phrase."""
    sizes = pc.binary_length(phrases).to_numpy(zero_copy_only=False) // 8
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield size, rows, np.frombuffer(b"".join(phrases.take(pa.array(rows)).to_pylist()), "<u8").reshape(-1, size)


def _questions(borders: np.ndarray):
    """Each frequent phrase for every prefix range that may ask for it, and its questions.

    A phrase of several words asks along its own path for its first parts and its language, and for
    each cut along the path of the rest followed by the first part, which spreads questions for a
    frequent rest over ranges.
    """

    def rows(number: np.ndarray, path: np.ndarray, phrase: np.ndarray, n: np.ndarray, cut: int) -> pa.RecordBatch:
        columns = [pa.array(number.astype(np.int32)), _phrase_array(path), _phrase_array(phrase), pa.array(n), pa.array(np.full(len(n), cut, np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["range", "path", "phrase", "n", "cut"])

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, at, phrase in _by_length(batch["phrase"]):
                n = batch["n"].to_numpy()[at]
                first, last = ranges(list(phrase.T), borders)
                copies = _members(np.zeros(len(first), np.int64), last - first + 1)
                every = np.repeat(np.arange(len(first)), last - first + 1)
                yield rows(first[every] + copies, phrase[every], phrase[every], n[every], -1)
                for cut in range(size - 1 if size > 2 else 0):
                    path = np.column_stack((phrase[:, :1], phrase[:, cut + 1 :], phrase[:, 1 : cut + 1]))
                    yield rows(np.searchsorted(borders, places(list(path.T)), "right"), path, phrase, n, cut)

    return questions


class PhraseWeights:
    """A transducer that gives the weight of a phrase on its last arc.  Phrases are added shortest first."""

    def __init__(self) -> None:
        self.layers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, phrases: np.ndarray, weights: np.ndarray) -> None:
        alphabet, rank = np.unique(phrases[:, -1], return_inverse=True)
        states, _ = self.walk(phrases, phrases.shape[1] - 1)
        arcs = states * len(alphabet) + rank
        order = np.argsort(arcs)
        self.layers.append((alphabet, arcs[order], weights[order]))

    def walk(self, paths: np.ndarray, steps: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """States reached after ``steps`` arcs of each path, all of which exist, and the weights met."""
        states, met = np.zeros(len(paths), np.int64), []
        for k, (alphabet, arcs, weights) in enumerate(self.layers[:steps]):
            states = np.searchsorted(arcs, states * len(alphabet) + np.searchsorted(alphabet, paths[:, k]))
            met.append(weights[states])
        return states, met


def _composed(group: pa.Table) -> pa.Table:
    """The questions of a prefix range composed with its transducer of frequent phrases."""
    group = group.combine_chunks()
    cuts = group["cut"].to_numpy()
    known = PhraseWeights()
    for _, rows, phrases in _by_length(_one(group["path"].filter(pa.array(cuts == -1)))):
        known.add(phrases, group["n"].to_numpy()[cuts == -1][rows])
    parts = []
    for cut in range(MOST_WORDS):
        asked = group.filter(pa.array(cuts == cut))
        for size, rows, path in _by_length(_one(asked["path"])):
            phrase, n = _one(asked["phrase"]).take(pa.array(rows)), asked["n"].to_numpy()[rows]
            _, found = known.walk(path, size - cut)
            none = np.zeros(len(rows), np.int64)
            answers = [(cut, none, none, found[-1])] if cut else [(k, found[0], found[k], none) for k in range(1, size - 1)]
            parts += [pa.table([phrase, pa.array(n), pa.array(np.full(len(n), k, np.int32)), *map(pa.array, values)], _ANSWERS) for k, *values in answers]
    return pa.concat_tables(parts) if parts else pa.table([pa.array([], kind) for kind in (pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())], _ANSWERS)


_ANSWERS = ["phrase", "a", "cut", "n", "l", "r"]


def _symbols(phrases: pa.Array) -> pa.Array:
    """The symbols of each phrase as integers."""
    limits = np.concatenate(([0], np.cumsum(pc.binary_length(phrases).to_numpy(zero_copy_only=False) // 8)))
    return words.ragged(np.frombuffer(b"".join(phrases.to_pylist()), "<i8"), limits)


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def _without_whole(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """``scored`` without phrases that occur only inside one longer frequent phrase.

    Inside a phrase of two words more there is one of one word more with the same count.
    """
    size = F.length("phrase")
    shorter = F.array(F.expr("substring(phrase, 1, length(phrase) - 8)"), F.expr("concat(substring(phrase, 1, 8), substring(phrase, 17, length(phrase) - 16))"))
    longer = phrases.where(size > 24).select(F.explode(shorter).alias("phrase"), F.col("n").alias("longer")).groupBy("phrase").agg(F.max("longer").alias("longer"))
    return scored.join(longer, "phrase", "left").where("longer is null or longer < a").drop("longer")


def collocations(docs: DataFrame, text_col: str, language_col: str, least: int = 100, most: int = 2_000) -> DataFrame:
    """``(language, rank, phrase, a, l, r, n, score)``: the ``most`` best phrases of each language.

    A-Z are read as a-z.  Texts are cut into pieces at ``.,;:!?`` and line ends and into words at spaces
    and tabs.  A phrase is two to five neighbouring words of a piece that occur ``a >= least`` times in
    their language, which has ``n`` words.  Cut in two parts that occur ``l`` and ``r`` times it scores
    ``floor(1000 * a * n / (l * r))``; the cut with the lowest score counts, of equal ones the first.  A phrase that
    always stands inside the same longer frequent phrase is left out.  Order is by score, then ``a``,
    then the phrase in byte order.  A null language is ``und``; null and empty texts have no words and
    repeated rows count each time.  Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(language_col).cast("string"), F.lit(NO_LANGUAGE)).alias("language"))
    borders = _borders(texts, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    phrases, names = frequent_phrases(texts, borders, least, folder)

    asked = phrases.mapInArrow(_questions(borders), "range int, path binary, phrase binary, n bigint, cut int")
    answers = asked.groupBy("range").applyInArrow(_composed, "phrase binary, a bigint, cut int, n bigint, l bigint, r bigint")
    parts = answers.groupBy("phrase", "cut").agg(*[F.max(name).alias(name) for name in ("a", "n", "l", "r")])
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.expr("cast(1000 as decimal(4,0)) * product div chance").alias("score")
    parts = parts.withColumns({"product": (whole("a") * whole("n")).cast("decimal(34,0)"), "chance": (whole("l") * whole("r")).cast("decimal(38,0)")})
    lowest = parts.select("phrase", F.struct(score, "cut", "a", "l", "r", "n").alias("s")).groupBy("phrase").agg(F.min("s").alias("s"))
    scored = _without_whole(lowest.select("phrase", "s.*"), phrases)

    # First the best of each part of a language, so that no task ranks a whole language.
    scored = scored.withColumns({"language": F.substring("phrase", 1, 8), "part": F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))})
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("language", "part").orderBy(*order))).where(F.col("rank") <= most)
    best = stored(best.drop("part", "rank", "language"), folder, "best")
    named = best.select("phrase", F.posexplode(F.arrow_udf(_symbols, "array<bigint>")("phrase")).alias("at", "symbol")).join(names, "symbol")
    named = named.groupBy("phrase").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "name"))), lambda s: s["name"]).alias("names"))
    best = best.join(named, "phrase").select(F.col("names")[0].alias("language"), F.array_join(F.slice("names", 2, MOST_WORDS), " ").alias("phrase"), "a", "l", "r", "n", "score")
    rank = F.row_number().over(Window.partitionBy("language").orderBy(*order, "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select("language", "rank", "phrase", "a", "l", "r", "n", "score")
