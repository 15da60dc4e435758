"""Packing tokenized documents into training sequences by concatenating and cutting.

Documents are tokenized once and written with their position inside their partition.  The
partitions' token totals, summed in order, turn it into a position in the whole token stream.
Windows of fixed length then cut that stream.  A document that crosses a window limit gets one
boundary record for each window it touches.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.work import stored
from tidepool.session import broadcast_if_small, new_work_dir

# A task remembers the ids of about so many words, and of so many runs of letters and of punctuation.
CACHED_WORDS = 500_000
CACHED_RUNS = 200_000
MOST_PARTITIONS = 1_000_000


def tokenizer_text(path: str) -> str:
    """The content of a ``tokenizers`` JSON file, read here so that executors need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordTokens:
    """Token ids of words, each distinct word encoded once.

    Words are remembered by a hash in sorted arrays, so that those seen before cost no step of Python each.

    Tokens never span ASCII white space, so a text's ids are those of its words in turn.  With
    the split pattern below, a run of letters is one unit of the tokenizer: it goes straight to
    the merge table, and the ASCII punctuation after it is looked up on its own.
    """

    LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer)
        steps = [x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [x.get("pattern", {}).get("Regex") for x in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        self.full = Tokenizer.from_str(tokenizer)
        self.by_letters = steps == ["NFC", "Replace", "Lowercase"] and splits == [self.LETTER_RUNS, None]
        self.split = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [k for k in range(256) if k not in visible]
        self.byte_letters = {k: k for k in visible} | {k: 256 + n for n, k in enumerate(hidden)}
        self.runs: dict[str, bytes] = {}
        self._forget_words()

    def _forget_words(self) -> None:
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, "<u4")
        self.at, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, run: str) -> bytes:
        """Ids of a run of letters; none if its lower case holds a combining mark, where the tokenizer splits."""
        if not run.isascii():
            lower = "".join(map(str.lower, unicodedata.normalize("NFC", run)))
            if not lower.isalpha():
                return b""
            run = lower.encode().decode("latin-1").translate(self.byte_letters)
        return self._ids([token.id for token in self.full.model.tokenize(run)])

    def _run(self, run: str, encode: Callable[[str], bytes]) -> bytes:
        if (ids := self.runs.get(run)) is None:
            if len(self.runs) >= CACHED_RUNS:
                self.runs.clear()
            ids = self.runs[run] = encode(run)
        return ids

    def _whole(self, word: str) -> bytes:
        return self._ids(self.full.encode(word, add_special_tokens=False).ids)

    def __getitem__(self, word: str) -> bytes:
        if self.by_letters and (found := self.split(word)) and found[1].isalpha():
            if ids := self._run(found[1].lower() if word.isascii() else found[1], self._letters):
                return ids + self._run(found[2], self._whole) if found[2] else ids
        return self._whole(word)

    def _places(self, hashes: np.ndarray, spell: Callable[[np.ndarray], list[str]]) -> np.ndarray:
        """Where the words of these sorted hashes are remembered; ``spell`` gives the words at some of their places."""
        if len(self.hashes) > CACHED_WORDS:
            self._forget_words()
        place = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(place == np.searchsorted(self.hashes, hashes, "right"))
        found = [self[word] for word in spell(new)]
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        self.at = np.insert(self.at, place[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place[new], sizes)
        self.hashes = np.insert(self.hashes, place[new], hashes[new])
        self.ids = np.concatenate((self.ids, np.frombuffer(b"".join(found), "<u4")))
        return np.searchsorted(self.hashes, hashes)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by ``end_id``, and the limits of the texts."""
        block = words.TextBlock(texts)
        starts, ends, first = block.words()
        hashes, one, which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        data = block.data.tobytes()
        spell = lambda some: [data[a:b].decode() for a, b in zip(starts[one[some]].tolist(), ends[one[some]].tolist(), strict=True)]
        places = self._places(hashes, spell)
        # The end id is one more word of each text.
        which = np.insert(which, first[1:], len(one))
        at, size = np.append(self.at[places], len(self.ids))[which], np.append(self.sizes[places], 1)[which]
        limits = np.concatenate(([0], np.cumsum(size)))
        ids = np.append(self.ids, np.uint32(end_id))[np.repeat(at - limits[:-1], size) + np.arange(limits[-1])]
        return ids, limits[first + np.arange(block.n + 1)]


def _token_bytes(tokenizer: str, end_id: int):
    """Ids of each text as little-endian unsigned 32-bit integers, and the count of the partition's ids before it."""

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, total = WordTokens(tokenizer), 0
        for texts in arrays:
            out = []
            for part in words.blocks(texts):
                ids, limits = model.encode(part, end_id)
                data = ids.tobytes()
                before = limits[:-1] + total
                total += len(ids)
                column = pa.array([data[4 * a : 4 * b] for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True)], pa.binary())
                out.append(pa.StructArray.from_arrays([column, pa.array(before)], ["ids", "before"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct([("ids", pa.binary()), ("before", pa.int64())]))

    return F.arrow_udf(encode, "struct<ids: binary, before: bigint>")


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """One row for each piece of a document: ``(id, start, ids, doc_tokens, sequence_id, offset)``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers
    (``numpy.frombuffer(ids, "<u4")``), ``start`` counts its document's ids before it, and
    ``offset`` its position in sequence ``sequence_id``.  Every sequence but the last holds
    exactly ``length`` ids.  A null or empty text is one end id.  Repeated rows are packed each on
    their own; other columns are left out.
    """
    tokens = _token_bytes(tokenizer, end_id)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    part = F.shiftright(F.monotonically_increasing_id(), 33).alias("part")
    rows = rows.select("id", part, tokens("text").alias("t")).select("id", "part", "t.ids", "t.before")
    folder = new_work_dir(docs.sparkSession, "packing")
    rows = stored(rows, folder, "tokens")

    size = (F.length("ids") / 4).cast("bigint")
    totals = rows.groupBy("part").agg(F.sum(size).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = rows.join(broadcast_if_small(totals, MOST_PARTITIONS), "part")
    placed = placed.select("id", "ids", size.alias("doc_tokens"), (F.col("base") + F.col("before")).alias("at"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        end = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens"))
        ids = F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int"))
        offset = F.col("at") + start - sequence * length
        return F.struct(start.alias("start"), ids.alias("ids"), sequence.alias("sequence_id"), offset.alias("offset"))

    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    pieces = placed.select("id", "doc_tokens", F.inline(F.transform(F.sequence(first, last), piece)))
    return pieces.select("id", "start", "ids", "doc_tokens", "sequence_id", "offset")
