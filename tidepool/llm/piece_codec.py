"""SentencePiece encoding that keeps the source bytes of every piece, and decoding.

Text is first normalised: at each position the longest entry of the model's compiled character map
is replaced, and the source position of every byte written is recorded.  Pieces are found in the
normalised text and projected through that record to byte spans of the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words


class CharacterMap:
    """The compiled map of a model: a double-array trie of byte strings and their replacements.

    Layout: the trie's size in bytes, its 32-bit units, then zero-ended replacement strings.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        units, found, node = self.units, None, 0
        base = _offset(units[0])
        for k in range(at, len(text)):
            node = base ^ text[k]
            unit = units[node]
            if unit & 0x800000FF != text[k]:
                break
            base = node ^ _offset(unit)
            if unit >> 8 & 1:
                found = k + 1 - at, units[base] & 0x7FFFFFFF
        if found:
            start = found[1]
            return found[0], self.replacements[start : self.replacements.index(0, start)]
        return None

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text, and the source position of each of its bytes and of its end."""
        if not self.units:
            return text, np.arange(len(text) + 1)
        out, source, at = bytearray(), [], 0
        while at < len(text):
            size = 1 if text[at] < 0x80 else 2 if text[at] < 0xE0 else 3 if text[at] < 0xF0 else 4
            size, new = self.longest(text, at) or (size, text[at : at + size])
            out += new
            source += [at] * len(new)
            at += size
        return bytes(out), np.array([*source, at])


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 0x200) >> 6)


def model_bytes(path: str) -> bytes:
    """The content of a model file, read here so that executors need no copy of it."""
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """Encodes texts with a SentencePiece model that falls back to bytes, with the span of each piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if not spec.add_dummy_prefix or spec.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must put a space before the text, keep spaces and fall back to bytes")
        self.map = CharacterMap(spec.precompiled_charsmap)
        spec.precompiled_charsmap = b""
        self.plain = SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Bytes of normalised text that a piece covers: one for a byte piece, none for a control id.
        self.sizes = np.array([{6: 1, 3: 0}.get(x.type, len(x.piece.replace("\u2581", " ").encode())) for x in proto.pieces], np.int32)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text its ids, and the first byte and end byte in the text of each."""
        normal = [self.map.normalise(text.encode()) for text in texts] if self.map.units else [(text.encode(), None) for text in texts]
        out = []
        for (_, source), ids in zip(normal, self.plain.encode([x.decode() for x, _ in normal], num_threads=1), strict=True):
            ids = np.array(ids, np.int32)
            ends = np.cumsum(self.sizes[ids], dtype=np.int32) - 1  # the space put before the text has no source
            starts = np.maximum(ends - self.sizes[ids], 0)
            out.append((ids, starts, ends) if source is None else (ids, source[starts], source[ends]))
        return out


def encode_column(text, model: bytes, end_id: int | None = None):
    """Column ``struct<ids, starts, ends>``: piece ids and their byte spans in the UTF-8 text.

    With ``end_id`` that id follows, with an empty span at the end.  A null text is empty.
    """
    kind = pa.struct([(name, pa.list_(pa.int32())) for name in ("ids", "starts", "ends")])

    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in arrays:
            out = []
            for part in words.blocks(texts):
                found = encoder.encode(part.fill_null("").to_pylist())
                if end_id is not None:
                    found = [tuple(np.append(x, y) for x, y in zip(each, (end_id, *each[2][-1:], *each[2][-1:], 0, 0), strict=False)) for each in found]
                limits = np.concatenate(([0], np.cumsum([len(ids) for ids, _, _ in found])))
                columns = [words.ragged(np.concatenate(column).astype(np.int32), limits) for column in zip(*found, strict=True)]
                out.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
            yield pa.concat_arrays(out) if out else pa.array([], kind)

    return F.arrow_udf(encode, "struct<ids: array<int>, starts: array<int>, ends: array<int>>")(text)


def decode_column(ids, model: bytes):
    """Column with the text of ``array<int>`` piece ids; null ids give null."""

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        plain = SentencePieceProcessor(model_proto=model)
        for rows in arrays:
            sizes = rows.value_lengths().to_pylist()
            flat, at, out = rows.flatten().to_numpy(zero_copy_only=False), 0, []
            for size in sizes:
                out.append(None if size is None else plain.decode(flat[at : at + size].tolist()))
                at += size or 0
            yield pa.array(out, pa.string())

    return F.arrow_udf(decode, "string")(ids)


def digests(docs: DataFrame, id_col: str, text_col: str, model: bytes, end_id: int | None = None) -> DataFrame:
    """``(id, n_tokens, ids_sha256, decoded_sha256, text_bytes)`` of each row's text.

    Ids are digested as decimals joined by spaces, the text that they decode to as UTF-8; ``text_bytes`` is
    where the last piece's span ends.  Texts are encoded and decoded a block at a time and only digests leave the
    task, so its memory does not grow with the texts.  A null text is empty; repeated rows give a row each.
    """
    columns = ["id", "n_tokens", "ids_sha256", "decoded_sha256", "text_bytes"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        encoder, plain = Encoder(model), SentencePieceProcessor(model_proto=model)
        last = [] if end_id is None else [end_id]
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            at = 0
            for part in words.blocks(batch["text"]):
                rows = []
                for ids, _, ends in encoder.encode(part.fill_null("").to_pylist()):
                    ids = ids.tolist() + last
                    rows.append((len(ids), sha(" ".join(map(str, ids))), sha(plain.decode(ids)), int(ends[-1]) if len(ends) else 0))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
                found = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(part)), *found], columns)
                at += len(part)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(digest, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, text_bytes bigint")
