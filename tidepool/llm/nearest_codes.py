"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors are centred and turned by a rotation that loses least when only signs are kept (iterative
quantization, fitted on a sample).  The signs are a code.  A code is cut into bytes, and each byte
position has an index from byte value to vectors.  Two codes that differ in at most ``radius`` bits
differ little in some byte, so looking up the near values of each byte finds every such vector.
Those within the radius are ranked by inner product on the original vectors.

Index vectors are dealt into blocks of bounded size.  Each block answers all queries, block by block
of queries, with its own best; a last ranking merges the blocks' answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.work import stored
from tidepool.session import new_work_dir

# Vectors that the rotation and the radius are fitted on, as an expected number.
MOST_SAMPLED = 8_000
INDEX_BLOCK = 8_192
QUERY_BLOCK = 4_096
# Queries whose inner products with a block are worked out at a time.
PRODUCT_ROWS = 64
RECALL = 0.97
_BITS = np.array([bin(k).count("1") for k in range(256)], np.uint8)
# Bits in which two byte values differ.
_APART = _BITS[np.arange(256)[:, None] ^ np.arange(256)]


class Codes:
    """Binary codes and the radius that holds a share ``RECALL`` of a sample's true neighbours."""

    def __init__(self, sample: np.ndarray, k: int):
        rng, width = np.random.default_rng(0), sample.shape[1]
        self.mean = sample.mean(0)
        turned = sample - self.mean
        self.rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(30):
            signs = np.where(turned @ self.rotation > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(turned.T @ signs)
            self.rotation = left @ right
        codes = self.codes(sample)
        some = rng.permutation(len(sample))[:200]
        products = sample[some] @ sample.T
        products[np.arange(len(some)), some] = -np.inf
        nearest = np.argsort(-products, 1)[:, : min(k, len(sample) - 1)]
        apart = _BITS[codes[some][:, None, :] ^ codes[nearest]].sum(2) if nearest.size else np.zeros(1)
        self.radius = int(np.quantile(apart, RECALL))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)


class ByteIndexes:
    """One index per byte of the codes, end to end: vectors by byte value."""

    def __init__(self, codes: np.ndarray):
        self.size, self.width = codes.shape
        self.order = np.concatenate([np.argsort(column, kind="stable") for column in codes.T])
        self.counts = np.concatenate([np.bincount(column, minlength=256) for column in codes.T])
        self.ends = np.cumsum(self.counts)
        self.words = _words(codes)

    def within(self, codes: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each of ``codes`` the positions of all vectors whose code differs in at most ``radius`` bits.

        With ``radius = a * bytes + b`` one of the first ``b + 1`` bytes differs in at most ``a``
        bits, or one of the others in fewer.
        """
        most, rest = divmod(radius, self.width)
        limits = (most - (np.arange(self.width) > rest))[:, None]
        for code, words in zip(codes, _words(codes).T, strict=True):
            near = np.flatnonzero(_APART[code] <= limits)
            counts = self.counts[near]
            done = np.cumsum(counts)
            # Places in the indexes, one near value after the other.
            places = np.arange(counts.sum()) + np.repeat(self.ends[near] - done, counts)
            found = np.zeros(self.size, bool)
            found[self.order[places]] = True
            some = np.flatnonzero(found)
            apart = sum(np.bitwise_count(column[some] ^ word).astype(np.int32) for column, word in zip(self.words, words, strict=True))
            yield some[apart <= radius]


def _words(codes: np.ndarray) -> np.ndarray:
    """Codes as 64-bit integers, one row for each eight bytes; the last are filled up with zeros."""
    return np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64).T)


def _best(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int, near: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest inner products, ties to the smaller id.

    ``products`` holds those of the query with all vectors, rounded in any order; they only narrow the choice.
    """
    near = near[ids[near] != query_id]
    if len(near) > k:
        rough = products[near]
        slack = 1e-9 * max(1.0, np.abs(rough).max())
        near = near[~(rough < np.partition(rough, -k)[-k] - slack)]
    scores = np.multiply(vectors[near], query).sum(1)
    order = np.lexsort((ids[near], -scores))[:k]
    return ids[near][order], scores[order]


def _matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    flat = table[name].combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(vectors: DataFrame, id_col: str, vector_col: str, queries: str, k: int = 20) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest other rows of each row that ``queries`` selects.

    ``queries`` is a SQL condition on ``id``.  The score is the inner product in double precision;
    ties go to the smaller id.  A query with fewer than ``k`` codes within the radius looks at its
    whole block, so it always gets as many rows as there are.  Null or zero vectors, vectors holding
    null or non-finite parts, those of another width than most, and rows without id take no part.
    Of rows that repeat an id one takes part.
    """
    folder = new_work_dir(vectors.sparkSession, "nearest")
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")).where("id is not null").where(usable)
    rows = stored(rows.dropDuplicates(["id"]), folder, "vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id bigint, rank int, id bigint, score double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == widths["width"])
    drawn = (F.xxhash64("id") % 1_000_000 + 1_000_000) / 2_000_000 < MOST_SAMPLED / widths["count"]
    sample = rows.where(drawn).toArrow() if widths["count"] > 100 else rows.toArrow()
    model = Codes(_matrix(sample.sort_by("id")), k) if len(sample) else None

    asked = rows.where(queries)
    index_blocks = -(-widths["count"] // INDEX_BLOCK)
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    index = rows.select(deal(index_blocks, 1).alias("block"), every(query_blocks).alias("turn"), "id", "vector")
    asked = asked.select(every(index_blocks).alias("block"), deal(query_blocks, 2).alias("turn"), "id", "vector")

    def search(own: pa.Table, questions: pa.Table) -> pa.Table:
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if len(own) and len(questions):
            matrix, ids = _matrix(own), own["id"].to_numpy()
            asking, names = _matrix(questions), questions["id"].to_numpy()
            indexes = ByteIndexes(model.codes(matrix))
            for at, (query, name, near) in enumerate(zip(asking, names, indexes.within(model.codes(asking), model.radius), strict=True)):
                if at % PRODUCT_ROWS == 0:
                    products = asking[at : at + PRODUCT_ROWS] @ matrix.T
                if len(near) <= k:
                    near = np.arange(len(ids))
                found, scores = _best(matrix, ids, query, name, near, products[at % PRODUCT_ROWS], k)
                for column, values in zip(columns, (np.full(len(found), name), found, scores), strict=True):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(column)) for column in columns], ["query_id", "id", "score"])

    keys = ["block", "turn"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
