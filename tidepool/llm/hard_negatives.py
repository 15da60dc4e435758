"""Hard negatives by exact integer inner products in a residue number system.

Vectors are scaled to integers.  An inner product is worked out modulo several small primes: residues
lie between ``-p / 2`` and ``p / 2``, so a product of two matrices of residues stays below ``2 ** 24``
and float32 holds it exactly.  The Chinese remainder theorem gives the signed score back.  So scores
are exact at the speed of float32 matrix products, and the number of primes follows from the largest
score that the data allow.

Anchors are a stated set that meets all rows, tile by tile.  A first pass finds each anchor's positives,
a second one its negatives: rows of another label with a score in a window below the positive's.  Each
tile returns only its best rows, so what is merged grows with anchors and tiles and not with pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.work import stored
from tidepool.session import new_work_dir

ROW_TILE = 32_768
ANCHOR_TILE = 16_384
# Scores worked out at a time within a tile.
MOST_SCORES = 4_000_000
# With at most so many parts at a time, residues of these primes multiply exactly in float32.
PARTS = 256
PRIMES = [509, 503, 499, 491, 487, 479, 467, 463]


def primes_for(largest: int) -> list[int]:
    """The first primes whose product exceeds twice ``largest``, so that signed scores up to it are told apart."""
    product = 1
    for k, prime in enumerate(PRIMES):
        product *= prime
        if 2 * largest < min(product, 2**64):
            return PRIMES[: k + 1]
    raise ValueError(f"scores up to {largest} do not fit a 64-bit integer")


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    rest = values % prime
    return np.where(rest > prime // 2, rest - prime, rest)


def exact_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """``left @ right.T`` of 64-bit integer matrices, exact while it stays below half the primes' product."""
    score, product = np.zeros((len(left), len(right)), np.int64), 1
    for prime in primes:
        rest = np.zeros(score.shape, np.int64)
        for at in range(0, left.shape[1], PARTS):
            a, b = (_centred(m[:, at : at + PARTS], prime).astype(np.float32) for m in (left, right))
            rest += (a @ b.T).astype(np.int64)
        # Mixed radix: add the multiple of the earlier primes' product that fits this residue.
        digit = _centred((rest - score) % prime * pow(product, -1, prime), prime)
        score += digit * product
        product *= prime
    return score


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _in_tiles(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], find, schema: str) -> DataFrame:
    """``find(anchors, rows)`` for every tile of anchors with every tile of rows."""
    anchor_tiles, row_tiles = (max(1, -(-n // size)) for n, size in zip(counts, (ANCHOR_TILE, ROW_TILE), strict=True))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("anchor_tile", deal(anchor_tiles, 1)).withColumn("row_tile", every(row_tiles))
    right = rows.withColumn("row_tile", deal(row_tiles, 2)).withColumn("anchor_tile", every(anchor_tiles))
    keys = ["anchor_tile", "row_tile"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(find, schema)


def _best_first(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def _table(columns: dict[str, list]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64()) for name, parts in columns.items()})


def hard_negatives(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``, all of 64 bits but ``rank``.

    ``anchors`` is a SQL condition on ``id``.  Parts are read as ``floor(scale * part)``.  An anchor's
    positives are the best ``positives`` other rows of its label.  For each, the best ``negatives`` rows of
    other labels follow whose score is between ``low`` and ``high`` percent of the positive's.  Ties go to
    the smaller id.  A row takes no part if its id, label or vector is null or a part is null or not
    finite, nor if its width is not the most common one.  Of rows that repeat an id one takes part.  An
    anchor without positives, or a positive without rows in its window, gives no row.  Parts so large that
    a score may not fit 64 bits raise a ``ValueError``.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard_negatives")
    vector = F.col(vector_col).cast("array<double>").alias("vector")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), vector)
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where("id is not null and label is not null").where(usable).dropDuplicates(["id"])
    rows = rows.select("id", F.xxhash64("label").alias("label"), F.transform("vector", lambda x: F.floor(scale * x)).alias("vector"))
    rows = stored(rows, folder, "rows")
    # No score exceeds the largest product of a vector with itself.
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("id").alias("n"), F.count_if(F.expr(anchors)).alias("asked"), F.max(square).alias("largest"))
    common = widths.orderBy(F.desc("n"), "width").first()
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if common is None or not common["width"]:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == common["width"])
    primes = primes_for(int(common["largest"] * 1.001) + 1)
    asked, counts = rows.where(anchors), (common["asked"], common["n"])

    def scored(own: pa.Table, others: pa.Table):
        """Scores of some anchors at a time with the rows of a tile, which are in order of id."""
        left, right = _matrix(own), _matrix(others)
        step = max(1, MOST_SCORES // len(right))
        for at in range(0, len(left), step):
            yield at, exact_products(left[at : at + step], right, primes)

    def find_positives(own: pa.Table, others: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": []}
        if len(own) and len(others):
            names, groups = own["id"].to_numpy(), own["label"].to_numpy()
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            for at, scores in scored(own, others):
                for k, line in enumerate(scores, at):
                    same = np.flatnonzero((labels == groups[k]) & (ids != names[k]))
                    if len(same) > positives:
                        same = same[line[same] >= np.partition(line[same], -positives)[-positives]]
                    best = same[_best_first(ids[same], line[same])][:positives]
                    for name, values in zip(found, (np.full(len(best), names[k]), ids[best], line[best]), strict=True):
                        found[name].append(values)
        return _table(found)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _in_tiles(asked, rows, counts, find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    pairs = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("found"))
    pairs = pairs.select("id", F.col("found.positive_id").alias("positive_ids"), F.col("found.positive_score").alias("positive_scores"))
    with_positives = stored(asked.join(pairs, "id"), folder, "positives")

    def find_negatives(own: pa.Table, others: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor_id": [], "positive_id": [], "negative_id": [], "positive_score": [], "negative_score": []}
        if len(own) and len(others):
            names, groups = own["id"].to_numpy(), own["label"].to_numpy()
            ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
            good, good_scores = own["positive_ids"].to_pylist(), own["positive_scores"].to_pylist()
            for at, scores in scored(own, others):
                for k, line in enumerate(scores, at):
                    tops = [high * score // 100 for score in good_scores[k]]
                    bottoms = [-(-low * score // 100) for score in good_scores[k]]
                    other = np.flatnonzero((labels != groups[k]) & (line <= max(tops)) & (line >= min(bottoms)))
                    other = other[_best_first(ids[other], line[other])]
                    falling = -line[other]
                    for name, score, top, bottom in zip(good[k], good_scores[k], tops, bottoms, strict=True):
                        first = np.searchsorted(falling, -top)
                        some = other[first : max(first, min(first + negatives, np.searchsorted(falling, -bottom, "right")))]
                        same = (np.full(len(some), value) for value in (names[k], name, score))
                        anchor, positive, own_score = same
                        for column, values in zip(found.values(), (anchor, positive, ids[some], own_score, line[some]), strict=True):
                            column.append(values)
        return _table(found)

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _in_tiles(with_positives, rows, counts, find_negatives, schema).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
