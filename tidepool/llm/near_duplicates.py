"""Groups of near-duplicate texts by one-permutation MinHash.

A text is the set of its distinct word shingles.  One hash per shingle serves all signature
bins (one-permutation hashing); empty bins copy a pseudo-randomly chosen full bin (optimal
densification).  Bands of bins are buckets.  Each bucket proposes a star of candidate pairs, from
one hub to every other member, so pairs grow with members and not with their square.  Links are
confirmed on the full sets.  While a bucket holds several groups, members outside its largest group
meet a few hubs of that group, as long as this still links many of them.  Texts of buckets that then
still hold several groups are joined on their rarest shingles, which finds every link left between
them: two texts that are alike enough must share one of those.

Shingle sets are written once, and only for texts that share a bucket.

Texts with equal sets are one class from the start: only its smallest id takes part in buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.work import stored
from tidepool.session import broadcast_if_small, new_work_dir

BINS = 128
BANDS = 20
ROWS = 5
# Members of a bucket's largest group that the others meet in a later round, as an expected number.
HUBS = 4
# Later rounds go on while one links at least this share of the texts outside.
WORTHWHILE = 0.1
# Texts that share a bucket are sent to all tasks as ids up to this number.
MOST_BROADCAST = 2_000_000
# Two bits of each bin's hash, in four integers.
SKETCH_PARTS = 4
# Shingles are counted by so many bits of their hash, to tell rare ones from common ones.
CELL_BITS = 20
# Sets are counted and sorted in parts of about so many shingles, which bounds a worker's memory.
PART_SHINGLES = 250_000
# A shingle that more texts share is dealt to several tasks.
MOST_SHARING = 2_000
_SKETCH = "struct<n_shingles: bigint, first: bigint, second: bigint, bands: array<bigint>, sketch: array<bigint>>"


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and their limits.

    A text of fewer words than ``length`` has its whole word sequence as its one shingle.
    """
    block = words.TextBlock(texts, lower=True)
    starts, ends, first = block.words()
    hashes = block.hashes(starts, ends)
    count = np.diff(first)
    shingles = words.runs(hashes, length)
    sizes = np.where(count >= length, count - length + 1, np.minimum(count, 1))
    limits = np.concatenate(([0], np.cumsum(sizes)))
    text = np.repeat(np.arange(block.n), sizes)
    at = first[text] + np.arange(limits[-1]) - limits[text]
    out = np.zeros(limits[-1], np.uint64)
    full = count[text] >= length
    out[full] = shingles[at[full]]
    for k in np.flatnonzero((count > 0) & (count < length)):
        out[limits[k]] = words.runs(hashes[first[k] : first[k + 1]], int(count[k]))[0] ^ np.uint64(count[k])
    for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
        out[a:b].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return out[new], np.concatenate(([0], np.cumsum(np.bincount(text[new], minlength=block.n))))


def signatures(shingles: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin; an empty bin copies the first full bin of its own probe order."""
    n = len(limits) - 1
    text = np.repeat(np.arange(n), np.diff(limits))
    cell = text * BINS + (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    head = np.ones(len(cell), bool)
    head[1:] = cell[1:] != cell[:-1]
    out, full = np.zeros(n * BINS, np.uint64), np.zeros(n * BINS, bool)
    out[cell[head]], full[cell[head]] = shingles[head], True
    empty = np.flatnonzero(~full & np.repeat(np.diff(limits) > 0, BINS))
    probe = 0
    while len(empty):
        probe += 1
        step = words.mix(((empty % BINS) * 65_536 + probe).astype(np.uint64)) % np.uint64(BINS)
        donor = empty // BINS * BINS + step.astype(np.int64)
        found = full[donor]
        out[empty[found]] = out[donor[found]]
        empty = empty[~found]
    return out.reshape(n, BINS)


def _sketches(length: int):
    def sketches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            parts = []
            for part in words.blocks(texts):
                shingles, limits = shingle_sets(part, length)
                bins = signatures(shingles, limits)
                bands = bins[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
                low = (words.mix(bins) & np.uint64(3)).reshape(len(bins), SKETCH_PARTS, 32)
                sketch = (low << np.arange(0, 64, 2, dtype=np.uint64)).sum(2, dtype=np.uint64).reshape(-1).view(np.int64)
                keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((len(bands), 1), np.uint64)
                for k in range(ROWS):
                    keys = words.mix(keys + np.uint64(k)) ^ bands[:, :, k]
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(words.mix(shingles + np.uint64(k)), dtype=np.uint64))) for k in (1, 2)]
                first, second = ((s[limits[1:]] - s[limits[:-1]]).view(np.int64) for s in sums)
                keys = words.ragged(words.mix(keys).reshape(-1).view(np.int64), np.arange(len(part) + 1) * BANDS)
                sketch = words.ragged(sketch, np.arange(len(part) + 1) * SKETCH_PARTS)
                columns = [pa.array(np.diff(limits)), pa.array(first), pa.array(second), keys, sketch]
                parts.append(pa.StructArray.from_arrays(columns, ["n_shingles", "first", "second", "bands", "sketch"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], _sketch_type())

    return F.arrow_udf(sketches, _SKETCH)


def _sketch_type() -> pa.DataType:
    return pa.struct([("n_shingles", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def _sets(length: int):
    def sets(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            for part in words.blocks(texts):
                shingles, limits = shingle_sets(part, length)
                yield words.ragged(shingles.view(np.int64), limits)

    return F.arrow_udf(sets, "array<bigint>")


def components(links: DataFrame, folder: str) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``: the smallest id it is linked to by any path.

    Alternates large-star and small-star steps, which keep connectivity and end with every id
    linked to the smallest of its component.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, last, turn = stored(edges, folder, "edges-0"), None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        large = both.join(least, both.a == least.u).where("b > u").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = large.join(least, large.a == least.u).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select(F.col("u"), F.col("m"))).where("a > b").distinct()
        edges = stored(edges, folder, f"edges-{turn}")
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        last = state


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, length: int = 5, percent: int = 80) -> DataFrame:
    """``(id, n_shingles, component)`` for each row of ``docs``, other columns left out.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of shingles of
    ``length`` words, A-Z read as a-z.  ``component`` is the smallest id reachable over links.
    Ids are integers.  A null or empty text, or one without words, has no shingles and is its own
    component.  A row without id has a null component.  Rows that repeat an id count as one document
    that has every link of its texts.
    """
    folder = new_work_dir(docs.sparkSession, "near_duplicates")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = rows.select("id", _sketches(length)("text").alias("s")).select("id", "s.*")
    sketched = stored(sketched, folder, "sketches")
    with_words = sketched.where("n_shingles > 0 and id is not null")
    classes = with_words.groupBy("first", "second").agg(F.min("id").alias("class"), F.count("id").alias("copies"))
    copies = with_words.join(classes.where("copies > 1"), ["first", "second"]).where("id <> class")
    copies = stored(copies.select("first", "second", "id", "class"), folder, "copies")
    apart = with_words.join(copies, ["id", "first", "second"], "left_anti")
    members = apart.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("id").alias("size")).where("hub < last")
    members = stored(members.join(buckets, "bucket").select("bucket", "size", "id", "hub"), folder, "members")
    sharing = broadcast_if_small(members.select("id").distinct(), MOST_BROADCAST)
    sets = stored(rows.join(sharing, "id", "left_semi").select("id", _sets(length)("text").alias("shingles")), folder, "sets")

    traits = sketched.select("id", "n_shingles", "sketch")
    hub_traits = traits.select(F.col("id").alias("hub"), F.struct("n_shingles", "sketch").alias("t"))
    pairs = members.where("id <> hub").select("id", "hub").distinct().join(traits, "id").join(hub_traits, "hub")
    pairs = pairs.where(_may_be_alike(F.col("t"), percent)).select("id", "hub")
    links, turn, outside = copies.select(F.col("id").alias("a"), F.col("class").alias("b")), 0, 0
    while True:
        turn += 1
        found = stored(_confirmed(sets, pairs, percent), folder, f"links-{turn}")
        links = links.union(found)
        groups = components(links, f"{folder}/turn-{turn}")
        # The first star has compared all of a bucket of two.
        placed = members.where("size > 2").select("bucket", "id").join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
        sizes = placed.groupBy("bucket", "component").agg(F.count("id").alias("own"))
        largest = sizes.groupBy("bucket").agg(F.max(F.struct("own", "component")).alias("main"), F.count("own").alias("groups")).where("groups > 1")
        open_members = placed.join(largest.select("bucket", "main.*").withColumnRenamed("component", "main"), "bucket")
        open_members = stored(open_members.join(traits, "id"), folder, f"open-{turn}")
        outsiders = open_members.where("component <> main")
        before, outside = outside, outsiders.select("id").distinct().count()
        if not outside or turn > 1 and found.count() < WORTHWHILE * before:
            break
        share = F.col("own") * (F.xxhash64("id", F.lit(turn)) % 1_000_000 + 1_000_000) / 2_000_000
        hubs = open_members.where("component = main").where(share < HUBS)
        hubs = hubs.groupBy("bucket").agg(F.collect_list(F.struct("id", "n_shingles", "sketch")).alias("hubs"))
        # One row for each outsider of a bucket, not for each pair; a pair that shares several buckets counts once.
        alike = F.filter("hubs", lambda hub: _may_be_alike(hub, percent))
        near = outsiders.join(hubs, "bucket").select("id", F.transform(alike, lambda hub: hub.id).alias("hubs")).where("size(hubs) > 0")
        pairs = near.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
        pairs = pairs.select("id", F.explode("hubs").alias("hub"))
    if outside:
        left = _sharing_rare_shingles(sets, open_members.select("id", "component").distinct(), percent, folder)
        found = stored(_confirmed(sets, stored(left, folder, "left"), percent), folder, "links-left")
        if not found.isEmpty():
            groups = components(links.union(found), f"{folder}/all")
    groups = groups.groupBy("id").agg(F.min("component").alias("component"))
    return sketched.select("id", "n_shingles").join(groups, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def _may_be_alike(hub: Column, percent: int) -> Column:
    """False for pairs whose set sizes rule a link out, or whose sketches differ too much for one."""
    sizes = [F.col("n_shingles"), hub.n_shingles]
    differing = F.lit(0)
    for k in range(SKETCH_PARTS):
        bits = F.col("sketch")[k].bitwiseXOR(hub.sketch[k])
        differing += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    part = 0.75 * (1 - percent / 100)
    most = BINS * part + 5 * (BINS * part * (1 - part)) ** 0.5
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing <= most)


def _parts(sets: pa.Array) -> Iterator[pa.Array]:
    """Slices of an array of sets with about ``PART_SHINGLES`` shingles each."""
    done = np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False)) // PART_SHINGLES
    limits = [0, *(np.flatnonzero(np.diff(done)) + 1).tolist(), len(sets)]
    for a, b in zip(limits, limits[1:]):
        yield sets.slice(a, b - a)


def _flat(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of an array of sets end to end, and the limits of the sets."""
    limits = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False))))
    return sets.flatten().to_numpy(zero_copy_only=False).view(np.uint64), limits


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall in each cell of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for part in _parts(batch["shingles"]):
                shingles, _ = _flat(part)
                total += np.bincount((shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["cell", "n"])

    found = sets.select("shingles").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.int64)
    out[found["cell"].to_numpy()] = found["n"].to_numpy()
    return out


def _rarest(percent: int, counts: np.ndarray):
    """Each set's rarest shingles, in order: so many that a set alike enough must share one."""

    def rarest_of_part(sets: pa.Array) -> pa.Array:
        shingles, limits = _flat(sets)
        sizes = np.diff(limits)
        text = np.repeat(np.arange(len(sets)), sizes)
        order = np.lexsort((shingles, counts[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)], text))
        kept = np.minimum(sizes, sizes - -(-percent * sizes // 100) + 1)
        first = np.arange(len(order)) - limits[text] < kept[text]
        rare = words.ragged(shingles[order][first].view(np.int64), np.concatenate(([0], np.cumsum(kept))))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), rare], ["n", "rare"])

    def rarest(sets: pa.Array) -> pa.Array:
        return pa.concat_arrays([rarest_of_part(part) for part in _parts(sets)])

    return F.arrow_udf(rarest, "struct<n: bigint, rare: array<bigint>>")


def _sharing_rare_shingles(sets: DataFrame, placed: DataFrame, percent: int, folder: str) -> DataFrame:
    """``(id, hub)`` for all texts of ``placed(id, component)`` in different components that can be alike enough.

    With a text's shingles in one order for all texts, rarest first, the first one that two texts share
    bounds how many they can share at all.
    """
    rare = sets.join(placed, "id").select("id", "component", _rarest(percent, _shingle_counts(sets))("shingles").alias("s"))
    rare = stored(rare.select("id", "component", "s.n", F.posexplode("s.rare").alias("at", "shingle")), folder, "rare")
    shared = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("id").alias("texts")).where("low < high")
    rare = rare.join(shared.select("shingle", F.ceil(F.col("texts") / MOST_SHARING).cast("int").alias("parts")), "shingle")
    one = rare.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    other = rare.select("shingle", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *[F.col(name).alias(f"hub_{name}") for name in ("id", "component", "n", "at")])
    most = F.least(F.col("n") - F.col("at"), F.col("hub_n") - F.col("hub_at"))
    can_be_alike = (100 + percent) * most >= percent * (F.col("n") + F.col("hub_n"))
    pairs = one.join(other, ["shingle", "part"]).where((F.col("id") > F.col("hub_id")) & (F.col("component") != F.col("hub_component")) & can_be_alike)
    return pairs.select("id", F.col("hub_id").alias("hub")).distinct()


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough, as ``(a, b)``."""
    # Columns are renamed after the join only, so that both joins read one shuffle of the sets.
    hubs = pairs.alias("p").join(sets.alias("s"), F.col("p.hub") == F.col("s.id")).select("p.id", "p.hub", F.col("s.shingles").alias("hub_shingles"))
    both = hubs.join(sets, "id")
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    alike = 100 * shared >= percent * (F.size("shingles") + F.size("hub_shingles") - shared)
    return both.where(alike).select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id.

    Of rows that repeat an id one stays.  Rows without id or words stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, length, percent)
    ids = groups.groupBy("id").agg(F.min("component").alias("component"), F.count("component").alias("times"))
    gone = ids.where("id <> component").select(F.col("id").alias(id_col))
    again = ids.where("id = component and times > 1").select(F.col("id").alias(id_col))
    left = docs.join(gone, id_col, "left_anti").select(docs.columns)
    repeated = left.join(again, id_col, "left_semi").dropDuplicates([id_col])
    return left.join(again, id_col, "left_anti").unionByName(repeated).select(docs.columns)
