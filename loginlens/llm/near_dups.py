"""Group documents whose word shingles overlap by 80% or more.

Texts are compared as multisets of five-word shingles.  BagMinHash gives each
text a short signature in which every place agrees between two texts with the
probability of their weighted Jaccard similarity.  Texts that agree in a whole
band of places are compared exactly, and links between them form groups.

Within a band's bucket no task meets all pairs.  Each pass compares a few
anchors with the bucket's other texts, and only where these are not in one
group yet; the next pass takes eight times as many anchors, until all texts
of the buckets that still hold several groups were anchors.  Before texts are
fetched for a pair, its parity sketches rule out most pairs that differ too
much; they never rule out a similar one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table, written

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share no band with probability (1 - 0.8 ** 4) ** 20, or 0.00003.
BANDS = 20
BAND_PLACES = 4
PLACES = BANDS * BAND_PLACES
# Texts of similarity 0.8 agree in fewer places with probability 0.00001.
LEAST_EQUAL_PLACES = 47
PARITY_LONGS = 32
MORE_ANCHORS = 8
# Texts that are signed together: their sketches take 16 KB each.
CHUNK_CHARS = 1 << 18
CHUNK_TEXTS = 1024

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text: its row, a hash of the shingle, and how often it occurs.

    Words lie between white space and are lower-cased.  A text of fewer than
    five words is one shingle, a text without words has none.
    """
    texts = [text.lower().encode() for text in texts]
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    letter = raw > 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
    # Each word's bytes as a polynomial: differences of running sums, moved back to the word's start.
    powers, inverse = _powers(len(raw))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(raw * powers, dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * inverse[starts])

    first = np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)]))
    rows, hashes = [], []
    for row, (low, high) in enumerate(zip(first[:-1], first[1:])):
        if high > low:
            size = min(SHINGLE_WORDS, high - low)
            found = np.zeros(high - low - size + 1, np.uint64)
            for i in range(size):
                found = (found + words[low + i : high - size + i + 1]) * _ODD
            found.sort()
            rows.append(np.full(len(found), row))
            hashes.append(found)
    if not rows:
        return np.empty(0, int), np.empty(0, np.uint64), np.empty(0, int)
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])]))
    return rows[new], _mix(hashes[new]), np.diff(np.append(new, len(hashes)))


@lru_cache(maxsize=2)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, modulus = 0x5851F42D4C957F2D, 1 << 64
    tables = []
    for factor in (base, pow(base, -1, modulus)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    powers, inverse = _power_table(1 << max(20, (size - 1).bit_length()))
    return powers[:size], inverse[:size]


def _wait(seeds: np.ndarray, rate: np.ndarray | float) -> np.ndarray:
    """Exponential waiting times that the seeds determine."""
    return -np.log(((seeds >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate


def signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signature of each of ``texts`` multisets of weighted elements.

    Every element has a Poisson process of points over its weights, cut into
    the ranges 0-1, 1-2, 2-4, 4-8 and so on.  A point falls on one place of the
    signature, and the earliest point below an element's weight wins the
    place.  A range that reaches beyond the weight is halved until its parts
    lie below or above it, each half going on with its own process, so two
    texts see the same points wherever both weights reach.
    """
    best = np.full(texts * PLACES, np.inf)
    if not len(rows):
        return best.reshape(texts, PLACES)
    level, reach = 0, np.ones(len(rows), bool)
    parts = []
    while reach.any():
        low, width = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
        reach = counts > low
        seeds = _mix(hashes[reach] ^ _mix(np.array([level], np.uint64)))
        parts.append((rows[reach], counts[reach], seeds, np.full(len(seeds), low), np.full(len(seeds), width)))
        level += 1
    row, weight, seed, low, width = (np.concatenate(column) for column in zip(*parts))
    time, place = _wait(seed, width), (_mix(seed + _ODD) % np.uint64(PLACES)).astype(np.int64)
    while len(row):
        inside = low + width <= weight
        np.minimum.at(best, row[inside] * PLACES + place[inside], time[inside])
        late = best.reshape(texts, PLACES).max(axis=1)
        going = time <= late[row]
        row, weight, seed, low, width, time, place = (
            column[going] for column in (row, weight, seed, low, width, time, place)
        )
        # A range of width one goes on to its next point.
        whole = width == 1
        # A wider one splits: one half keeps the point, the other waits for its own.
        split = ~whole
        half = width[split] // 2
        upper = (seed[split] & np.uint64(1)).astype(np.int64)
        kept_seed, other_seed = _mix(seed[split] ^ _ODD), _mix(seed[split] + np.uint64(0xD6E8FEB86659FD93))
        next_seed = _mix(seed[whole] + np.uint64(0xA0761D6478BD642F))
        new_seed = np.concatenate([next_seed, other_seed])
        new_width = np.concatenate([width[whole], half])
        new_time = np.concatenate([time[whole], time[split]]) + _wait(new_seed, new_width)
        new_place = (_mix(new_seed + _ODD) % np.uint64(PLACES)).astype(np.int64)
        row = np.concatenate([row[whole], row[split], row[split]])
        weight = np.concatenate([weight[whole], weight[split], weight[split]])
        low = np.concatenate([low[whole], low[split] + half * (1 - upper), low[split] + half * upper])
        width = np.concatenate([new_width, half])
        seed = np.concatenate([new_seed, kept_seed])
        time = np.concatenate([new_time, time[split]])
        place = np.concatenate([new_place, place[split]])
        below = low < weight
        row, weight, seed, low, width, time, place = (
            column[below] for column in (row, weight, seed, low, width, time, place)
        )
    return best.reshape(texts, PLACES)


def parities(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """Parity sketch of each of ``texts`` multisets, as 64-bit numbers.

    Every copy of an element falls into one of as many cells as the sketch has
    bits, each copy by a hash of its own, and a bit tells whether its cell holds
    an odd number.  What two multisets share cancels
    out, so each bit in which they differ takes at least one element that only
    one of them has.
    """
    cells = 64 * PARITY_LONGS
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    cell = _mix(np.repeat(hashes, counts) + copy.astype(np.uint64) * _ODD) % np.uint64(cells)
    held = np.bincount(np.repeat(rows, counts) * cells + cell.astype(np.int64), minlength=texts * cells)
    return np.packbits(held & 1).view(np.int64).reshape(texts, PARITY_LONGS)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature of each text as numbers of 32 bits (null where a text has no words), shingle count and parities."""
    for batch in batches:
        texts = [text.as_py() or "" for text in batch[1]]
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < min(len(texts), at + CHUNK_TEXTS) and size < CHUNK_CHARS:
                size += len(texts[end])
                end += 1
            found = shingles(texts[at:end])
            best = signatures(*found, end - at)
            numbers = (_mix(best.view(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            empty = np.isinf(best[:, 0])
            signed = pa.array([None if none else row for none, row in zip(empty, numbers)], pa.list_(pa.int32()))
            total = pa.array(np.bincount(found[0], found[2], end - at).astype(np.int64))
            odd = pa.array(list(parities(*found, end - at)), pa.list_(pa.int64()))
            columns = [batch[0].slice(at, end - at), signed, total, odd]
            yield pa.RecordBatch.from_arrays(columns, ["key", "signature", "shingles", "parities"])
            at = end


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets, as sorted elements and their counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return shared / total if total else 1.0


def _multiset(text: str) -> tuple[np.ndarray, np.ndarray]:
    _, hashes, counts = shingles([text])
    order = np.argsort(hashes)
    return hashes[order], counts[order]


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose texts overlap enough."""
    anchor = known = None
    for batch in batches:
        keep = []
        for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
            if text_a != anchor:
                anchor, known = text_a, _multiset(text_a)
            keep.append(overlap(known, _multiset(text_b)) >= SIMILARITY)
        yield batch.loc[keep, ["root_a", "root_b"]]


def text_key(text: Column) -> Column:
    """128-bit hash that stands for a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the groups of those text pairs ``a``, ``b`` that are similar."""
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    similar = with_texts.sortWithinPartitions("a").mapInPandas(_similar, "root_a binary, root_b binary")
    return written(similar.toDF("a", "b").distinct())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of everything that ``links`` (``a``, ``b``) connect, one root per group.

    Every round each node points to its smallest neighbour, pointers are
    followed twice, and links are redrawn between what they point to, until
    none is left.  Keys are hashes, so the number of rounds grows with the
    logarithm of the longest chain.
    """
    roots = None
    links = links.where("a != b")
    while roots is None or not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = written(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("b")))
        for _ in range(2):
            step = _followed(step, step)
        step = written(step)
        roots = written(step if roots is None else _followed(roots, step))
        ends = step.toDF("a", "to_a"), step.toDF("b", "to_b")
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = written(links.where("a != b").distinct())
    return roots.toDF("node", "root")


def _followed(pointers: DataFrame, step: DataFrame) -> DataFrame:
    """Pointers ``a`` to ``b`` that go one ``step`` further where there is one."""
    onward = step.toDF("b", "onward")
    return pointers.join(onward, "b", "left").select("a", F.coalesce("onward", "b").alias("b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every text of ``docs`` that is similar to another one, by ``text_key``."""
    keyed = docs.select(text_key(docs["text"]).alias("key"), docs["text"].alias("text"))
    signed = keyed.mapInArrow(_signed, "key binary, signature array<int>, shingles long, parities array<long>")
    signed = signed.where("signature IS NOT NULL")
    signed = written(signed.dropDuplicates(["key"]))
    bands = F.array(
        *[F.xxhash64(F.lit(i), F.slice("signature", BAND_PLACES * i + 1, BAND_PLACES)) for i in range(BANDS)]
    )
    banded = signed.select("key", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("key").alias("first")).where("size > 1")
    # Written first here and below, so that Spark is free to split the joins of a hot bucket or group.
    members = written(banded.join(written(shared), "bucket"))
    texts = keyed.join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text"))
    texts = written(texts)

    pairs = members.where("key != first").selectExpr("first AS a", "key AS b", "first AS root_a", "key AS root_b")
    groups = connected(_verified(pairs.distinct(), texts))
    members = members.drop("first")
    share = MORE_ANCHORS
    while True:
        rooted = members.drop("root").join(groups.toDF("key", "root"), "key", "left")
        rooted = rooted.withColumn("root", F.coalesce("root", "key"))
        mixed = rooted.groupBy("bucket").agg((F.min("root") != F.max("root")).alias("mixed")).where("mixed")
        members = written(rooted.join(written(mixed), "bucket", "left_semi"))
        largest = members.agg(F.max("size")).first()[0]
        if largest is None:
            return groups
        # Sketches are wide, so only texts whose bucket still holds several groups get theirs.
        sketched = written(members.join(signed, "key"))
        chance = F.pmod(F.xxhash64("key", "bucket"), F.lit(1 << 20)) / float(1 << 20)
        joined = connected(_verified(_pairs(sketched.where(chance * F.col("size") < share), sketched), texts))
        if not joined.isEmpty():
            moved = _followed(groups.toDF("a", "b"), joined.toDF("a", "b")).toDF("node", "root")
            groups = written(moved.union(joined.join(groups, "node", "left_anti")))
        if share >= largest:
            return groups
        share *= MORE_ANCHORS


def _pairs(anchors: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of texts from different groups that share a bucket and may be similar, once each.

    Multisets of ``n`` elements in all have a similarity of ``t`` if ``n * (1 - t) / (1 + t)``
    of these are in only one of the two, and so many of their parities can differ at most.
    """
    differing = " + ".join(f"bit_count(x.parities[{i}] ^ y.parities[{i}])" for i in range(PARITY_LONGS))
    most = f"(x.shingles + y.shingles) * {(1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9:.12f}D"
    equal = F.filter(F.zip_with("x.signature", "y.signature", lambda x, y: x == y), lambda same: same)
    matched = [F.expr("x.bucket = y.bucket AND x.root != y.root"), F.expr(f"{differing} <= {most}")]
    matched.append(F.size(equal) >= LEAST_EQUAL_PLACES)
    joined = anchors.alias("x").join(members.alias("y"), matched)
    ends = [F.struct(F.col(f"{side}.key"), F.col(f"{side}.root")) for side in "xy"]
    ordered = joined.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    return ordered.selectExpr("low.key AS a", "high.key AS b", "low.root AS root_a", "high.root AS root_b").distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its ``group_id`` and whether it is the one that is ``kept``.

    A group is named by its smallest ``doc_id``, which also stays.  Equal texts
    always share a group, texts without words only with equal ones.  Other
    columns are ignored.
    """
    rows = docs.select(docs["doc_id"].cast("long"), text_key(docs["text"]).alias("node"))
    rooted = written(rows.join(similar_groups(docs), "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return rooted.join(written(groups), "root").select(
        "doc_id", "group_id", "group_size", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one row of each group of similar texts, all columns as they are.

    The row with the smallest ``doc_id`` stays, null ids last.
    """
    order = F.coalesce(docs["doc_id"].cast("long"), F.lit((1 << 63) - 1)).alias("order")
    # Rows are chosen by id and hash; their texts stay where they are.
    same = ["order", "node"]
    ids = written(docs.select(order, text_key(docs["text"]).alias("node")).groupBy(*same).agg(F.count("*").alias("rows")))
    repeated = ids.groupBy("node").agg(F.sum("rows").alias("rows")).where("rows > 1").select("node", F.col("node").alias("root"))
    groups = similar_groups(docs)
    grouped = ids.join(written(groups.union(repeated.join(groups, "node", "left_anti"))), "node")
    stays = written(grouped.groupBy("root").agg(F.min(F.struct(*same, "rows")).alias("stays"))).select("stays.*")
    twice = stays.where("rows > 1")
    gone = written(grouped.select(*same).join(stays.where("rows = 1"), same, "left_anti"))

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, order, text_key(docs["text"]).alias("node"))
    kept = rows.join(gone, same, "left_anti").select("row.*")
    if twice.isEmpty():
        return kept
    one_each = rows.join(twice, same, "left_semi").groupBy(*same).agg(F.first("row").alias("row"))
    return kept.union(one_each.select("row.*"))


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of similar texts of every document."""
    return near_copies(read_table(spark, tables_dir, "documents"))
