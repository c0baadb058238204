"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact links."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from marketstream.llm.components import connected_components
from marketstream.llm.texts import annotate, short_batches, written
from marketstream.llm.words import mix, shingle_set

#: 32 bands of 5 hashes miss a pair at similarity 0.75 once in 5,000 times, at 0.8 once in 300,000.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS
#: Signatures are compared so many hashes at a time.
STEP = 32
#: Members of a large bucket are compared in tiles of about so many shingles.
TILE = 1 << 20
#: How often each bucket compares its members with another one before it compares the rest in pairs.
STAR_ROUNDS = 1
_random = np.random.default_rng(77)
_MUL = _random.integers(0, 1 << 63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _random.integers(0, 1 << 63, (HASHES, 1), dtype=np.uint64)
_BAND_MUL = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles, as 32-bit numbers."""
    lowest = np.full(HASHES, 0xFFFFFFFF, np.uint64)
    for k in range(0, len(shingles), 1024):
        hashed = (_MUL * shingles[k:k + 1024] + _ADD) >> np.uint64(32)
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest.astype(np.uint32)


def _sketch(text: str) -> tuple:
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, 0, 0, [], b""
    low = signature(shingles)
    bands = mix((low.reshape(BANDS, ROWS) * _BAND_MUL).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    one, two = mix(shingles).sum(dtype=np.uint64), mix(shingles ^ _MUL[0]).sum(dtype=np.uint64)
    # One byte of each value is enough to compare: others are equal once in 256 times, which only lets a pair go on.
    return (len(shingles), int(one.view(np.int64)), int(two.view(np.int64)), bands.view(np.int64), low.astype(np.uint8).tobytes())


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each step of a comparison, the fewest equal hashes with which a pair goes on.

    With fewer, the chance that the similarity reaches ``similarity`` is below
    ``miss``, given the hashes seen so far and no knowledge before them.  (The
    posterior is a beta distribution, whose tail is a binomial sum.)
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def _filter_pairs(pairs: DataFrame, left: str, right: str, keep) -> DataFrame:
    """The pairs (a, b) for which ``keep`` accepts the two binary columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [keep(x, y) for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(mask, pa.bool_()))
    short_batches(pairs)
    return pairs.select("a", "b", left, right).mapInArrow(run, pairs.select("a", "b").schema)


def _attach(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs (a, b) with the ``value`` of both ends."""
    return pairs.join(table.select(F.col("id").alias("a"), F.col(value).alias("left")), "a") \
        .join(table.select(F.col("id").alias("b"), F.col(value).alias("right")), "b")


def promising(x: np.ndarray, others: np.ndarray, least: list[int]) -> np.ndarray:
    """Rows of ``others`` whose similarity with ``x`` may still be high enough after each step."""
    rows = np.arange(len(others))
    matches = np.zeros(len(others), np.int64)
    for k, fewest in enumerate(least):
        step = slice(k * STEP, (k + 1) * STEP)
        matches += np.count_nonzero(others[rows, step] == x[step], axis=1)
        rows, matches = rows[matches >= fewest], matches[matches >= fewest]
    return rows


def _likely(pairs: DataFrame, sketches: DataFrame, least: list[int]) -> DataFrame:
    """The pairs (a, b) whose signatures don't rule out a link."""
    def keep(x: bytes, y: bytes) -> bool:
        return len(promising(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)[None], least)) > 0

    return _filter_pairs(_attach(pairs, sketches, "low"), "left", "right", keep)


def _short_sets(sets: DataFrame) -> DataFrame:
    """The shingle sets with 32 bits of each hash: half the size, and no pair looks less alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [np.frombuffer(x, np.uint64).astype(np.uint32).tobytes() for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], ["id", "short"])

    short_batches(sets)
    return sets.mapInArrow(run, f"id {sets.schema['id'].dataType.simpleString()}, short binary")


def close_pairs(places: np.ndarray, marks: np.ndarray, sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                least: list[int], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``left`` and ``right`` in different places that look similar enough.

    Signatures are compared first, then the sets.  If ``left`` and ``right`` are
    the same, each pair is returned once.
    """
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    same = np.array_equal(left, right)
    inside = np.zeros(codes.max(initial=0) + 1, np.int32)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k, i in enumerate(left):
        others = right[k + 1:] if same else right
        others = others[(places[others] != places[i]) & (
            100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
        if len(others):
            others = others[promising(marks[i], marks[others], least)]
        if len(others):
            mine = codes[starts[i]:starts[i] + sizes[i]]
            inside[mine] = 1
            shared = np.array([np.count_nonzero(inside[codes[starts[j]:starts[j] + sizes[j]]]) for j in others])
            inside[mine] = 0
            others = others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)]
            a.append(np.full(len(others), i))
            b.append(others)
    return np.concatenate(a), np.concatenate(b)


def _likely_within(placed: DataFrame, sketches: DataFrame, sets: DataFrame, least: list[int], percent: int) -> DataFrame:
    """The pairs (a, b) of a bucket, in different places, that look similar enough.

    Members of a bucket meet in tiles of bounded size, and only similar pairs leave
    a tile, so many documents that are alike but not enough make few rows.
    """
    tiles = placed.groupBy("band").agg(F.ceil(F.sum("n") / TILE).cast("int").alias("tiles"))
    marks = sketches.select("id", "low").join(placed.select("id").distinct(), "id", "left_semi").join(_short_sets(sets), "id")
    dealt = placed.join(tiles.hint("rebalance"), "band").join(marks, "id") \
        .withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .groupBy("band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")) \
        .agg(F.collect_list(F.struct("id", F.xxhash64("place").alias("place"), "own", "low", "short")).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids, place, own, low, short = members.values.flatten()
                own = own.to_numpy()
                marks = np.frombuffer(b"".join(low.to_pylist()), np.uint8).reshape(-1, HASHES)
                a, b = close_pairs(place.to_numpy(), marks, [np.frombuffer(x, np.uint32) for x in short.to_pylist()],
                                   np.flatnonzero(own == one), np.flatnonzero(own == two), least, percent)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    kind = placed.schema["id"].dataType.simpleString()
    short_batches(placed, 10)
    found = written(dealt.select("one", "two", "members").mapInArrow(run, f"a {kind}, b {kind}"))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    def similar(x: bytes, y: bytes) -> bool:
        one, two = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
            return False
        shared = len(np.intersect1d(one, two, assume_unique=True))
        return 100 * shared >= percent * (len(one) + len(two) - shared)

    return written(_filter_pairs(_attach(written(pairs), sets, "shingles"), "left", "right", similar))


def _still_apart(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """(band, id, place) of the buckets whose members the links leave in several components."""
    placed = buckets.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left") \
        .select("band", "id", "n", F.coalesce("component", "id").alias("place"))
    split = placed.groupBy("band").agg(F.min("place").alias("p"), F.max("place").alias("q")).where("p < q").select("band")
    return written(placed.join(split.hint("rebalance"), "band", "left_semi"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 75, miss: float = 1e-4) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``docs``.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest id
    reachable by links, and the document that bears it is kept.  Documents
    without words are linked with nothing.  Rows that repeat an id are one
    document, linked with whatever any of its rows is.  A row without an id has
    no component and is kept.

    Documents with equal shingle sets share one representative.  Among those,
    candidates agree in a band of MinHash values.  Each bucket first compares
    all members with its smallest one, then those in other components with
    another member.  Only members that are still in different components are
    compared with each other, inside tiles of bounded size, so a large group of
    copies costs a few comparisons per member.  Comparisons stop as
    soon as the equal hashes make a link less likely than ``miss``; what
    remains is checked on the whole shingle sets.
    """
    least = least_matches(percent / 100, miss)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = written(annotate(texts, ["id"], "text", [
        StructField("n_shingles", LongType()), StructField("s1", LongType()), StructField("s2", LongType()),
        StructField("bands", ArrayType(LongType())), StructField("low", BinaryType())], lambda: _sketch))
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("s1", "s2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = filled.select("id", "s1", "s2").join(
        classes.where("first < last").hint("rebalance"), ["s1", "s2"]).select(F.col("first").alias("a"), F.col("id").alias("b"))
    heads = written(filled.select("id", "s1", "s2", "n_shingles", "bands", "low").join(
        classes.select("s1", "s2", F.col("first").alias("id")), ["s1", "s2", "id"], "left_semi")
        .select("id", F.col("n_shingles").alias("n"), "bands", "low").dropDuplicates(["id", "low"]))
    one_each = heads.dropDuplicates(["id"])

    banded = heads.select("id", "n", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    buckets = written(banded.join(hubs.select("band", "hub").hint("rebalance"), "band"))
    members = buckets.select("id").distinct()
    sets = written(annotate(texts.join(members, "id", "left_semi"), ["id"], "text", [StructField("shingles", BinaryType())],
                            lambda: lambda text: (shingle_set(text).tobytes(),)).dropDuplicates(["id"]))

    stars = buckets.where("id > hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = _linked(_likely(stars, one_each, least), sets, percent)
    for turn in range(STAR_ROUNDS):
        placed = _still_apart(buckets, links)
        hubs = placed.groupBy("band").agg(F.min(F.struct(F.xxhash64("id", "band", F.lit(turn)), "id", "place")).alias("hub"))
        stars = placed.join(hubs.select("band", "hub.id", "hub.place").toDF("band", "hub", "home").hint("rebalance"), "band") \
            .where("place <> home").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        links = written(links.union(_linked(_likely(stars, one_each, least), sets, percent)))
    others = _likely_within(_still_apart(buckets, links), one_each, sets, least, percent)
    links = links.union(_linked(others, sets, percent)).union(copies)

    components = connected_components(links)
    return sketches.select("id", "n_shingles").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
