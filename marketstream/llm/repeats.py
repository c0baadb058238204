"""Cut every long byte string that the corpus holds more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketstream.llm.texts import short_batches, written
from marketstream.llm.words import mix

#: Texts are read in overlapping slices of so many bytes, which bounds memory.
SLICE = 1 << 19
_random = np.random.default_rng(400)
_CODES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << n.bit_length()
        _powers[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x, np.uint64)])
                      for x in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


class Windows:
    """Hashes of any stretch of a byte string, each in constant time."""

    def __init__(self, data: bytes):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.r_[np.uint64(0), np.cumsum(_CODES[np.frombuffer(data, np.uint8)] * up[:len(data)])]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all_of(self, length: int) -> np.ndarray:
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * self.down[:count])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of window starts that share an anchor: first, last, anchor hash, hash of the whole range.

    A window of ``length`` bytes has as its anchor the lowest hash among its
    inner windows of 5/8 of the length.  That depends on the window's own bytes
    only, so equal windows have equal anchors at the same place.
    """
    inner = length * 5 // 8
    reach = length - inner + 1
    windows = Windows(data)
    hashed = windows.all_of(inner)
    low = (hashed & ~np.uint64((1 << 20) - 1)) | np.arange(len(hashed), dtype=np.uint64)
    width = 1
    while width * 2 <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < reach:
        low = np.minimum(low[:width - reach], low[reach - width:])
    at = (low & np.uint64((1 << 20) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    whole = windows.hashes(first, last + length) ^ mix((at[first] - first).astype(np.uint64))
    return first, last, hashed[at[first]], whole


def _slices(size: int, length: int) -> Iterator[tuple[int, int]]:
    """Slices that between them hold each window once."""
    for start in range(0, max(0, size - length + 1), SLICE):
        yield start, min(size, start + SLICE + length - 1)


def _emit(df: DataFrame, schema: str, of_row: Callable[[dict], list[np.ndarray]]) -> DataFrame:
    """Rows (id, row, columns of ``schema``) from the arrays that ``of_row`` makes of each row of ``df``."""
    short_batches(df)
    own = StructType([df.schema["id"], df.schema["row"]])
    full = StructType(own.fields + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(full)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 50):
                rows = batch.slice(part, 50)
                made = [of_row(r) for r in rows.select(range(2, rows.num_columns)).to_pylist()]
                counts = pa.array(np.repeat(np.arange(len(made)), [len(m[0]) for m in made]))
                columns = [np.concatenate(c) for c in zip(*made)] if made else []
                if columns:
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(counts), rows.column(1).take(counts),
                         *(pa.array(c, arrow.field(k + 2).type) for k, c in enumerate(columns))], schema=arrow)

    return df.mapInArrow(run, full)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row of ``docs``; kept are the remaining bytes.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else in the corpus, in the same document or another.  Matches
    never cross documents and may end inside a character.  A null text is empty.
    Rows equal in id and text are one document; rows without an id stay whole
    and are compared with nothing.

    Each window of ``length`` bytes belongs to an anchor, one for about every
    ``length`` / 5 bytes.  Windows whose anchor is unique are unique.  If all
    windows of an anchor repeat together, as inside copied text, one hash shows
    it.  Only around the borders of copied text are windows compared one by one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data")) \
        .select("id", F.xxhash64("data").alias("row"), "data")

    def of_text(row: dict) -> list[np.ndarray]:
        parts = [[x + start if k < 2 else x.view(np.int64) for k, x in enumerate(anchors(row["data"][start:end], length))]
                 for start, end in _slices(len(row["data"]), length)]
        return [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 4

    usable = texts.where(F.col("id").isNotNull() & (F.length("data") >= length))
    ranges = _emit(usable, "first int, last int, anchor long, whole long", of_text)
    place = F.struct("id", "row", "first", "last")
    spot = F.xxhash64("id", "row", "first")
    twice = ranges.groupBy("anchor").agg(F.min(spot).alias("x"), F.max(spot).alias("y")).where("x < y").select("anchor")
    ranges = written(ranges.join(twice.hint("rebalance"), "anchor", "left_semi"))

    groups = written(ranges.groupBy("anchor", "whole").agg(F.min(place).alias("x"), F.max(place).alias("y")))
    copied = ranges.join(groups.where("x < y").select("anchor", "whole").hint("rebalance"), ["anchor", "whole"], "left_semi") \
        .select("id", "row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # One range of each group stands for its copies where others of the anchor are open.
    border = groups.join(groups.where("x = y").select("anchor").distinct().hint("rebalance"), "anchor", "left_semi") \
        .select("x.*", (F.col("x") == F.col("y")).alias("open")) \
        .groupBy("id", "row").agg(F.collect_list(F.struct("first", "last", "open")).alias("ranges"))

    def of_ranges(row: dict) -> list[np.ndarray]:
        out = []
        for start, end in _slices(len(row["data"]), length):
            hashed = None
            for r in row["ranges"]:
                if start <= r["first"] < start + SLICE:
                    hashed = Windows(row["data"][start:end]).all_of(length) if hashed is None else hashed
                    at = np.arange(r["first"], r["last"] + 1)
                    out.append((at, hashed[at - start].view(np.int64), np.full(len(at), r["open"])))
        return [np.concatenate(c) for c in zip(*out)]

    single = _emit(texts.dropDuplicates(["id", "row"]).join(border, ["id", "row"]), "start int, window long, open boolean", of_ranges)
    single = written(single)
    again = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    found = single.where("open").join(again.hint("rebalance"), "window", "left_semi") \
        .select("id", "row", "start", (F.col("start") + length).alias("end"))

    spans = copied.union(found).groupBy("id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(row: dict) -> list:
        data = np.frombuffer(row["data"], np.uint8)
        steps = np.zeros(len(data) + 1, np.int32)
        for span in row["spans"] or ():
            steps[span["start"]] += 1
            steps[span["end"]] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        runs = np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)
        kept = np.empty(1, object)
        kept[0] = data[~gone].tobytes()
        return [np.array([len(data)]), np.array([np.count_nonzero(gone)]), np.array([runs]), kept]

    out = _emit(texts.join(spans, ["id", "row"], "left"), "n_bytes long, n_removed long, n_spans long, kept binary", cut)
    return out.drop("row").withColumnRenamed("id", id_col)
