"""Find benchmark items in documents by meaning, then confirm them word by word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketstream.llm.texts import short_batches, written
from marketstream.llm.words import word_hashes

#: Passages start every BLOCK words and have these numbers of blocks.
BLOCK, SPANS = 8, (3, 5, 8)
LONGEST_PART = BLOCK * SPANS[-1] - BLOCK
#: A passage is searched if it has so many of the words by which items can be told.
HINTS = 4
_SENTENCE = re.compile(r"(?<=[.?!])\s+|\n+")


@dataclass(frozen=True)
class Part:
    """Up to LONGEST_PART words of one item; ``answer`` are the words of its last sentence."""
    item: int
    words: tuple[int, ...]
    answer: tuple[int, ...]


def _hashes(text: str) -> np.ndarray:
    return word_hashes(text.encode("utf-8", "surrogatepass").lower())


def item_parts(item: int, text: str, least_words: int) -> list[Part]:
    """The parts by which an item is searched; none if it is too short to tell from chance."""
    words = _hashes(text).tolist()
    if len(words) < least_words:
        return []
    answer = tuple(_hashes(_SENTENCE.split(text.strip())[-1]).tolist())
    n = -(-len(words) // LONGEST_PART)
    cuts = [len(words) * k // n for k in range(n + 1)]
    return [Part(item, tuple(words[a:b]), answer if b == len(words) and len(answer) < b - a else ())
            for a, b in zip(cuts, cuts[1:])]


class Vocabulary:
    """Places of the benchmark's words; other words of the corpus have none."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.bits = np.uint64(64 - 18)
        self.slots = np.zeros(1 << 18, bool)
        self.slots[words >> self.bits] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the text and in the vocabulary of all words that are known."""
        at = np.flatnonzero(self.slots[hashes >> self.bits])
        found = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        known = self.words[found] == hashes[at]
        return at[known], found[known]


def lcs_places(item: Sequence[int], words: Sequence[int]) -> int:
    """Bits of the places of ``item`` that a longest common subsequence with ``words`` uses."""
    where: dict[int, int] = {}
    for k, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << k
    full = (1 << len(item)) - 1
    row = full
    for word in words:
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return ~row & full


def _known_words(docs: DataFrame, id_col: str, text_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Per text: its number of words, and place and gap to the one before of each word in the vocabulary.

    All later steps read this table, so each text is split and hashed once.
    """
    short_batches(docs)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("id is not null and text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gaps, words = [], [], []
            for text in batch.column(1).to_pylist():
                hashes = _hashes(text)
                at, found = vocabulary.places(hashes)
                sizes.append(len(hashes))
                gaps.append(np.diff(at, prepend=0).astype(np.int32))
                words.append(found.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(gaps, pa.list_(pa.int32())),
                 pa.array(words, pa.list_(pa.int32()))], ["id", "size", "gaps", "words"])

    kind = texts.schema["id"].dataType.simpleString()
    return written(texts.mapInArrow(run, f"id {kind}, size int, gaps array<int>, words array<int>"))


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column without nulls, as views."""
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def _document_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """In how many texts each word of the vocabulary occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for words in _lists(batch.column(0)):
                counts[np.unique(words)] += 1
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["word", "n"])

    out = np.zeros(size, np.int64)
    for word, n in texts.select("words").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


def telling_words(parts: list[np.ndarray], counts: np.ndarray, least_share: float, hints: int = 1) -> np.ndarray:
    """Marks words of which every passage that holds ``least_share`` of a part has at least ``hints``.

    Such a passage lacks at most the remaining share of the part's words, so of
    any ``hints`` words more than that, it has ``hints``.  The rarest ones are taken.
    """
    telling = np.zeros(len(counts), bool)
    for words in parts:
        lacking = len(words) - ceil(least_share * len(words))
        telling[words[np.argsort(counts[words], kind="stable")[:lacking + hints]]] = True
    return telling


def _latent_basis(texts: DataFrame, idf: np.ndarray, telling: np.ndarray, topics: int) -> np.ndarray:
    """Orthonormal basis of the main directions in TF-IDF space, words by topics.

    One step of randomised SVD: with A the TF-IDF matrix of all passages that
    have a telling word and R random, A'AR spans A's leading right singular
    vectors.  Tasks add up their own passages' share; only words by topics
    numbers leave each task.
    """
    random = np.random.default_rng(5).standard_normal((len(idf), topics)).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(idf), topics), np.float64)
        weighted = random * idf[:, None]
        for batch in batches:
            for gaps, found in zip(_lists(batch.column(0)), _lists(batch.column(1))):
                # Passages of SPANS[-1] blocks side by side: each word adds its passage's projection.
                passage = np.cumsum(gaps) // (BLOCK * SPANS[-1])
                told = passage[telling[found]]
                if not len(told):
                    continue
                mine = np.zeros(passage[-1] + 1, bool)
                mine[told] = True
                mine = mine[passage]
                passage, found = passage[mine], found[mine]
                passage = np.cumsum(np.diff(passage, prepend=passage[0]) > 0)
                cuts = np.searchsorted(passage, np.arange(0, passage[-1] + 1, 256))
                for start, end in zip(cuts, [*cuts[1:], len(found)]):
                    words, row = np.unique(found[start:end], return_inverse=True)
                    column = passage[start:end] - passage[start]
                    size = len(words), column[-1] + 1
                    times = np.bincount(row * size[1] + column, minlength=size[0] * size[1]).reshape(size).astype(np.float32)
                    projected = times.T @ weighted[words]
                    projected /= (times.T @ idf[words] ** 2)[:, None] + 1e-9
                    total[words] += times @ projected
        total *= idf[:, None]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(idf))), pa.array(list(total), pa.list_(pa.float64()))], ["word", "sums"])

    parts = texts.select("gaps", "words").mapInArrow(run, "word long, sums array<double>")
    sums = parts.groupBy("word").agg(*[F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(topics)])
    matrix = np.zeros((len(idf), topics))
    for row in sums.collect():
        matrix[row[0]] = row[1:]
    return np.linalg.qr(matrix)[0].astype(np.float32)


def _searcher(parts: list[Part], places: list[np.ndarray], counts: np.ndarray, rows: np.ndarray,
              least_cosine: float, least_share: float) -> Callable[[int, np.ndarray, np.ndarray], dict]:
    """The function that finds (share, cosine) per item in one text's known words."""
    goals = np.array([rows[words].sum(axis=0) for words in places])
    goals /= np.linalg.norm(goals, axis=1, keepdims=True) + 1e-9
    hints = min(HINTS, *(ceil(least_share * len(words)) for words in places))
    telling = telling_words(places, counts, least_share, hints)
    # An item is compared with passages of the shortest span that holds it wherever it starts.
    fits = np.searchsorted(np.array(SPANS[:-1]) * BLOCK - BLOCK, [len(p.words) for p in parts])
    spans = [(span, np.flatnonzero(fits == k)) for k, span in enumerate(SPANS) if (fits == k).any()]

    def search(size: int, at: np.ndarray, found: np.ndarray) -> dict[int, tuple[float, float]]:
        out: dict[int, tuple[float, float]] = {}
        hinted = at[telling[found]] // BLOCK
        if len(hinted) < hints:
            return out
        blocks = -(-size // BLOCK)
        # A passage is read with one more block on each side.
        before = np.concatenate([[0, 0], np.cumsum(np.bincount(hinted, minlength=blocks))])
        for span, members in spans:
            starts = np.arange(max(1, blocks - span + 1))
            ends = np.minimum(starts + span, blocks)
            starts = starts[before[np.minimum(ends + 2, blocks + 1)] - before[starts] >= hints]
            if not len(starts):
                continue
            first, last = np.searchsorted(at, [starts * BLOCK, (starts + span) * BLOCK])
            passages = np.array([rows[found[a:b]].sum(axis=0) for a, b in zip(first, last)])
            passages /= np.linalg.norm(passages, axis=1, keepdims=True) + 1e-9
            cosines = passages @ goals[members].T
            for k, n in np.argwhere(cosines >= least_cosine).tolist():
                part, words = parts[members[n]], places[members[n]]
                lo, hi = np.searchsorted(at, [(starts[k] - 1) * BLOCK, (starts[k] + span + 1) * BLOCK])
                seen = lcs_places(words.tolist(), found[lo:hi].tolist())
                share = seen.bit_count() / len(words)
                answered = (seen >> len(words) - len(part.answer)).bit_count()
                if share >= least_share and 2 * answered >= len(part.answer):
                    out[part.item] = max(out.get(part.item, (0.0, 0.0)), (share, float(cosines[k, n])))
        return out

    return search


def _search(texts: DataFrame, search: Callable[[int, np.ndarray, np.ndarray], dict]) -> DataFrame:
    """(id, item_id, cosine, share) of each item part found in a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(1).to_pylist(), _lists(batch.column(2)), _lists(batch.column(3)))
            out = [(k, item, cosine, share) for k, (size, gaps, words) in enumerate(texts)
                   for item, (share, cosine) in search(size, np.cumsum(gaps), words).items()]
            k, item, cosine, share = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(k, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(cosine, pa.float64()), pa.array(share, pa.float64())], ["id", "item_id", "cosine", "share"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "size", "gaps", "words").mapInArrow(run, f"id {kind}, item_id long, cosine double, share double")


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               least_cosine: float = 0.55, least_share: float = 0.75, least_words: int = 8,
               topics: int = 128, block_items: int = 2000) -> DataFrame:
    """(id, item_id, cosine, share) for each benchmark item (item_id, text) that a document holds.

    Documents are cut into overlapping passages.  Those without any of an item's
    rarer words can't hold it and are passed over.  A passage whose latent
    vector has a cosine of at least ``least_cosine`` with an item's is compared
    word by word: a longest common subsequence must cover ``least_share`` of
    the item's words, and half of its last sentence, the answer.  So small
    changes and insertions don't hide an item, while its question alone is no
    leak.  Long items are searched part by part.  Items of fewer than
    ``least_words`` words, or without id or text, are not searched; documents
    without id or text hold nothing.

    Word weights and the latent space cover all documents.  The benchmark is
    taken in blocks of ``block_items`` items, so each broadcast is bounded.
    """
    found: list[DataFrame] = []
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator()
    rest = True
    while rest:
        parts: list[Part] = []
        rest = False
        for n, item in enumerate(items, 1):
            parts += item_parts(item.item_id, item.text, least_words)
            if n >= block_items:
                rest = True
                break
        if not parts:
            continue
        vocabulary = Vocabulary(np.unique(np.array([w for p in parts for w in p.words], np.uint64)))
        texts = _known_words(docs, id_col, text_col, vocabulary)
        counts = _document_frequencies(texts, len(vocabulary.words))
        places = [vocabulary.places(np.array(p.words, np.uint64))[1] for p in parts]
        telling = telling_words(places, counts, least_share)
        # Cubed, so that words of every second text don't draw the latent space to themselves.
        idf = (np.log((1 + texts.count()) / (1 + counts)) ** 3).astype(np.float32)
        basis = _latent_basis(texts, idf, telling, min(topics, len(idf)))
        search = _searcher(parts, places, counts, basis * idf[:, None], least_cosine, least_share)
        found.append(_search(texts, search))
    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"id {kind}, item_id long, cosine double, share double")
    for one in found:
        out = out.union(one)
    # Repeated items and repeated documents give one row for each pair.
    return out.groupBy("id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("share").alias("share")) \
        .withColumnRenamed("id", id_col)
