"""Count the tokens of texts without encoding every word anew."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField

from marketstream.llm.splits import splitter
from marketstream.llm.texts import annotate, short_batches

#: The split of the word-end vocabulary: contractions, letters, single digits, other signs.
SPLIT = splitter(r"'s|'t|'re|'ve|'m|'ll|'d|<L>+|<N>|<O>+")

#: Longer words are hardly ever frequent and stay out of the broadcast table, which bounds its size.
LONGEST_SHARED = 64


def pieces(text: str) -> list[str]:
    """The words that the tokenizer looks up, after its own normalisation."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return SPLIT(text.lower())


def load_tokenizer(data: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_buffer(data)


def frequent_words(docs: DataFrame, text_col: str, size: int) -> list[str]:
    """The ``size`` commonest words of all texts, up to LONGEST_SHARED characters each.

    Tasks count what stands between white space, as that is quick, and split it into
    the tokenizer's words once at the end.  A task that has met very many different
    ones forgets the rarest, so rare words may be missing; each task sends ``size`` words at most.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                met.update(w for w in (text or "").lower().split() if len(w) <= LONGEST_SHARED)
                if len(met) > 20 * size:
                    met = Counter(dict(met.most_common(10 * size)))
        counts: Counter = Counter()
        for chunk, n in met.items():
            for word in pieces(chunk):
                counts[word] += n
        words, numbers = zip(*counts.most_common(size)) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

    short_batches(docs)
    found = docs.select(docs[text_col].alias("text")).mapInArrow(run, "word string, n long")
    return [row.word for row in found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size).collect()]


def counter(data: bytes, frequent: dict[str, int], cache_words: int) -> Callable[[str], int]:
    """A function that counts the tokens of one text."""
    tokenizer = load_tokenizer(data)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    rare: dict[str, int] = {}
    known, seen = frequent.get, rare.get

    def count(text: str) -> int:
        if "<|" in text and any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        words = pieces(text)
        lengths = list(map(known, words))
        total = 0
        if None in lengths:
            missed = [w for w, n in zip(words, lengths) if n is None]
            found = list(map(seen, missed))
            if None in found:
                if len(rare) > cache_words:
                    rare.clear()
                new = list({w for w, n in zip(missed, found) if n is None})
                fresh = {w: len(e.ids) for w, e in zip(new, tokenizer.encode_batch(new, add_special_tokens=False))}
                rare.update(fresh)
                found = [fresh[w] if n is None else n for w, n in zip(missed, found)]
            total = sum(found)
        return total + sum(filter(None, lengths))

    return count


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 shared_words: int = 20_000, cache_words: int = 400_000) -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of ``docs`` under a word-end vocabulary file.

    Counts equal those of the tokenizers library without begin and end tokens;
    special strings inside a text count as their one token.  A null text is
    empty and has none.  Each task looks words up in a broadcast table of the
    corpus's most frequent ones (at most ``shared_words``), then in its worker's own
    cache, and encodes only what both lack; the words of texts are never shuffled.
    """
    with open(vocabulary, "rb") as file:
        data = file.read()
    words = frequent_words(docs, text_col, shared_words)
    encoded = load_tokenizer(data).encode_batch(words, add_special_tokens=False)
    shared = docs.sparkSession.sparkContext.broadcast((data, {w: len(e.ids) for w, e in zip(words, encoded)}))

    def start():
        count = _worker_counter(shared, cache_words)
        return lambda text: (len(text.encode("utf-8", "surrogatepass")), count(text))

    return annotate(docs, [id_col], text_col,
                    [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())], start)


_COUNTERS: dict[int, Callable[[str], int]] = {}


def _worker_counter(shared, cache_words: int) -> Callable[[str], int]:
    """One counter per broadcast table and worker process, kept between tasks."""
    key = hash((len(shared.value[0]), tuple(shared.value[1])[:50], len(shared.value[1])))
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = counter(*shared.value, cache_words)
    return _COUNTERS[key]
