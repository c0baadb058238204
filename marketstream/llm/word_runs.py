"""Find stretches of words that repeat with a fixed period, and cut them down to one period."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketstream.llm.texts import annotate

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _common(ids: np.ndarray, a: int, b: int) -> int:
    """How many words from place ``a`` on equal those from place ``b`` on (a < b)."""
    done, width = 0, 64
    while True:
        theirs = ids[b + done:b + done + width]
        differ = np.flatnonzero(ids[a + done:a + done + len(theirs)] != theirs)
        if len(differ):
            return done + int(differ[0])
        done += len(theirs)
        if len(theirs) < width:
            return done
        width *= 2


def _overlap(low: int, min_words: int, repeats: int) -> int:
    """The least number of words that a run of period ``low`` or more shares with itself, moved by its period."""
    return min(max(min_words - q, (repeats - 1) * q) for q in range(low, max(low, min_words) + 1))


def find_runs(ids: np.ndarray, min_words: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word ids (0 <= id < len(ids)), by start, then period.

    A run is a stretch with smallest period q and at least ``min_words`` and
    ``repeats * q`` words that can't be made longer on either side.

    Moved by its period, a run overlaps itself, so k-grams no longer than the
    overlap are found again one period later.  Periods are taken in ranges, each
    with the longest k-gram that its overlap allows.  As k is at least 2q - 2, a
    k-gram of the run can't come back earlier than after q words (it would then
    have a smaller period), so pairs of neighbouring occurrences are all that is
    needed.  A k-gram can only recur if its parts do, hence few places are left
    as k grows.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")
    n = len(ids)
    back = ids[::-1]
    found = []
    covered: dict[int, int] = {}
    places, names = np.arange(n), ids.astype(np.int64)
    k, low = 1, 1
    while low * repeats <= n and len(places):
        # Name the k-grams: each is a pair of shorter ones that overlap or touch.
        wanted = _overlap(low, min_words, repeats)
        longer = min(2 * k, wanted)
        places = places[places <= n - longer]
        second = names[places + longer - k]
        places, second = places[second >= 0], second[second >= 0]
        if not len(places):
            break
        _, name, times = np.unique(names[places] * n + second, return_inverse=True, return_counts=True)
        again = times[name] > 1
        places, name = places[again], name[again]
        names = np.full(n, -1)
        names[places] = name
        k = longer
        if k < wanted:
            continue
        high = k // 2 + 1
        order = np.argsort(name, kind="stable")
        at, name = places[order], name[order]
        lags = np.diff(at)
        seeds = (name[1:] == name[:-1]) & (lags >= low) & (lags <= high)
        at, lags = at[:-1][seeds], lags[seeds]
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        # A seed right after another on the same diagonal lies in the same stretch.
        fresh = np.ones(len(at), bool)
        fresh[1:] = (np.diff(at) != 1) | (np.diff(lags) != 0)
        for i, q in zip(at[fresh].tolist(), lags[fresh].tolist()):
            if i < covered.get(q, 0):
                continue
            start = i - _common(back, n - i - q, n - i)
            covered[q] = i + _common(ids, i, i + q)
            length = covered[q] - start + q
            if length >= max(min_words, repeats * q):
                found.append((start, length, q))
        low = high + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Places of the words that are in no run, or only in the first period of those that hold them."""
    depth = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return np.flatnonzero(np.cumsum(depth[:n]) == 0)


def collapse_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
                  min_words: int = 6, repeats: int = 4) -> DataFrame:
    """The columns ``keep`` of every row, its ``runs`` and its text ``collapsed`` to one period of each run.

    Words are split at ASCII white space and compared exactly; ``collapsed``
    joins those that stay by one space.  A null or empty text has no runs and
    collapses to the empty text.  Every row is treated by itself, so missing or
    repeated ids don't matter.
    """
    def start():
        def of_text(text: str) -> tuple:
            words = text.encode("utf-8", "surrogatepass").split()
            last = dict(zip(words, range(len(words))))
            runs = find_runs(np.fromiter(map(last.__getitem__, words), np.int64, len(words)), min_words, repeats)
            if runs:
                words = [words[k] for k in kept_words(len(words), runs).tolist()]
            return runs, b" ".join(words).decode("utf-8", "surrogatepass")
        return of_text

    return annotate(docs, keep, text_col, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())], start)
