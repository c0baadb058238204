"""Runs of repeated words against a search through all periods."""

import random

import numpy as np
import pytest

from marketstream.llm.jobs import word_run_report
from marketstream.llm.word_runs import collapse_runs, find_runs


def all_runs(words, min_words=6, repeats=4):
    found, n = [], len(words)
    for q in range(1, n // repeats + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(min_words, repeats * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng):
    """Words made up of cycles, some of which repeat parts of themselves."""
    words = []
    for _ in range(rng.randint(0, 6)):
        cycle = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 12))] * rng.randint(1, 3)
        words += (cycle + cycle[:1]) * rng.randint(1, 7)
    return words


@pytest.mark.parametrize("min_words,repeats", [(6, 4), (1, 3), (20, 5)])
def test_runs_match_a_search_through_all_periods(min_words, repeats):
    rng = random.Random(repeats)
    for _ in range(300):
        words = repetitive(rng)
        last = {w: k for k, w in enumerate(words)}
        assert find_runs(np.array([last[w] for w in words], np.int64), min_words, repeats) == all_runs(words, min_words, repeats), words


def test_texts_collapse_to_one_period(spark):
    rows = [(1, "so it goes on " + "and on and on " * 4 + "until it ends", "x"), (2, None, "x"), (2, "", "x"), (None, " \t　 ", "x"),
            (3, "no no no no no", "x"), (4, "no " * 90_000, "x"), (4, "no " * 90_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()))
    assert found == [(0, [], "　"), (1, [(3, 17, 2)], "so it goes on and until it ends"), (2, [], ""), (2, [], ""),
                     (3, [], "no no no no no"), (4, [(0, 90_000, 1)], "no"), (4, [(0, 90_000, 1)], "no")]
    assert collapse_runs(docs.where("false")).count() == 0


def test_report_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b a x " + "c d e c d e c d e c d e f g f g f g f g f"), (2, "plain")], "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in word_run_report(docs).collect()}
    assert found == {1: (3, 10, 12, 3, 4000), 2: (0, None, None, None, None)}
