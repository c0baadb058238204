"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from marketstream.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, queries, top):
    """(query, rank, document, score), nulls as -1."""
    counts = [(-1 if k is None else k, Counter(terms(t))) for k, t in docs if terms(t)]
    lengths, n = [c.total() for _, c in counts], len(counts)
    held = Counter(t for _, c in counts for t in c)
    wanted = {}
    for k, text in queries:
        wanted.setdefault(-1 if k is None else k, set()).update(terms(text))
    for query, own in wanted.items():
        scored = []
        for (doc, c), length in zip(counts, lengths):
            m = 50 + 50 * length * n // sum(lengths)
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                                for t in own if c[t]), doc))
        yield from ((query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0] < 0)[:top], 1))


@pytest.mark.parametrize("cells", [1 << 23, 40])
def test_ranking_equals_scores_computed_one_by_one(spark, monkeypatch, cells):
    """The second case cuts queries and batches into many parts."""
    monkeypatch.setattr(lexical_search, "_CELLS", cells)
    rng = random.Random(2)
    words = ["Über", "naïve", "x1", "the", "The", "cat", "cats", "日本", "a　b", "it's", "re-do", "KK"]
    docs = [(k, " ".join(rng.choices(words, range(1, 13), k=rng.randint(1, 40)))) for k in range(60)]
    docs += docs[:10] + [(None, "the cat"), (100, None), (101, ""), (102, " -- "), (103, "cat " * 1_100_000)]
    queries = [(k, " ".join(rng.choices(words, k=3))) for k in range(5)] + [(2, "naïve"), (None, "the"), (7, None), (8, "unseen"), (9, "")]
    table = spark.createDataFrame([(k, t, 0) for k, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(k, t, "x") for k, t in queries], "item_id int, text string, rank string")
    found = lexical_search.rank_documents(table, asked, top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(-1 if v is None else v for v in r) for r in found.collect()]
    assert sorted(rows) == sorted(plain_ranking(docs, queries, 7))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a cat")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.where("false"), asked).count() == 0
    assert lexical_search.rank_documents(docs, asked.where("false")).count() == 0
    assert lexical_search.rank_documents(docs, asked).count() == 1
