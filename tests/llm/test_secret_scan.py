"""Secrets in texts.  All credentials here are made up for the tests."""

import math
import random
from collections import Counter

from marketstream.llm.secret_scan import find_secrets, random_windows, scanner

SCAN = scanner()
RANDOM_KEY = "q7Gz0LmX4vTr9KpW2sYc8NbH5dJf"


def found(text):
    return [(kind, text[start:end]) for kind, start, end in SCAN(text)]


def test_known_forms():
    assert found("é PassWord: 'abcdefghijkl' x") == [("assign", "PassWord: 'abcdefghijkl")]
    assert found("api_key=short, APIKEY = 0123456789abcdef!") == [("assign", "APIKEY = 0123456789abcdef"), ("hex", "0123456789abcdef")]
    # A match that is too short still takes its text, so the word after it starts no other one.
    assert found('token: secret: "abcdefghijklmnop"') == []
    assert found("toKen=abcdefghijklmnop") == []
    assert found("xAKIAQQQQQQQQQQQQQQ1 AKIASHORT1") == [("access", "AKIAQQQQQQQQQQQQQQ1")]


def test_random_strings_count_but_harmless_ones_do_not():
    assert found(f"use {RANDOM_KEY} there") == [("random_text", RANDOM_KEY)]
    assert found("F3A90C7B5E12D8464BE0A7C91D5F") == [("random_hex", "F3A90C7B5E12D8464BE0A7C91D5F")]
    for harmless in (f"https://a.example/{RANDOM_KEY}", f"sha256:{RANDOM_KEY}", "3F2504E0-4F89-41D3-9A0C-0305E82C3301", f"{RANDOM_KEY}EXAMPLE",
                     "src/main/java/Q7/Gz0Lm/X4vTr9/KpW2s.java", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "internationalisation-of-everything"):
        assert found(harmless) == [], harmless
    assert scanner(allowed=())(f"sha256:{RANDOM_KEY}")


def test_windows_match_entropies_computed_anew():
    rng = random.Random(5)
    for _ in range(50):
        text = "".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randint(0, 80)))
        hit = set()
        for k in range(len(text) - 9):
            counts = Counter(text[k:k + 10]).values()
            if -sum(c / 10 * math.log2(c / 10) for c in counts) >= 2.6 - 1e-9:
                hit |= set(range(k, k + 10))
        assert {k for start, end in random_windows(text, 10, 2.6) for k in range(start, end)} == hit


def test_every_row_gets_its_secrets(spark):
    rows = [(1, f"token={RANDOM_KEY}", "x"), (1, f"token={RANDOM_KEY}", "x"), (None, "z" * 300_000 + " " + RANDOM_KEY, "x"), (2, None, "x"), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    spans = sorted((r.doc_id or 0, [tuple(s) for s in r.secrets]) for r in find_secrets(docs).collect())
    assert spans == [(0, [("random_text", 300_001, 300_029)]), (1, [("assign", 0, 34)]), (1, [("assign", 0, 34)]), (2, []), (3, [])]
    assert find_secrets(docs.where("false")).count() == 0
