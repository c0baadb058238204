"""Find passwords, keys and tokens in texts, by their form and by their randomness."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketstream.llm.texts import annotate

SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])

#: Known forms: kind, pattern, the group that holds the secret and the fewest characters it must have.
FORMS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: A text without any of these in lower case has no assignment.
_ASSIGNED = ("pass", "secret", "token", "api")
_LONG_HEX = re.compile(r"[0-9a-f]{16}")


@dataclass(frozen=True)
class Alphabet:
    """Characters that a kind of secret is made of, and the bits per character from which a window of them looks random."""
    kind: str
    characters: str
    bits: float


DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (
    Alphabet("random_hex", DIGITS + "abcdefABCDEF", 3.2),
    Alphabet("random_text", DIGITS + LETTERS + LETTERS.upper() + "+/_-", 3.9),
)
#: Harmless strings that look random: addresses up to their parameters, paths, universal ids,
#: published digests, alphabets in order, and keys marked as examples.
ALLOWED = (
    r"[a-z][a-z0-9+.-]{0,15}://[^?#]*", r"(?:[~.]{0,2}/)?(?:[A-Za-z0-9_.-]{1,19}/){2,}[A-Za-z0-9_.-]*",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r"(?:sha\d{1,3}|md5)[:=-][A-Za-z0-9+/=]+",
    r"(?i:abcdefghijkl[a-z]*|0123456789)", r"[A-Za-z0-9+/_-]{0,40}(?i:example)[A-Za-z0-9+/_-]{0,40}",
)


def random_windows(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Stretches covered by windows of ``text`` whose Shannon entropy is ``bits`` per character or more.

    The counts follow the window: one character comes in, one goes out, and only
    their terms of the sum change.
    """
    terms = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    # entropy = log2(window) - sum(c * log2(c)) / window
    most = (math.log2(window) - bits) * window
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for end, char in enumerate(text, 1):
        count = counts.get(char, 0)
        counts[char] = count + 1
        total += terms[count + 1] - terms[count]
        if end < window:
            continue
        if total <= most + 1e-9:
            if spans and end - window <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - window, end])
        gone = text[end - window]
        count = counts[gone]
        counts[gone] = count - 1
        total += terms[count - 1] - terms[count]
    return [(start, end) for start, end in spans]


def _blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with blanks for what ``spans``, in order, cover: it is dealt with, and the rest keeps its places."""
    parts, at = [], 0
    for start, end in spans:
        if end > at:
            start = max(start, at)
            parts += [text[at:start], " " * (end - start)]
            at = end
    return "".join(parts) + text[at:] if parts else text


def scanner(alphabets: Sequence[Alphabet] = ALPHABETS, allowed: Sequence[str] = ALLOWED,
            window: int = 20) -> Callable[[str], list[tuple[str, int, int]]]:
    """A function that gives the (kind, start, end) of all secrets of one text, by start."""
    # Longer strings of visible ASCII characters are candidates; words of prose are shorter.
    candidate = re.compile(r"(?<![!-~])[!-~]{%d,}" % window)
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None
    runs = [(a, re.compile("[%s]{%d,}" % (re.escape(a.characters), window))) for a in alphabets]

    def known(text: str) -> list[tuple[str, int, int]]:
        found = []
        lower = text.lower()
        for kind, pattern, group, least in FORMS:
            if kind == "assign" and not any(word in lower for word in _ASSIGNED) \
                    or kind == "access" and "AKIA" not in text or kind == "hex" and not _LONG_HEX.search(text):
                continue
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
        return found

    def scan(text: str) -> list[tuple[str, int, int]]:
        found = known(text)
        text = _blanked(text, sorted((start, end) for _, start, end in found))
        for match in candidate.finditer(text):
            token, first = match[0], match.start()
            if harmless:
                token = harmless.sub(lambda m: " " * len(m[0]), token)
            for alphabet, pattern in runs:
                spans = [(run.start() + start, run.start() + end) for run in pattern.finditer(token)
                         for start, end in random_windows(run[0], window, alphabet.bits)]
                found += [(alphabet.kind, first + start, first + end) for start, end in spans]
                token = _blanked(token, spans)
        return sorted(found, key=lambda span: span[1])

    return scan


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_col: str = "text",
                 alphabets: Sequence[Alphabet] = ALPHABETS, allowed: Sequence[str] = ALLOWED, window: int = 20) -> DataFrame:
    """The columns ``keep`` of every row, and the ``secrets`` in its text: kind, start and end in code points.

    Strings of a known form (``FORMS``) always count.  Other strings count where
    a window of ``window`` characters from one alphabet has at least that
    alphabet's entropy, unless a pattern of ``allowed`` matches them or a known
    form has them already.  Spans come by start; at one start, known forms come
    in the order of ``FORMS``.  A null or empty text has none.  Every row is
    treated by itself, so missing or repeated ids don't matter.
    """
    def start():
        scan = scanner(alphabets, allowed, window)
        return lambda text: (scan(text),)

    return annotate(docs, keep, text_col, [StructField("secrets", ArrayType(SPAN))], start)
