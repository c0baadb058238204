"""Fast word splits for text without rare signs, exact ones for the rest."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable

import regex

# The standard library's classes differ from the Unicode ones only for numbers that
# aren't decimal digits (such as Roman numerals and fractions) and four control characters.
_RARE = frozenset("\x1c\x1d\x1e\x1f") | {
    chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("No", "Nl")}
_RARE_LATIN = re.compile("[" + "".join(sorted(c for c in _RARE if c < "\u0100")) + "]").search


def _has_rare(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return not _RARE.isdisjoint(text)
    return _RARE_LATIN(text) is not None



def splitter(pattern: str) -> Callable[[str], list[str]]:
    """The function that lists all matches of ``pattern`` in a text.

    The pattern writes ``<L>``, ``<N>``, ``<S>`` and ``<O>`` for one letter,
    number, white-space character and other sign, and ``<T>`` for any character
    but white space.
    """
    def fill(**classes: str) -> str:
        filled = pattern
        for name, value in classes.items():
            filled = filled.replace(f"<{name}>", value)
        return filled

    fast = re.compile(fill(L=r"[^\W\d_]", N=r"\d", S=r"\s", O=r"(?:[^\s\w]|_)", T=r"\S")).findall
    exact = regex.compile(fill(L=r"\p{L}", N=r"\p{N}", S=r"\p{White_Space}", T=r"\P{White_Space}",
                               O=r"[^\p{White_Space}\p{L}\p{N}]")).findall
    return lambda text: exact(text) if _has_rare(text) else fast(text)
