"""Byte-level BPE: exact encoding in linear time, and decoding."""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Callable, Iterable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField

from marketstream.llm.splits import splitter
from marketstream.llm.texts import annotate

#: Pieces that are encoded separately; the vocabulary was made with this split.
SPLIT = splitter(r"'s|'t|'re|'ve|'m|'ll|'d| ?<L>+| ?<N>+| ?<O>+|<S>+(?!<T>)|<S>+")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class ByteBpe:
    """Encoder and decoder for one table of ranks, which are also the ids.

    Merging pairs by rank gives the same tokens as this search: take the
    longest token at each place, and go back to a shorter one when it can't
    stand beside the token before it.  Two tokens can stand together if merging
    their joined bytes gives back just these two; each answer is kept.
    """

    def __init__(self, ranks: dict[bytes, int], cache_pieces: int = 300_000, cache_pairs: int = 500_000):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        # Latin-1 gives each byte one character, so the automaton of strings finds byte strings.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.finder.add_word(token.decode("latin-1"), rank)
        self.finder.make_automaton()
        self.lengths = [len(t) for t in self.tokens]
        self.shorter: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.cache_pieces, self.cache_pairs = cache_pieces, cache_pairs

    def merge(self, data: bytes, below: int) -> list[int]:
        """Tokens of a short byte string after all merges of a rank under ``below``."""
        parts = [data[k:k + 1] for k in range(len(data))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(parts[k] + parts[k + 1], below), k) for k in range(len(parts) - 1))
            if rank >= below:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def parts_of(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if token not in self.parts:
            made = self.merge(self.tokens[token], token) if self.lengths[token] > 1 else []
            self.parts[token] = (made[0], made[1]) if len(made) == 2 else None
        return self.parts[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves the border between them."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > self.cache_pairs:
                self.pairs.clear()
            known = self.pairs[left, right] = self._border_stays(left, right)
        return known

    def _border_stays(self, left: int, right: int) -> bool:
        # Undo merges from the latest to the earliest. While the tokens a, b touch the
        # border, their own merge would have crossed it if it ranks before the merges
        # that later swallowed a or b.
        a, b = left, right
        swallowed = len(self.tokens)
        while True:
            crossing = self.ranks.get(self.tokens[a] + self.tokens[b])
            if crossing is not None and crossing < swallowed:
                return False
            inner_a, inner_b = self.parts_of(a), self.parts_of(b)
            if inner_a is None and inner_b is None:
                return True
            # Of equal merges the left one happens first, so b's is the later one to undo.
            if inner_b is None or inner_a is not None and a > b:
                a, swallowed = inner_a[1], a
            else:
                # b was still whole to the right while a merge of the same rank at its left happened first.
                b, swallowed = inner_b[0], b + 1

    def next_shorter(self, token: int) -> int:
        """The longest other token that this one begins with, or -1."""
        if token not in self.shorter:
            data = self.tokens[token]
            self.shorter[token] = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1)
                                        if data[:n] in self.ranks), -1)
        return self.shorter[token]

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        longest = [-1] * len(data)
        for end, token in self.finder.iter(data.decode("latin-1")):
            longest[end - self.lengths[token] + 1] = token  # ends only grow: the last is the longest
        dead = bytearray(len(data) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            while token >= 0 and (dead[at + self.lengths[token]] or out and not self.compatible(out[-1], token)):
                token = self.next_shorter(token)
            if token >= 0:
                out.append(token)
                at += self.lengths[token]
                token = longest[at] if at < len(data) else -1
            else:
                dead[at] = 1
                token = out.pop()
                at -= self.lengths[token]
        return out

    def encode(self, text: str) -> array:
        """Ids of a text, as an array of unsigned 32-bit integers."""
        pieces = SPLIT(text)
        found = list(map(self.pieces.get, pieces))
        if None in found:
            if len(self.pieces) > self.cache_pieces:
                self.pieces.clear()
            fresh: dict[str, bytes] = {}
            for k, known in enumerate(found):
                if known is None:
                    piece = pieces[k]
                    if piece not in fresh:
                        fresh[piece] = array("I", self.encode_piece(piece.encode("utf-8", "replace"))).tobytes()
                    found[k] = fresh[piece]
            self.pieces.update((p, ids) for p, ids in fresh.items() if len(p) <= 64)
        return array("I", b"".join(found))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def little_endian(ids: array) -> bytes:
    """The ids as unsigned 32-bit integers, lowest byte first on every machine."""
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


_CODERS: dict[int, ByteBpe] = {}


def _worker_coder(shared) -> ByteBpe:
    """One coder per vocabulary and worker process, kept between tasks."""
    key = hash(shared.value)
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = ByteBpe(read_ranks(shared.value))
    return _CODERS[key]


def apply_coder(docs: DataFrame, ranks_file: str, keep: list[str], text_col: str,
                fields: list[StructField], of_text: Callable[[ByteBpe, str], tuple]) -> DataFrame:
    """The columns ``keep`` and what ``of_text`` makes of the coder and each text."""
    with open(ranks_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        coder = _worker_coder(shared)
        return lambda text: of_text(coder, text)

    return annotate(docs, keep, text_col, fields, start)


def encode_texts(docs: DataFrame, ranks_file: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``ids``, the token ids of each text.

    Ids equal those that the tiktoken library gives for the same ranks and
    split, without special tokens.  A null text is empty and has no ids.
    """
    return apply_coder(docs, ranks_file, keep, text_col, [StructField("ids", ArrayType(IntegerType()))],
                       lambda coder, text: (coder.encode(text),))


def decode_ids(encoded: DataFrame, ranks_file: str, keep: list[str], ids_col: str = "ids") -> DataFrame:
    """The columns ``keep`` and ``decoded``, the bytes of each row's ids; null ids give no bytes."""
    with open(ranks_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def start():
        coder = _worker_coder(shared)
        return lambda ids: (coder.decode(ids),)

    return annotate(encoded, keep, ids_col, [StructField("decoded", BinaryType())], start)
