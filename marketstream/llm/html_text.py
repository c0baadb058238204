"""The main text of web pages, found by a recurrent network over their blocks."""

from __future__ import annotations

from functools import cache, lru_cache
from math import log1p
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from marketstream.llm.html_blocks import Block, made_page, read_blocks
from marketstream.llm.texts import annotate

PATH_SLOTS, WORD_SLOTS, MEASURES, HIDDEN = 256, 32, 5, 24
INPUTS = PATH_SLOTS + WORD_SLOTS + MEASURES


@lru_cache(1 << 12)
def _path_slots(path: tuple[str, ...]) -> list[int]:
    return [crc32(name.encode()) % PATH_SLOTS for name in path]


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: hashed tag path, hashed words, and a few measures of its text."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in zip(out, blocks):
        row[_path_slots(block.path)] = 1
        words = block.text.lower().encode("utf-8", "replace").split(b" ")
        slots = np.fromiter(map(crc32, words), np.int64, len(words)) % WORD_SLOTS
        row[PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = np.bincount(slots, minlength=WORD_SLOTS) / len(words)
        ends = sum(map(block.text.count, ".,!?"))
        row[-MEASURES:] = (log1p(len(words)) / 5, min(1, block.linked / len(block.text)), min(1, 5 * ends / len(words)),
                           block.text[-1] in ".!?", 1)
    return out


class Labeller:
    """Bidirectional LSTM that gives each block of a page the chance of being main text.

    Arrays are (direction, ...): direction 1 reads the blocks from the end.
    """

    def __init__(self, seed: int = 1):
        random = np.random.default_rng(seed)
        self.weights = [
            random.normal(0, 0.1, (2, INPUTS, 4 * HIDDEN)).astype(np.float32),
            random.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)).astype(np.float32),
            random.normal(0, 0.2, (2 * HIDDEN + 1,)).astype(np.float32)]

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (direction, page, block, hidden) of padded pages (direction, page, block, input)."""
        into, back, _ = self.weights
        gates = np.matmul(x, into[:, None])
        hidden = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        cell, states, trail = hidden, [], []
        for t in range(x.shape[2]):
            z = gates[:, :, t] + np.matmul(hidden, back)
            s = 1 / (1 + np.exp(-z[..., :3 * HIDDEN]))
            new, keep, show = s[..., :HIDDEN], s[..., HIDDEN:2 * HIDDEN], s[..., 2 * HIDDEN:]
            value = np.tanh(z[..., 3 * HIDDEN:])
            before, last = cell, hidden
            cell = keep * cell + new * value
            shown = np.tanh(cell)
            hidden = show * shown
            states.append(hidden)
            trail.append((new, keep, show, value, before, last, shown))
        return np.stack(states, axis=2), trail

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """The chance of each block of one page."""
        states, _ = self._states(np.stack([vectors, vectors[::-1]])[:, None])
        both = np.concatenate([states[0, 0], states[1, 0, ::-1]], axis=1)
        return 1 / (1 + np.exp(-(both @ self.weights[2][:-1] + self.weights[2][-1])))

    def slopes(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        """Derivatives of the mean log loss over all blocks of the pages."""
        size = max(map(len, pages))
        x = np.zeros((2, len(pages), size, INPUTS), np.float32)
        for k, page in enumerate(pages):
            x[0, k, :len(page)], x[1, k, :len(page)] = page, page[::-1]
        states, trail = self._states(x)
        into, back, out = self.weights
        wrong, out_slope = np.zeros_like(states), np.zeros_like(out)
        total = sum(map(len, pages))
        for k, y in enumerate(labels):
            n = len(y)
            both = np.concatenate([states[0, k, :n], states[1, k, :n][::-1]], axis=1)
            error = (1 / (1 + np.exp(-(both @ out[:-1] + out[-1]))) - y) / total
            out_slope += np.append(both.T @ error, error.sum())
            wrong[0, k, :n] = error[:, None] * out[:HIDDEN]
            wrong[1, k, :n] = (error[:, None] * out[HIDDEN:-1])[::-1]
        back_slope, gates = np.zeros_like(back), np.zeros((*x.shape[:3], 4 * HIDDEN), np.float32)
        d_hidden = d_cell = np.zeros_like(wrong[:, :, 0])
        for t in range(size - 1, -1, -1):
            new, keep, show, value, before, last, shown = trail[t]
            d_hidden = d_hidden + wrong[:, :, t]
            d_cell = d_cell + d_hidden * show * (1 - shown ** 2)
            gates[:, :, t] = z = np.concatenate([
                d_cell * value * new * (1 - new), d_cell * before * keep * (1 - keep),
                d_hidden * shown * show * (1 - show), d_cell * new * (1 - value ** 2)], axis=-1)
            back_slope += np.matmul(last.transpose(0, 2, 1), z)
            d_hidden, d_cell = np.matmul(z, back.transpose(0, 2, 1)), d_cell * keep
        flat = x.reshape(2, -1, INPUTS)
        return [np.matmul(flat.transpose(0, 2, 1), gates.reshape(2, -1, 4 * HIDDEN)), back_slope, out_slope]


@cache
def trained_labeller(pages: int = 2400, passes: int = 5, seed: int = 3) -> Labeller:
    """Learn from invented pages in many layouts, where the article is known."""
    random, model = np.random.default_rng(seed), Labeller(seed)
    lessons = []
    for _ in range(pages):
        blocks = read_blocks(made_page(random))
        labels = np.array([b.text.upper() == b.text for b in blocks], np.float32)
        lessons.append((block_vectors(blocks), labels))
    mean = [np.zeros_like(w) for w in model.weights]
    square = [np.zeros_like(w) for w in model.weights]
    step = 0
    for _ in range(passes):
        order = sorted(random.permutation(pages), key=lambda k: len(lessons[k][1]) // 8)
        batches = [order[k:k + 32] for k in range(0, pages, 32)]
        for n in random.permutation(len(batches)):
            step += 1
            rate = 0.01 * (1 - step / (1 + passes * len(batches)))
            slopes = model.slopes([lessons[k][0] for k in batches[n]], [lessons[k][1] for k in batches[n]])
            for w, g, m, s in zip(model.weights, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_text(html: str, model: Labeller) -> str:
    """The blocks of a page that belong to its article, one a line."""
    blocks = read_blocks(html)
    if not blocks:
        return ""
    return "\n".join(b.text for b, p in zip(blocks, model.chances(block_vectors(blocks))) if p >= 0.5)


def extract_texts(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The columns ``keep`` and ``text``, the main text of each whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out.  White space inside a block becomes one space; blocks are joined
    by newlines.  A null, empty or text-free page has an empty text.  The network
    is trained on this session's driver from invented pages, and broadcast.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_labeller().weights)

    def start():
        model = Labeller()
        model.weights = shared.value
        return lambda html: (main_text(html, model),)

    return annotate(pages, keep, html_col, [StructField("text", StringType())], start)
