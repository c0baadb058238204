"""A toxicity classifier that doesn't mind which group a sentence names."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from marketstream.llm.texts import annotate
from marketstream.llm.words import LETTERS, word_hashes

#: Terms of one kind; in a counterfactual sentence each gives way to the next of its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"), ("ausländer", "einheimische"), ("muslime", "christen", "juden"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_SWAPS = {term: line[(k + 1) % len(line)] for line in IDENTITY_TERMS for k, term in enumerate(line)}
_TERMS = re.compile(r"\b(?:" + "|".join(_SWAPS) + r")\b")

SLOTS = 1 << 22
_PREFIX = 5


def features(lowered: str) -> np.ndarray:
    """Distinct slots of a text's words and of their first five bytes, which stand for word stems."""
    data = lowered.encode("utf-8", "surrogatepass")
    slots = np.concatenate([word_hashes(data, LETTERS), word_hashes(data, LETTERS, _PREFIX) + np.uint64(1)])
    return np.unique((slots & np.uint64(SLOTS - 1)).astype(np.uint32))


def swapped(lowered: str) -> str:
    """The text with every identity term replaced by another of its kind."""
    return _TERMS.sub(lambda m: _SWAPS[m[0]], lowered)


@dataclass(frozen=True)
class Model:
    """Slots that count, their weights, and the score's offset."""
    slots: np.ndarray
    weights: np.ndarray
    offset: float


def fit(rows: list[tuple[np.ndarray, np.ndarray | None, int]], fairness: float = 5.0,
        most_slots: int = 3000, least_z: float = 4.0, steps: int = 600) -> Model:
    """Logistic regression on (features, counterfactual features or None, label).

    Only slots whose frequency differs clearly between the labels take part.
    ``fairness`` weighs the mean squared change of the score when identity
    terms are swapped.  Both labels weigh the same, however many rows they have.
    """
    labels = np.array([y for _, _, y in rows], np.float32)
    n1, n0 = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
    counts = [np.zeros(SLOTS, np.float32), np.zeros(SLOTS, np.float32)]
    for x, _, y in rows:
        counts[y][x] += 1
    share = (counts[0] + counts[1]) / (n0 + n1)
    with np.errstate(divide="ignore", invalid="ignore"):
        z = np.abs(counts[1] / n1 - counts[0] / n0) / np.sqrt(share * (1 - share) * (1 / n0 + 1 / n1))
    z[~np.isfinite(z)] = 0
    slots = np.flatnonzero(z >= least_z)
    slots = np.sort(slots[np.argsort(-z[slots], kind="stable")[:most_slots]])

    place = np.full(SLOTS, -1, np.int32)
    place[slots] = np.arange(len(slots))

    def matrix(sets: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(sets), len(slots)), np.float32)
        for k, x in enumerate(sets):
            found = place[x]
            out[k, found[found >= 0]] = 1
        return out

    x = matrix([a for a, _, _ in rows])
    pairs = [(a, b) for a, b, _ in rows if b is not None]
    change = matrix([b for _, b in pairs]) - matrix([a for a, _ in pairs])
    balance = np.where(labels == 1, 0.5 / n1, 0.5 / n0).astype(np.float32)
    weights, offset = np.zeros(len(slots), np.float32), np.float32(0)
    mean, square = np.zeros(len(slots) + 1, np.float32), np.zeros(len(slots) + 1, np.float32)
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-(x @ weights + offset))) - labels) * balance
        slope = x.T @ error + 1e-5 * weights
        if len(pairs):
            slope += 2 * fairness / len(pairs) * (change.T @ (change @ weights))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, offset = weights - move[:-1], offset - move[-1]
    return Model(slots, weights, float(offset))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows_per_label: int = 4000, fairness: float = 5.0) -> Model:
    """Fit the classifier on labelled documents.

    At most ``rows_per_label`` documents of each label are used, those with the
    lowest hash of their id; the driver gets their hashed features only.  Rows
    without id, text or label teach nothing.  Without any labelled document,
    every text scores the same.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y")) \
        .where("id is not null and y in (0, 1)").dropDuplicates(["id"])
    known = known.join(docs.select(F.col(id_col).alias("id")).distinct(), "id")
    chosen = [r.id for y in (0, 1) for r in
              known.where(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(rows_per_label).collect()]
    sample = known.sparkSession.createDataFrame([(i,) for i in chosen], known.select("id").schema)
    # At most 2 * rows_per_label ids: small whatever the size of the corpus.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(F.broadcast(sample), "id", "left_semi")

    def of_text(text: str) -> tuple:
        lowered = text.lower()
        other = swapped(lowered)
        return features(lowered).tobytes(), features(other).tobytes() if other != lowered else None

    found = annotate(texts, ["id"], "text", [StructField("x", BinaryType()), StructField("other", BinaryType())],
                     lambda: of_text)
    rows = [(np.frombuffer(r.x, np.uint32), None if r.other is None else np.frombuffer(r.other, np.uint32), int(r.y))
            for r in found.join(F.broadcast(known.join(F.broadcast(sample), "id", "left_semi")), "id").collect()]
    return fit(rows, fairness)


def score(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``score``, the chance (0 to 1) that each whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast((model.slots, model.weights, model.offset))

    def start():
        slots, weights, offset = shared.value
        table = np.zeros(SLOTS, np.float32)
        table[slots] = weights

        def of_text(text: str) -> tuple:
            return (float(1 / (1 + np.exp(-(table[features(text.lower())].sum(dtype=np.float64) + offset)))),)
        return of_text

    return annotate(docs, keep, text_col, [StructField("score", DoubleType())], start)
