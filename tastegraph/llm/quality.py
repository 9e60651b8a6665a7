"""Document quality by attention-based multiple-instance learning (Ilse and
others, 2018).

A document is a bag of passages. Each passage is encoded, gated attention
learned from the documents' labels alone weighs the passages, and the weighted
mean of the encodings is scored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.labelled import sample_features, training_rows
from tastegraph.llm.texts import map_texts

PASSAGE = 1024   # bytes
BLOCK = 128      # passages encoded at once, so memory stays bounded
GRAMS = 4096     # buckets of the four-byte sequences whose variety is measured
HIDDEN, GATES = 16, 8


def _byte_kinds() -> np.ndarray:
    """A kind for every byte: letters by case, digits, white space, brackets,
    stops, other signs and the bytes of letters beyond ASCII."""
    kinds = np.full(256, 9)
    kinds[ord("a"):ord("z") + 1] = 0
    kinds[ord("A"):ord("Z") + 1] = 1
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[128:] = 3
    for kind, signs in enumerate((b" ", b"\t\n\r\f\v", b".,;:", b"!?", b"()[]{}<>|"), 4):
        kinds[list(signs)] = kind
    return kinds


KINDS = _byte_kinds()
N_KINDS = 10
WIDTH = N_KINDS * N_KINDS + 2


def encode_passages(text: bytes) -> np.ndarray:
    """One row for each passage: how often each pair of neighbouring byte
    kinds occurs, how varied its four-byte sequences are, and how full it is.
    An empty text is one empty passage."""
    data = np.frombuffer(text or b"\0", np.uint8)
    n = len(data)
    count = -(-n // PASSAGE)
    own = np.arange(n) // PASSAGE
    kinds = KINDS[data]
    pairs = np.bincount(own[1:] * N_KINDS ** 2 + kinds[:-1] * N_KINDS + kinds[1:],
                        minlength=count * N_KINDS ** 2).reshape(count, -1)
    size = np.bincount(own, minlength=count)
    variety = np.zeros(count)
    if n > 3:
        wide = data.astype(np.uint32)
        gram = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24)
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        seen = np.zeros((count, GRAMS), bool)
        seen[own[3:], gram] = True
        variety = seen.sum(1) / size
    return np.column_stack([np.sqrt(pairs / size[:, None]), variety, size / PASSAGE])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel:
    """The encoder, the attention gates and the scorer."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH, HIDDEN), "shift": (HIDDEN,), "tanh": (HIDDEN, GATES),
                  "gate": (HIDDEN, GATES), "attend": (GATES,), "out": (HIDDEN,), "bias": (1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "bias")
                  else np.zeros(s) for k, s in shapes.items()}
        self.constant: float | None = None

    def _forward(self, x):
        p = self.p
        h = np.tanh(x @ p["encode"] + p["shift"])
        t, g = np.tanh(h @ p["tanh"]), _sigmoid(h @ p["gate"])
        return h, t, g, (t * g) @ p["attend"]

    def score(self, text: bytes) -> float:
        """Attention runs over all passages; blocks are merged by keeping the
        running total of the (bounded) attention weights."""
        if self.constant is not None:
            return self.constant
        weight, mixed = 0.0, np.zeros(HIDDEN)
        for start in range(0, max(1, len(text)), PASSAGE * BLOCK):
            h, _, _, a = self._forward(encode_passages(text[start:start + PASSAGE * BLOCK]))
            e = np.exp(a)  # |a| is at most the sum of |attend|
            weight, mixed = weight + e.sum(), mixed + e @ h
        return float(_sigmoid(mixed / weight @ self.p["out"] + self.p["bias"][0]))

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 250,
            rate: float = 0.02) -> None:
        """Full-batch Adam on the log loss, both classes weighing the same."""
        x = np.concatenate(bags)
        sizes = np.array([len(b) for b in bags])
        starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(bags)), sizes)
        share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
        p = self.p
        first = {k: np.zeros_like(v) for k, v in p.items()}
        second = {k: np.zeros_like(v) for k, v in p.items()}
        for step in range(1, steps + 1):
            h, t, g, a = self._forward(x)
            e = np.exp(a)
            alpha = e / np.add.reduceat(e, starts)[owner]
            z = np.add.reduceat(alpha[:, None] * h, starts)
            error = (_sigmoid(z @ p["out"] + p["bias"][0]) - labels) * share
            dz = error[:, None] * p["out"]
            along = (h * dz[owner]).sum(1)
            da = alpha * (along - np.add.reduceat(alpha * along, starts)[owner])
            dt = da[:, None] * p["attend"] * g * (1 - t ** 2)
            dg = da[:, None] * p["attend"] * t * g * (1 - g)
            dh = (alpha[:, None] * dz[owner] + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - h ** 2)
            slopes = {"encode": x.T @ dh, "shift": dh.sum(0), "tanh": h.T @ dt, "gate": h.T @ dg,
                      "attend": (t * g).T @ da, "out": z.T @ error, "bias": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + 1e-4 * p[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                p[k] = p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  per_class: int = 1000) -> QualityModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    Executors encode the passages; only those of the bounded sample reach the
    driver. With no document of one of the classes there is nothing to tell
    apart, and every document scores 1.
    """
    sample = training_rows(docs, labels, id_col, text_col, label_col, per_class)
    marked = sample.select(F.col("__label").alias("label"), F.col(text_col).alias("text"))

    def start():
        # Blocks of whole passages encode like the text at once.
        return lambda text: (np.concatenate(
            [encode_passages(text[i:i + PASSAGE * BLOCK])
             for i in range(0, max(1, len(text)), PASSAGE * BLOCK)]).astype(np.float32).tobytes(),)

    rows = map_texts(marked, "label", "text", "passages binary", start).toArrow()
    model = QualityModel()
    passages, y = sample_features(rows, np.float32)
    if len(y) == 0 or y.min() == y.max():
        model.constant = 1.0
        return model
    model.fit([p.reshape(-1, WIDTH).astype(float) for p in passages], y)
    return model


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row of ``docs``: the probability that the
    whole document is of good quality.

    A null text counts as empty; repeated rows each get their row; an empty
    table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value
        return lambda text: (own.score(text),)

    return map_texts(docs, id_col, text_col, "score double", start)
