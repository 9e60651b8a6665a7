"""Toxicity: a linear classifier over character n-grams whose features are
scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.labelled import sample_features, training_rows
from tastegraph.llm.texts import map_texts
from tastegraph.operators.ranking import stable

# Lengths of the n-grams in characters. The long ones hold the beginnings of
# words, which tell more than what is inside.
NGRAMS = (4, 6, 8)
# An n-gram counts if its log-count ratio, times the root of the number of training
# texts that have it, reaches this. What chance may explain is no evidence.
LEAST_GAIN = 6.0
# Texts are judged by passages of this many characters.
PASSAGE = 4096
# N-grams are counted in this many ranges of their hashes, and summed up in a task
# before they are sent on once there are so many.
RANGES, HELD = 64, 1 << 22


def text_passages(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Passages that together hold the whole text in lower case, one every
    ``size`` characters. They overlap so far that no n-gram is cut."""
    # Words at either end get a border like those in the middle.
    data = np.frombuffer(f" {text.decode().lower()} ".encode("utf-32-le"), np.uint32)
    overlap = max(NGRAMS) - 1
    return (data[i:i + size + overlap] for i in range(0, max(1, len(data) - overlap), size))


def ngram_hashes(passage: np.ndarray) -> np.ndarray:
    """The hash of each n-gram of the passage. It has 32 bits, so that long texts
    rarely have the hash of an n-gram that they don't have."""
    code, found = np.zeros(len(passage), np.uint32), [np.zeros(0, np.uint32)]
    for n in range(1, min(max(NGRAMS), len(passage)) + 1):
        code = code[:len(passage) - n + 1] * np.uint32(0x01000193) ^ passage[n - 1:]
        if n in NGRAMS:
            found.append((code + np.uint32(n)) * np.uint32(0x9E3779B1))
    return np.concatenate(found)


class Evidence:
    """The n-grams that tell toxic texts from others, by their sorted hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        # Tells of most n-grams at once that they are no evidence.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> np.uint32(12)] = True

    def places(self, passage: np.ndarray) -> np.ndarray:
        """Where the n-grams of the passage that are evidence stand."""
        found = ngram_hashes(passage)
        found = found[self.maybe[found >> np.uint32(12)]]
        place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        return place[self.hashes[place] == found]

    def of_text(self, text: bytes) -> np.ndarray:
        """What is learned from a text: how many passages it has, how many of
        them have evidence, how much each of these has, and their places."""
        passages = [np.unique(self.places(p)) for p in text_passages(text, PASSAGE)]
        telling = [p for p in passages if len(p)]
        return np.concatenate([[len(passages), len(telling), *map(len, telling)], *telling]).astype(np.int32)


class ToxicityModel:
    """Weights of n-grams, and the bias."""

    def __init__(self, evidence: Evidence, weights: np.ndarray, bias: float):
        self.evidence, self.weights, self.bias = evidence, weights, bias

    def score(self, text: bytes) -> float:
        """The probability that the text or a passage of it is toxic.

        The odds are the mean of the passages' odds. A single toxic passage can
        raise them, but more passages without evidence don't.
        """
        # Two neighbouring halves are a passage, so what one border cuts is whole in another.
        halves = [self.evidence.places(p) for p in text_passages(text, PASSAGE // 2)]
        sums = [self.weights[np.unique(np.concatenate(pair))].sum() for pair in zip(halves, halves[1:] or halves)]
        total = self.bias + np.logaddexp.reduce(sums) - np.log(len(sums))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _summed(hashes: list[np.ndarray], masses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(hashes), return_inverse=True)
    return found, np.bincount(place, np.concatenate(masses), len(found))


def telling_ngrams(sample: DataFrame, clean: int, toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of the n-grams that tell the ``clean`` and ``toxic``
    texts of ``sample(label, text)`` apart, and their log-count ratios. A text
    counts once, in equal parts for its passages.

    Tasks sum up what they read, each range of hashes is then summed up by
    itself, and only the n-grams that are evidence reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {0: ([], []), 1: ([], [])}

        def sent() -> Iterator[pa.RecordBatch]:
            for label, (hashes, masses) in held.items():
                if hashes:
                    found, mass = _summed(hashes, masses)
                    edges = np.searchsorted(found, np.arange(1, RANGES, dtype=np.uint64) * ((1 << 32) // RANGES))
                    parts = [[x.tobytes() for x in np.split(v, edges)] for v in (found, mass)]
                    yield pa.RecordBatch.from_arrays([pa.array(range(RANGES), pa.int32()), pa.repeat(pa.scalar(label, pa.int32()), RANGES),
                                                      *map(pa.array, parts)], ["range", "label", "hashes", "masses"])
                    hashes.clear()
                    masses.clear()

        size = 0
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = (text.as_py() or "").encode()
                passages = sum(1 for _ in text_passages(data, PASSAGE))
                for passage in text_passages(data, PASSAGE):
                    found = np.unique(ngram_hashes(passage))
                    held[label][0].append(found)
                    held[label][1].append(np.full(len(found), 1 / passages))
                    size += len(found)
                    if size >= HELD:
                        yield from sent()
                        size = 0
        yield from sent()

    def tell(part: pa.Table) -> pa.Table:
        labels = part["label"].to_numpy()
        hashes = [np.frombuffer(x.as_buffer(), np.uint32) for x in part["hashes"]]
        masses = [np.frombuffer(x.as_buffer(), float) for x in part["masses"]]
        found, both = _summed(hashes, masses)
        _, second = _summed([*hashes, found], [m * y for m, y in zip([*masses, np.zeros(len(found))], [*labels, 0])])
        ratio = np.log((second + 1) / (toxic + 2)) - np.log((np.maximum(both - second, 0) + 1) / (clean + 2))
        telling = np.abs(ratio) * np.sqrt(both) >= LEAST_GAIN
        return pa.table({"hash": found[telling].astype(np.int64), "ratio": ratio[telling]})

    found = (sample.mapInArrow(count, "range int, label int, hashes binary, masses binary")
             .groupBy("range").applyInArrow(tell, "hash long, ratio double").toArrow().sort_by("hash"))
    return found["hash"].to_numpy().astype(np.uint32), found["ratio"].to_numpy()


def _fit(evidence: Evidence, scale: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, steps: int = 100,
         rate: float = 0.05, decay: float = 1e-3) -> ToxicityModel:
    """Logistic regression on the scaled presence of each n-gram in a text's
    passages, whose odds are averaged as in ``ToxicityModel.score``."""
    # Behind a text's passages with evidence stands one for all those without.
    sizes = [[*row[2:2 + row[1]], 0] for row in rows]
    owner = np.repeat(np.arange(sum(map(len, sizes))), np.concatenate(sizes))
    flat = np.concatenate([row[2 + row[1]:] for row in rows])
    count = np.array([len(s) for s in sizes])
    first, total_count = np.cumsum(count) - count, np.array([row[0] for row in rows])
    start = np.zeros(count.sum())
    with np.errstate(divide="ignore"):
        start[np.cumsum(count) - 1] = np.log(total_count - (count - 1))
    value = scale[flat]
    w, bias = np.zeros(len(scale)), 0.0
    mean, square = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for step in range(1, steps + 1):
        sums = start + np.bincount(owner, w[flat] * value, len(start))
        joint = np.logaddexp.reduceat(sums, first)
        total = joint - np.log(total_count) + bias
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels) * share
        # A passage answers for as much of the error as it has of the odds.
        part = np.repeat(error, count) * np.exp(sums - np.repeat(joint, count))
        slope = np.append(np.bincount(flat, part[owner] * value, len(scale)) + decay * w, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(evidence, w * scale, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   per_class: int = 2000) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled texts of each class, from all
    passages of each.

    Executors count the n-grams and look up those that are evidence; nothing
    else of the texts reaches the driver. With no text of one of the classes
    there is nothing to tell apart, and every document scores near 0.
    """
    sample = stable(training_rows(docs, labels, id_col, text_col, label_col, per_class)
                    .select(F.col("__label").alias("label"), F.col(text_col).alias("text")))
    texts = dict(sample.groupBy("label").count().collect())  # a row for each class
    if len(texts) < 2:
        return ToxicityModel(Evidence(np.zeros(1, np.uint32)), np.zeros(1), -5.0)
    hashes, scale = telling_ngrams(sample, texts[0], texts[1])
    if not len(hashes):
        return ToxicityModel(Evidence(np.zeros(1, np.uint32)), np.zeros(1), 0.0)
    evidence = Evidence(hashes)
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def start():
        own = shared.value
        return lambda text: (own.of_text(text).tobytes(),)

    rows, y = sample_features(map_texts(sample, "label", "text", "evidence binary", start).toArrow(), np.int32)
    return _fit(evidence, scale, rows, y)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, score)`` for each row of ``docs``: the probability that the
    text is toxic, in whole or in a passage, however long it is.

    A null text counts as empty; repeated rows each get their row; an empty
    table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value
        return lambda text: (own.score(text),)

    return map_texts(docs, id_col, text_col, "score double", start)
