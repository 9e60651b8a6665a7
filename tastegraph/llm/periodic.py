"""Periodic stretches of texts: words that repeat over and over in the same order.

A run of period q matches itself q words further on, over at least
``least_words - least_words // repeats`` words. So some word sequence of that
length (the seed) occurs in it twice, q words apart. Each match of seeds is
extended along its diagonal, the pairs of places that are q apart.

Only neighbouring occurrences of a seed are paired, so a text that says one
thing a thousand times gives a thousand pairs and not half a million. Within a
run of period q, a seed of at least q words occurs next exactly q words later.
Longer periods therefore need longer seeds: lengths double, and a seed of k words
serves the periods from k / 2 to k, whose matches are longer than k.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are searched together until they have so many words.
TOGETHER = 1 << 20


def _grams(words: np.ndarray, known: int, length: int) -> np.ndarray:
    """Numbers that are equal where ``length`` words are, from those for
    ``known`` words, which are at least half as many."""
    shift = length - known
    if len(words) <= shift:
        return words[:0]
    return np.unique(words[:-shift] * (words.max() + 1) + words[shift:], return_inverse=True)[1]


def _mixed(words: np.ndarray, known: int, length: int) -> np.ndarray:
    """Like ``_grams``, but a hash: different words may rarely get the same number."""
    shift = length - known
    mixed = words[:max(0, len(words) - shift)] * np.uint64(0x9E3779B97F4A7C15) ^ words[shift:]
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _seeds(words: np.ndarray, length: int, step) -> np.ndarray:
    known = 1
    while known < length:
        words, known = step(words, known, min(2 * known, length)), min(2 * known, length)
    return words


def _neighbours(grams: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a gram, each with the next place of it in the same text."""
    order = np.argsort(grams, kind="stable")
    here, there = order[:-1], order[1:]
    same = (grams[here] == grams[there]) & (text[here] == text[there])
    return here[same], there[same]


def _agreement(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree from places ``a`` and ``b`` on, going forwards or
    (``step`` -1) backwards. Ends of texts agree with nothing."""
    done, size = 0, 64
    while True:
        x, y = (words[p + done:p + done + size] if step > 0 else words[max(0, p - done - size + 1):max(0, p - done + 1)][::-1]
                for p in (a, b))
        n = min(len(x), len(y))
        other = np.flatnonzero(x[:n] != y[:n])
        if len(other) or n < size:
            return done + (int(other[0]) if len(other) else n)
        done, size = done + size, 2 * size


def periodic_runs(words: np.ndarray, text: np.ndarray, least_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs. ``words`` numbers the words of
    texts one after the other, each with a number of its own at its end, and
    ``text`` says which text each belongs to."""
    length = least_words - least_words // repeats
    # Most texts repeat no seed at all. A hash may spare too many texts, never too few.
    repeated = np.zeros(int(text[-1]) + 1, bool)
    repeated[text[_neighbours(_seeds(words.astype(np.uint64), length, _mixed), text)[0]]] = True
    place = np.flatnonzero(repeated[text])
    grams, least, runs = _seeds(words[place], length, _grams), 0, []
    while len(place):
        own, part = words[place], text[place]
        here, there = _neighbours(grams, part)
        lag = there - here
        near = (lag > least) & (lag <= length)
        by_lag = np.lexsort((here[near], lag[near]))
        starts, lags = here[near][by_lag], lag[near][by_lag]
        leads = np.ones(len(starts), bool)  # the others continue the seed before
        leads[1:] = (starts[1:] != starts[:-1] + 1) | (lags[1:] != lags[:-1])
        covered: dict[int, int] = {}  # how far each lag has been matched
        for start, period in zip(starts[leads].tolist(), lags[leads].tolist()):
            if start < covered.get(period, 0):
                continue
            end = start + _agreement(own, start, start + period, 1)
            start -= _agreement(own, start - 1, start + period - 1, -1) if start else 0
            covered[period] = end
            if end - start + period >= max(least_words, repeats * period):
                runs.append((int(place[start]), end - start + period, period))
        # Longer periods need a text that repeats longer seeds.
        repeated[:] = False
        repeated[part[here]] = True
        kept = repeated[part]
        numbers = np.append(grams, np.arange(len(own) - len(grams)) + len(own))  # the last few begin no seed
        place, least = place[kept], length
        grams, length = _grams(numbers[kept], length, 2 * length), 2 * length
    return runs


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 24,
                       repeats: int = 3) -> DataFrame:
    """``(id, runs, collapsed)`` for each row of ``docs``.

    ``runs`` are the longest possible stretches of at least ``least_words``
    words (parted by ASCII white space) in which a sequence of words occurs at
    least ``repeats`` times in a row, the last time perhaps in part. Each is
    ``(start, length, period)`` in words, by start and then period; the period
    is the smallest that fits. ``collapsed`` is the text with every run cut down
    to its first period, words joined by one space.

    A null text has no words; repeated rows each get their row; an empty table
    gives an empty result; other columns are ignored.
    """
    if repeats < 3 or least_words < 3:
        raise ValueError("a run has at least three words, and three repeats")
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    id_type = source.schema[0].dataType.simpleString()
    run_type = pa.list_(pa.struct([(f, pa.int64()) for f in ("start", "length", "period")]))

    def searched(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        numbers = defaultdict(count().__next__)
        # A text's end is a word that no text can have.
        flat = np.fromiter((numbers[w] for i, words in enumerate(texts) for part in (words, (b" %d" % i,)) for w in part), np.int64)
        sizes = np.array([len(words) + 1 for words in texts])
        text, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, length, period in periodic_runs(flat, text, least_words, repeats):
            runs[text[start]].append((int(start - first[text[start]]), length, period))
        for found, (i, words) in zip(runs, enumerate(texts)):
            if found:
                found.sort(key=lambda r: (r[0], r[2]))
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period:start + length] = False
                texts[i] = [words[j] for j in np.flatnonzero(kept)]
        named = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
        return pa.RecordBatch.from_arrays([ids, pa.array(named, run_type), pa.array([b" ".join(t) for t in texts]).cast(
            pa.string())], [id_col, "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, begun, size = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py().split())
                size += len(texts[-1])
                if size >= TOGETHER or row == batch.num_rows:
                    yield searched(batch.column(0).slice(begun, row - begun), texts)
                    texts, begun, size = [], row, 0

    return source.mapInArrow(run, f"`{id_col}` {id_type}, runs array<struct<start:long,length:long,period:long>>, "
                                  "collapsed string")
