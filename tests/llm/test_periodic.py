"""Periodic runs against a search over all periods. All texts are made up."""

from __future__ import annotations

import random

import pytest

from tastegraph.llm import periodic
from tastegraph.llm.periodic import find_periodic_runs


def plain_runs(words, least, repeats):
    """Every stretch that matches itself q words on and can't be extended,
    unless a smaller period fits it too."""
    n, found = len(words), {}
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, repeats * q):
                stretch = words[i:j + q]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                    found[i, q] = j - i + q
            i = j + 1
    return sorted((i, length, q) for (i, q), length in found.items())


def made_up_texts():
    rng = random.Random(3)
    letters = ["a", "b", "é", "A", "the", "river,"]

    def phrase(n, k=6):
        return [rng.choice(letters[:k]) for _ in range(n)]

    texts = [phrase(rng.randint(0, 60), rng.randint(1, 6)) for _ in range(60)]
    for _ in range(120):  # runs of all periods, nested and side by side
        parts = []
        for _ in range(rng.randint(1, 4)):
            unit = phrase(rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 31, 33, 70]), rng.randint(1, 6))
            if rng.random() < 0.3:
                unit = unit * rng.randint(2, 5) + phrase(2)
            whole = unit * rng.randint(1, 6)
            parts += whole[:len(whole) - rng.randint(0, len(unit) - 1)] + phrase(rng.randint(0, 3))
        texts.append(parts)
    # Each stretch of 16 words occurs at least twice within a period.
    unit = ["a"] * 30 + ["b"] * 30 + ["a"] * 31 + ["b"] * 31
    return [*texts, unit * 3, unit * 2, ["x"] * 23, ["x"] * 24, ["x"] * 5000, texts[70], texts[70]]


@pytest.mark.parametrize("together,least,repeats", [(1 << 20, 24, 3), (500, 24, 3), (1 << 20, 10, 4), (1 << 20, 3, 3)])
def test_runs_equal_a_plain_search(spark, monkeypatch, together, least, repeats):
    monkeypatch.setattr(periodic, "TOGETHER", together)
    rng = random.Random(5)
    texts = made_up_texts()
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t), "x") for i, t in enumerate(texts)]
    rows += [(1000, None, "x"), (1001, "", "x"), (1002, " \n", "x"), (None, "b " * 30, "x"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    want = []
    for doc, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words, least, repeats)
        dropped = {w for start, length, q in runs for w in range(start + q, start + length)}
        want.append((str(doc), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    got = find_periodic_runs(docs, least_words=least, repeats=repeats).collect()
    assert sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in got) == sorted(want)
    assert sum(len(r) for _, r, _ in want) > 100
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_very_long_texts(spark):
    rng = random.Random(6)
    unit = [str(rng.randrange(5000)) for _ in range(40_000)]
    text = " ".join([*unit[:7], *unit * 3, "end", *["again and"] * 50_000])
    (row,) = find_periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(7, 120_000, 40_000), (120_008, 100_000, 2)]
    assert len(row.collapsed.split()) == 7 + 40_000 + 1 + 2
