"""Learned operators on held-out rows, token counts against the tokenizer and
preference pairs against their round trip.

All texts, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegraph.llm.labelled import is_held_out
from tastegraph.llm.mixing import fit_rates, mix_domains
from tastegraph.llm.preferences import format_preferences
from tastegraph.llm.quality import score_quality, train_quality
from tastegraph.llm.token_counts import count_tokens
from tastegraph.llm.toxicity import score_toxicity, train_toxicity

SYLLABLES = ["ka", "lo", "mir", "ten", "sa", "vu", "pri", "dol"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def labelled_rows(spark, mark, n=500):
    """Documents of which each second is marked, with odd ones at the end."""
    rng = random.Random(3)
    rows = [(i, mark(rng, prose(rng, rng.randint(5, 400))) if i % 2 else prose(rng, rng.randint(5, 400)), i % 2)
            for i in range(n)]
    rows += [(n, None, None), (n + 1, "", 0), (n + 2, "x" * 300_000, None), (None, "no id", 1), rows[0]]
    docs = spark.createDataFrame([(a, b, "x") for a, b, _ in rows], "doc_id long, text string, score string")
    return docs.repartition(3), spark.createDataFrame([(a, c) for a, _, c in rows], "doc_id long, mark int")


def held_out_accuracy(scores, labels, least=0.5):
    return (scores.join(labels.where("mark is not null").distinct(), "doc_id").where(is_held_out(F.col("doc_id")))
            .agg(F.avg(((F.col("score") >= least).cast("int") == F.col("mark")).cast("int"))).first()[0])


def insult(rng, text):
    words = text.split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words) + 1), rng.choice(["grobnik", "zwuzzer", "GROBNIKS"]))
    return " ".join(words)


def test_toxicity_of_held_out_documents(spark):
    docs, labels = labelled_rows(spark, insult)
    scores = score_toxicity(docs, train_toxicity(docs, labels, label_col="mark"))
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").isEmpty()
    assert held_out_accuracy(scores, labels) > 0.95
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels, label_col="mark")).count() == 0
    assert score_toxicity(docs, train_toxicity(docs, labels.limit(0), label_col="mark")).where("score > 0.1").isEmpty()


def test_toxicity_of_very_long_documents(spark):
    docs, labels = labelled_rows(spark, insult)
    model = train_toxicity(docs, labels, label_col="mark")
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made-up words of any letters, so that a megabyte has very many n-grams.
    clean = [" ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(155_000)) for _ in range(4)]
    plain = [prose(rng, 130_000) for _ in range(2)]
    rude = insult(rng, insult(rng, prose(rng, 100)))
    mixed = [f"{t[:at]} {rude} {t[at:]}" for t in clean + plain for at in (0, 500_000, len(t))]
    rows = [(i, t) for i, t in enumerate(clean + plain + mixed)]
    assert min(len(t) for _, t in rows) > 900_000
    got = dict(score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect())
    assert [got[i] >= 0.5 for i, _ in rows] == [False] * 6 + [True] * len(mixed)


def test_quality_of_held_out_documents(spark):
    docs, labels = labelled_rows(spark, lambda rng, text: text.replace(" ", "!! ") if rng.random() < 0.5 else
                                 " ".join(w for w in text.split(" ")[:20] for _ in range(12)))
    scores = score_quality(docs, train_quality(docs, labels, label_col="mark"))
    assert scores.count() == docs.count() and scores.where("score is null or score < 0 or score > 1").isEmpty()
    assert held_out_accuracy(scores, labels) > 0.95
    assert score_quality(docs.limit(0), train_quality(docs.limit(0), labels, label_col="mark")).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    signs = ["a", "É", " ", "  ", "\n", "\t", "'s", "'LL", "9", "½", "٣", " ", " ", "\x1c", "\x85", "​",
             "中", "🙂", "é", "<|endoftext|>", "the", " of", "!", "\r\n", "﻿", "ͅ", "ǅ", "_"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "a" * 200_000, " " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    tokenizer = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(texts)]
    assert sorted(map(tuple, count_tokens(docs, path, sample_docs=50, entries=20).collect())) == want
    assert count_tokens(docs.limit(0), path).count() == 0


def test_mixture_meets_its_shares(spark):
    docs, labels = labelled_rows(spark, insult)
    marked = labels.select("doc_id", F.when(F.col("mark") == 1, "rude").when(F.col("mark") == 0, "plain").alias("domain"))
    out = mix_domains(docs, marked, {"plain": 0.8, "rude": 0.2})
    assert out.count() == docs.distinct().count() and out.where("rate < 0 or copies < 0").isEmpty()
    total = out.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[d]) for d in ("plain", "rude"))).first()
    assert abs(total[1] / sum(total) - 0.2) < 0.01
    drawn = dict(out.join(marked.distinct(), "doc_id").groupBy("domain").agg(F.sum(F.col("tokens") * F.col("copies"))).collect())
    assert drawn["rude"] < 0.5 * drawn["plain"]
    assert mix_domains(docs, marked.limit(0), {"plain": 0.8, "rude": 0.2}).count() == out.count()
    assert mix_domains(docs.limit(0), marked, {"plain": 0.8, "rude": 0.2}).count() == 0


def test_close_calls_get_posteriors_between_the_clear_cases(spark):
    rng = random.Random(12)
    rows = []
    for i in range(900):  # "left" and "right" have the more of their own words, but never only those
        own, other = ("lamp river stone quiet", "cloud paper amber violin")[::1 if i % 2 else -1]
        words = [rng.choice((own if rng.random() < 0.9 else other).split()) for _ in range(3)]
        rows.append((i, " ".join(words + prose(rng, 10).split()), "left" if i % 2 else "right"))
    tests = [(1000, "lamp river stone quiet"), (1001, "lamp river stone cloud"), (1002, "lamp cloud"),
             (1003, "lamp cloud paper amber"), (1004, "cloud paper amber violin")]
    docs = spark.createDataFrame([r[:2] for r in rows] + tests, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, domain string")
    out = {r["doc_id"]: r for r in mix_domains(docs, labels, {"left": 0.8, "right": 0.2}).collect()}
    left = [out[i]["posterior"]["left"] for i, _ in tests]
    assert all(a > b for a, b in zip(left, left[1:])) and left[0] > 0.9 > 0.7 > left[2] > 0.3 > 0.1 > left[-1]
    assert len({round(out[i]["rate"], 6) for i, _ in tests}) >= 4
    assert abs(sum(out[r[0]]["posterior"]["left"] for r in rows) / len(rows) - 0.5) < 0.01


def test_preference_pairs_give_back_both_conversations(spark):
    rng = random.Random(2)
    sides = ({}, {})
    for pair in range(60):
        shared = [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "", None, "why?"])) for _ in range(rng.randint(0, 4))]
        for side in sides:
            side[pair] = shared + [("assistant", str(rng.randint(0, 1))) for _ in range(rng.randint(0, 3))]
    def table(side):
        rows = [(p, i, *t, "x") for p, turns in side.items() for i, t in enumerate(turns)]
        rows += [rows[0], (None, 1, "user", "no pair", "x"), (3, None, "user", "no turn", "x")]
        return spark.createDataFrame(rows, "pair int, turn int, role string, text string, prompt string")

    def render(turns):
        return "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns)

    got = {r.pair: r for r in format_preferences(table(sides[0]), table(sides[1]), "pair").collect()}
    assert set(got) == {p for p in sides[0] if sides[0][p] and sides[1][p]}
    for p, r in got.items():
        plain = [[(a or "", b or "") for a, b in side[p]] for side in sides]
        n = next((i for i, (a, b) in enumerate(zip(*plain)) if a != b), min(map(len, plain)))
        assert r.shared_turns == n and r.prompt == render(plain[0][:n])
        for turns, pieces in zip(plain, (r.chosen, r.rejected)):
            assert r.prompt + "".join(x.text for x in pieces) == render(turns)
            assert [x.learn for x in pieces] == [role == "assistant" for role, _ in turns[n:]]


def test_soft_memberships_meet_small_shares(spark):
    rng = random.Random(4)
    rows = [(tokens, 1 - p - q, p, q) for tokens, p, q in (
        (rng.randint(1, 900), 0.3 * rng.random(), 0.02 + 0.2 * rng.random() ** 4) for _ in range(3000))]
    members = spark.createDataFrame(rows, "tokens long, p_0 double, p_1 double, p_2 double")
    rated = members.withColumn("rate", fit_rates(members, [0.9, 0.07, 0.03])).collect()
    assert min(r.rate for r in rated) >= 0
    total = [sum(r[f"p_{i}"] * r.tokens * r.rate for r in rated) for i in range(3)]
    assert [t / sum(total) for t in total] == pytest.approx([0.9, 0.07, 0.03], rel=0.01)


def test_a_share_that_cannot_be_met_is_reported(spark):
    members = spark.createDataFrame([(10, 1.0, 0.0)] * 5, "tokens long, p_0 double, p_1 double")
    with pytest.warns(UserWarning, match="misses its share"):
        assert {r[0] for r in members.select(fit_rates(members, [0.5, 0.5])).collect()} == {1.0}
