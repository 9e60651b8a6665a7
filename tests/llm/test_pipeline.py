"""The stages of the corpus pipeline on odd rows. Texts are made up."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int"


def documents():
    rng = random.Random(1)
    words = ["lamp", "river", "Stone", "quiet", "über", "walks", "seven", "green", "slowly", "door", "éa", "paper"]

    def prose(n):
        return " ".join(f"{rng.choice(words)}{rng.randrange(40)}" for _ in range(n)) + "."

    passage = prose(30)
    texts = {i: prose(rng.randint(20, 120)) for i in range(200)}
    texts |= {i: f"{texts[i]} zwuzzer grobnik {prose(5)} zwuzzer grobnik" for i in range(0, 200, 4)}  # toxic
    texts |= {300 + i: texts[i * 4 + 1] for i in range(20)}  # copies
    texts |= {400: f"{prose(9)} {passage} {prose(9)}", 500: "", 501: None, 502: "long " * 60_000}
    rows = [(i, t, "en", None, 0, 1) for i, t in texts.items()]
    return [*rows, rows[1], rows[1]], passage


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows, passage = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)] + [(500, 0, 0), (502, 0, 0), (None, 1, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_on_what_is_left(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, columns, rows = dict(corpus_pipeline.STAGES), docs.columns, {r.doc_id: r for r in docs.collect()}

    def ids(df):
        assert df.columns == columns
        got = df.collect()
        assert all(r == rows[r.doc_id] for r in got)
        return sorted(r.doc_id for r in got)

    left = ids(stages["toxicity"](spark, docs, folder))
    toxic = set(range(0, 200, 4))
    assert len(toxic & set(left)) < 5 and len(set(rows) - toxic - set(left)) < 5 and left.count(1) == 3
    left = ids(stages["near duplicates"](spark, docs, folder))
    assert left.count(1) == 1 and len(left) == len(set(left)) and not set(range(300, 320)) & set(left)
    assert set(range(200)) <= set(left) and 500 in left and 501 not in left
    assert set(rows) - set(ids(stages["decontamination"](spark, docs, folder))) == {400}
    mixed = ids(stages["mixing"](spark, docs, folder))
    assert 0 < len(set(mixed)) <= len(rows)
    placed = stages["sharding"](spark, docs, folder)
    assert placed.columns == [*columns, "shard", "slot"]
    got = placed.collect()
    assert sorted(str(tuple(r)[:-2]) for r in got) == sorted(str(tuple(r)) for r in docs.collect())
    assert len({(r.shard, r.slot) for r in got}) == len(got)


def test_the_whole_pipeline_keeps_texts(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == [*SCHEMA.replace(",", "").split()[::2], "shard", "slot"]
    rows = got.collect()
    assert 100 < len(rows) == len({r.doc_id for r in rows}) and all(r.text for r in rows if r.doc_id < 200)


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
