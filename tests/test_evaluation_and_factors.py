"""Held-out predictions worked out by hand, the quality of the short vectors,
merged similarities and recommendations from SequenceFiles.

All ratings here are made up for the tests."""

from __future__ import annotations

import pytest
from tastegraph.operators.ratings import current_ratings
from tastegraph.operators.similarity import corated_item_pairs, pair_sums
from tastegraph.plans.factors import factorise_ratings
from tastegraph.plans.files import recommend_from_record_files
from tastegraph.plans.rating_log import load_ratings
from tastegraph.sinks.text import write_sequence_documents
from tastegraph.sources.text_files import read_text_lines

RATINGS = "user_id bigint, artist_id bigint, rating bigint"


def test_factors_beat_the_artist_means(spark, small_dir):
    factors = factorise_ratings(spark, small_dir).collect()
    vectors = {(r.side, r.id): r.factors for r in factors}
    rows = current_ratings(load_ratings(spark, small_dir).where("rating between 0 and 100")).collect()
    assert len(vectors) == len(factors)
    assert set(vectors) == {("user", r.user_id) for r in rows} | {("artist", r.artist_id) for r in rows}
    assert all(len(v) == 10 for v in vectors.values())
    totals: dict[int, list[int]] = {}
    for r in rows:
        totals.setdefault(r.artist_id, []).append(r.rating)
    plain = sum((r.rating - sum(totals[r.artist_id]) / len(totals[r.artist_id])) ** 2 for r in rows)
    fitted = sum((r.rating - sum(x * y for x, y in zip(vectors["user", r.user_id], vectors["artist", r.artist_id]))) ** 2
                 for r in rows)
    assert fitted ** 0.5 <= 0.9 * plain ** 0.5


@pytest.mark.parametrize("together", [True, False])
def test_recommendations_from_sequence_files(spark, scratch, together):
    model = ["1\t1,5\t2,3\t3,0", "2\t1,3\t4,2", "x\t1,1"]
    profile = ["7\t1\t2", "8\t2\t10", "8\t2\tbad"]

    def store(records, name):
        values = [" ".join(records)] if together else records
        write_sequence_documents(spark.createDataFrame([("k", v) for v in values], "pack_key string, value string"),
                                 f"{scratch}/{name}")

    store(model, "model")
    store(profile, "profile")
    found = recommend_from_record_files(spark, f"{scratch}/model", f"{scratch}/profile", f"{scratch}/out")
    assert sorted(map(tuple, found.collect())) == [(3, 0, 1), (4, 20, 2)]
    lines = read_text_lines(spark, f"{scratch}/out/lines").orderBy("path", "line_no").collect()
    assert [r.line for r in lines] == ["3\t0", "4\t20"]
    assert {r.line for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()} == {"x\t1,1", "8\t2\tbad"}


def test_lines_are_numbered_across_splits(spark, scratch):
    for name, count in (("a", 5000), ("b", 3)):
        spark.range(count).coalesce(1).selectExpr("concat('line ', id + 1)").write.text(f"{scratch}/{name}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_text_lines(spark, f"{scratch}/[ab]").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 5003 and all(r.line == f"line {r.line_no}" for r in rows)
