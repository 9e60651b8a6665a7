"""Known answers on tiny rating sets built inline.

The golden set has ten ratings where no artist has two raters and every
rating is even; the edge set adds odd sums, a correlation other than 0 or 1
and ids of unequal width. The golden ratings are a published sample; the edge
set is made up for the tests.
"""

from __future__ import annotations

import pytest

from tastegraph.operators import matrices, ratings as rt, recommend as rec, similarity as sim

GOLDEN = [
    (1, 1000125, 90), (1, 1006373, 100), (1, 1006978, 90),
    (2, 1004623, 0), (2, 1018143, 0), (2, 1040071, 90), (2, 1053438, 90),
    (3, 1006316, 90),
    (4, 1000335, 0), (4, 1002815, 0),
]
EDGE = [
    (1, 9, 10), (1, 10, 21), (1, 100, 50),
    (2, 9, 20), (2, 10, 41), (2, 100, 50),
    (3, 9, 30), (3, 10, 31),
    (4, 7, 0),
]
SCHEMA = "user_id bigint, artist_id bigint, rating bigint, rated_at timestamp"


def frame(spark, rows):
    return spark.createDataFrame([(u, a, r, None) for u, a, r in rows], SCHEMA)


def weights(df):
    return {(r.item_a, r.item_b): r.weight for r in df.collect()}


def test_golden_cooccurrence(spark):
    w = weights(matrices.cooccurrence(frame(spark, GOLDEN)))
    assert len(w) == 30
    assert w[(1000125, 1006373)] == 95
    assert w[(1004623, 1040071)] == 45
    assert w[(1000335, 1002815)] == 0


@pytest.mark.parametrize("profile, expected", [
    ([(1000125, 90), (1006373, 100)], [(1006978, 17600, 1)]),
    ([(1000125, 90)], [(1006978, 8100, 1), (1006373, 8550, 2)]),
])
def test_golden_recommendation(spark, profile, expected):
    ratings = frame(spark, GOLDEN)
    prof = spark.createDataFrame(profile, "artist_id bigint, rating bigint")
    cells = matrices.cooccurrence(ratings)
    ranked = rec.rank_ascending(rec.recommend_from_cells(cells, prof))
    got = sorted((r.artist_id, r.score, r.position) for r in ranked.collect())
    assert got == sorted(expected)


def test_edge_cooccurrence_floors_each_listener(spark):
    w = weights(matrices.cooccurrence(frame(spark, EDGE)))
    assert w[(9, 10)] == 75
    assert w[(9, 100)] == 65
    assert w[(10, 100)] == 80
    assert w[(7, 7)] == 0


def test_edge_pair_statistics(spark):
    cur = rt.current_ratings(frame(spark, EDGE))
    pairs = sim.corated_item_pairs(cur)
    tot = {(r.item_a, r.item_b): (r.n, r.sum_a, r.sum_b) for r in sim.pair_totals(pairs).collect()}
    assert tot[(9, 10)] == (3, 60, 93)
    mom = {(r.item_a, r.item_b): (r.sxy, r.sxx, r.syy) for r in sim.pair_moments(pairs).collect()}
    assert mom[(9, 10)] == pytest.approx((100.0, 200.0, 200.0))
    s = {(r.item_a, r.item_b): r.similarity for r in sim.pearson_corated(cur).collect()}
    assert len(s) == 3
    assert s[(9, 10)] == pytest.approx(0.5)
    assert s[(9, 100)] == 0.0 and s[(10, 100)] == 0.0


def test_edge_recommend_per_user(spark):
    ratings = frame(spark, EDGE)
    cells = matrices.cooccurrence(ratings)
    profiles = rt.counted_ratings(ratings).select("user_id", "artist_id", "rating")
    got = [(r.user_id, r.artist_id, r.score) for r in rec.recommend_per_user(cells, profiles).collect()]
    assert got == [(3, 100, 4430)]


def test_edge_recommendation_from_the_log_matches_the_model(spark):
    ratings = frame(spark, EDGE)
    profile = rt.user_profile(ratings, [3])
    direct = rec.exclude_rated(rec.cooccurrence_scores(ratings, profile), profile)
    assert [(r.artist_id, r.score) for r in direct.collect()] == [(100, 4430)]
