"""What callers may choose, and values at the edge of what is accepted.

All ratings, names and files here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import matrices, recommend as rec
from tastegraph.operators.similarity import pearson_corated
from tastegraph.plans import  recommend

RATINGS = "user_id bigint, artist_id bigint, rating bigint"
LARGE = (1 << 62) + 5


def test_very_large_ratings(spark):
    log = spark.createDataFrame([(1, 1, LARGE), (1, 2, LARGE - 2), (2, 1, 4_000_000_000), (2, 3, -3), (3, 1, 3_000_000_000),
                                 (3, 3, -5)], RATINGS)
    weights = {(a, b): w for a, b, w in matrices.cooccurrence(log.where("user_id = 1")).collect()}
    assert weights == {(1, 1): LARGE, (1, 2): LARGE - 1, (2, 1): LARGE - 1, (2, 2): LARGE - 2}
    assert pearson_corated(log.where("user_id > 1")).collect() == [(1, 3, 1.0)]


def test_scores_from_the_log_equal_those_from_the_matrix(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(30), rng.randrange(12), rng.randint(-7, 101)) for _ in range(400)]
    log = spark.createDataFrame(rows, RATINGS)
    profile = spark.createDataFrame([(a, rng.randint(-3, 9)) for a in (1, 2, 2, 5)], "artist_id bigint, rating bigint")
    want = rec.candidate_scores(matrices.cooccurrence(log), profile)
    assert Counter(map(tuple, rec.cooccurrence_scores(log, profile).collect())) == Counter(map(tuple, want.collect()))


def test_no_listeners_get_no_recommendations(spark, small_dir, scratch):
    assert recommend.recommend_from_ratings(spark, small_dir, user_ids=[]).count() == 0
    assert recommend.recommend_from_matrix_file(spark, small_dir, f"{scratch}/none", user_ids=[]).count() == 0
    one = recommend.load_profiles(spark, small_dir).where("rating > 0").first().user_id
    alone = recommend.recommend_from_matrix_file(spark, small_dir, f"{scratch}/one", user_ids=[one])
    every = recommend.recommend_per_user(spark, small_dir).where(F.col("user_id") == one)
    assert Counter(map(tuple, alone.select("artist_id", "score").collect())) == Counter(
        map(tuple, every.select("artist_id", "score").collect()))
    assert spark.read.text(f"{scratch}/one/recommendations").count() == alone.count() > 0
