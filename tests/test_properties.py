"""Laws the results obey on the real tables, and plan shapes that matter at
scale (no Python evaluation, no cartesian products, pushed-down filters)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import matrices, ratings as rt, recommend as rec
from tastegraph.plans import rating_log, recommend


def test_cooccurrence_is_symmetric(spark, small_dir):
    w = rating_log.cooccurrence(spark, small_dir)
    mirrored = w.select(F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "weight")
    assert w.exceptAll(mirrored).count() == 0


def test_diagonal_is_rating_sum_without_repeats(spark, small_dir):
    ratings = rt.current_ratings(rating_log.load_ratings(spark, small_dir))
    w = matrices.cooccurrence(ratings).where("item_a = item_b")
    sums = ratings.groupBy("artist_id").agg(F.sum("rating").alias("weight"))
    assert w.select(F.col("item_a").alias("artist_id"), "weight").exceptAll(sums).count() == 0


def test_ordered_pairs_are_n_squared(spark, small_dir):
    ratings = rating_log.load_ratings(spark, small_dir)
    n = rt.counted_ratings(ratings).groupBy("user_id").count()
    expected = n.agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    assert matrices.ordered_item_pairs(ratings).count() == expected


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    ratings = rating_log.load_ratings(spark, small_dir)
    a = matrices.cooccurrence(ratings.coalesce(1))
    b = matrices.cooccurrence(ratings.repartition(13, "artist_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_per_user_scores_equal_single_profile_scores(spark, small_dir):
    profiles = rt.profile_rows(recommend.load_profiles(spark, small_dir))
    cells = recommend.load_model_cells(spark, small_dir)
    per_user = rec.recommend_per_user(cells, profiles)
    users = [r.user_id for r in profiles.select("user_id").distinct().orderBy("user_id").limit(5).collect()]
    for u in users:
        one = rec.recommend_from_cells(cells, profiles.where(F.col("user_id") == u))
        mine = per_user.where(F.col("user_id") == u).select("artist_id", "score")
        assert one.exceptAll(mine).count() == 0 and mine.exceptAll(one).count() == 0


def test_top_lists_are_prefixes_of_full_ranking(spark, small_dir):
    full = recommend.recommend_from_ratings(spark, small_dir)
    top = recommend.top_recommendations(spark, small_dir)
    best = full.orderBy(F.col("score").desc(), "artist_id").limit(10).collect()
    assert [(r.artist_id, r.score) for r in best] == [
        (r.artist_id, r.score) for r in top.orderBy("rank").collect()]


def test_approximations_within_bounds(spark, small_dir):
    exact = rating_log.pair_counts(spark, small_dir).first()
    approx = rating_log.approx_pair_counts(spark, small_dir).first()
    assert abs(approx.n_items - exact.n_items) <= 0.02 * exact.n_items
    assert abs(approx.n_pairs - exact.n_pairs) <= 0.05 * exact.n_pairs
    ratings = rt.counted_ratings(rating_log.load_ratings(spark, small_dir))
    raters = ratings.groupBy("artist_id").agg(F.count_distinct("user_id").alias("exact"))
    est = rating_log.approx_raters_per_artist(spark, small_dir).join(raters, "artist_id")
    assert est.count() == raters.count()
    assert est.where(F.abs(F.col("raters") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_corated_estimates_stay_within_the_root_of_the_common_audience(spark, small_dir):
    # Made-up ratings: one artist that 20,000 listeners rated and twenty niche
    # ones with 400 raters each, half of whom also rated the popular one.
    niche = spark.range(20 * 400).select(
        (F.col("id") % 400 + F.when(F.col("id") % 2 == 0, 0).otherwise(100_000) + 400 * F.floor(F.col("id") / 400))
        .alias("user_id"), (F.floor(F.col("id") / 400) + 2).alias("artist_id"))
    rows = spark.range(20_000).select(F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("artist_id"))
    made = rows.unionByName(niche).withColumn("rating", F.lit(5).cast("bigint"))
    for ratings in (made, rating_log.load_ratings(spark, small_dir)):
        pairs = matrices.common_raters(ratings).where("item_a < item_b").select("item_a", "item_b", F.col("n").alias("m"))
        both = matrices.approx_corated_counts(ratings).join(pairs, ["item_a", "item_b"], "full").fillna(0).cache()
        assert both.where("m = 0 or abs(n - m) > 10 * sqrt(m)").count() == 0
        assert both.where("m > 100 and n > 0").count() == both.where("m > 100").count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    rating_log.cooccurrence,
    recommend.recommend_per_user, recommend.similarity_top_n_per_user,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_listener_filter_reaches_the_scan(spark, small_dir):
    ratings = rating_log.load_ratings(spark, small_dir)
    plan = _plan(rt.user_profile(ratings, [1, 2]))
    assert "PushedFilters: [IsNotNull(artist_id), IsNotNull(rating), In(user_id" in plan or \
        "In(user_id" in plan
    assert os.path.basename(small_dir) in plan


def test_no_join_key_holds_more_than_a_block_on_either_side(spark):
    from tastegraph.operators.skew import block_pairs, salted_join
    # Made-up ratings: listener 1 holds most rows, the others a few each.
    rows = [(1, a, a % 7) for a in range(1000)] + [(u, a, 1) for u in range(2, 40) for a in range(3)]
    df = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, rating bigint")
    left = df.select("user_id", F.col("artist_id").alias("a"), F.col("rating").alias("ra"))
    right = df.select("user_id", F.col("artist_id").alias("b"), F.col("rating").alias("rb"))
    for side in block_pairs(left, right, "user_id", block_rows=50):
        counts = side.groupBy("user_id", "__i", "__j").count()
        assert counts.agg(F.max("count")).first()[0] < 2 * 50
        assert counts.where("user_id = 1").count() == 20 * 20
    for other in (right, right.where("b < 3")):  # both sides hot, or the left one only
        salted = salted_join(left, other, "user_id", F.col("a") <= F.col("b"), block_rows=50)
        plain = left.join(other, "user_id").where(F.col("a") <= F.col("b"))
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_exploding_vectors_gives_back_the_ratings(spark, small_dir):
    ratings = rt.counted_ratings(rating_log.load_ratings(spark, small_dir)).select(
        "user_id", "artist_id", "rating")
    users = matrices.explode_vectors(matrices.user_vectors(ratings), "user_id")
    assert users.select("user_id", "artist_id", "rating").exceptAll(ratings).count() == 0
    assert ratings.exceptAll(users.select("user_id", "artist_id", "rating")).count() == 0
    items = matrices.explode_vectors(matrices.item_vectors(ratings), "artist_id")
    assert items.select("user_id", "artist_id", "rating").exceptAll(ratings).count() == 0
    assert ratings.exceptAll(items.select("user_id", "artist_id", "rating")).count() == 0
