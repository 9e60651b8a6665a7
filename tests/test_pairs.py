"""Artist pairs of listeners: the same sums whatever way the pairs are dealt."""

from __future__ import annotations

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import skew
from tastegraph.operators.matrices import cooccurrence_triangle
from tastegraph.operators.pairs import item_pairs
from tastegraph.operators.recommend import cooccurrence_scores


@pytest.mark.parametrize("block_rows", [3, 5000])
@pytest.mark.parametrize("wanted", [None, "marked"])
def test_pairs_are_formed_once_and_grouped_without_a_shuffle(spark, block_rows, wanted):
    # Made-up ratings: listener 1 has more than a block holds, artist 7 comes twice.
    cells = [(u, a, a % 5 - 1, a % 3 == 0) for u in (1, 2, 3) for a in range(1, 12 if u == 1 else 3 + u)]
    cells += [(1, 7, 90, False), (2, 5_000_000_000, 4, True)]
    df = spark.createDataFrame(cells, "user_id bigint, artist_id bigint, rating bigint, marked boolean")
    pairs = item_pairs(df, ["rating", "marked"], with_self=True, wanted=wanted, block_rows=block_rows)
    got = {}
    for r in pairs.collect():
        key = (r.user_id, *sorted([(r.item_a, r.rating_a), (r.item_b, r.rating_b)]))
        got[key] = got.get(key, 0) + r.times
    expected = {}
    for x, y in product(cells, cells):
        if x[0] == y[0] and (x[1] < y[1] or x[1] == y[1]) and (not wanted or x[3] or y[3]):
            key = (x[0], *sorted([x[1:3], y[1:3]]))
            expected[key] = expected.get(key, 0) + 1
    assert got == expected
    sums = pairs.groupBy("item_a", "item_b").agg(F.sum("times"))
    before, after = (df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (pairs, sums))
    assert after <= before


def test_a_popular_artist_is_spread_over_its_partners(spark):
    # Made-up ratings: everybody rated artist 1 earlier, and now one artist of their own.
    cells = spark.createDataFrame([(u, a, 5, a > 1) for u in range(150) for a in (1, 1000 + u)],
                                  "user_id bigint, artist_id bigint, rating bigint, is_new boolean")
    pairs = item_pairs(cells, ["rating", "is_new"], wanted="is_new")
    assert pairs.count() == 150
    assert pairs.groupBy("item_a").count().agg(F.max("count")).first()[0] == 1


@pytest.mark.parametrize("job", ["matrix", "scores"])
def test_a_larger_log_is_grouped_in_more_partitions(spark, monkeypatch, job):
    monkeypatch.setattr(skew, "PARTITION_ROWS", 10)
    # Made-up ratings: 240 rows, for which the session's 8 partitions are too few.
    ratings = spark.createDataFrame([(u, a, 5) for u in range(60) for a in range(u, u + 4)],
                                    "user_id bigint, artist_id bigint, rating bigint")
    df = (cooccurrence_triangle(ratings) if job == "matrix"
          else cooccurrence_scores(ratings, ratings.where("user_id = 7").select("artist_id", "rating")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(user_id#\d+L, 24\)", plan)
