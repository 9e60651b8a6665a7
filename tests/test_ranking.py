"""Lists that rank by score: near ties, and the search that skips candidates.

All ratings and weights here are made up for the tests."""

from __future__ import annotations

import random

import pytest
from tastegraph.operators.ranking import top_n_near_ties
from tastegraph.operators.recommend import best_first_per_user, recommend_per_user
from tastegraph.plans.files import recommend_from_similarity_rows

BORDER = 0.1234567890125  # rounding to 12 digits parts what lies on either side


def test_near_ties_go_by_id_whatever_their_digits(spark):
    rows = [(1, 9, BORDER + 5e-14), (1, 3, BORDER - 5e-14), (1, 5, 0.5), (1, 1, 0.1), (2, 4, -0.25), (2, 2, -0.25), (2, 1, -1.0)]
    df = spark.createDataFrame(rows, "g int, id int, s double")
    for n in (1, 2, 3, 9):
        got = sorted((r.g, r["rank"], r.id) for r in top_n_near_ties(df, "g", "s", "id", n, 1e-12).collect())
        assert got == [(g, i + 1, x) for g, ids in ((1, [5, 3, 9, 1]), (2, [2, 4, 1])) for i, x in enumerate(ids[:n])]


def test_similarities_that_are_not_stored_are_zero(spark):
    lines = spark.createDataFrame([(1, "1 1,1.0\t2,0.5"), (2, "2 2,1.0"), (3, "3 3,0.0"), (4, "broken")], "line_id bigint, line string")
    profile = spark.createDataFrame([(1, 10), (8, 3)], "artist_id bigint, rating bigint")
    scores, bad = recommend_from_similarity_rows(lines, profile)
    assert sorted(map(tuple, scores.collect())) == [(2, 5.0), (3, 0.0)]
    assert [r.line_id for r in bad.collect()] == [4]
    assert recommend_from_similarity_rows(lines, profile.where("artist_id = 8"))[0].count() == 0
