"""Item-based recommendation: sparse matrix × profile products.

``score(b) = Σ over profile rows (a, r) of r · W(a, b)``, for candidates ``b``
outside the profile. ``W`` is either a stored model (coordinate cells) or
computed from the rating log; weights may be co-occurrence counts or Pearson
similarities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.matrices import rating_cells
from tastegraph.operators.ranking import dense_index, top_n, top_n_near_ties, top_n_per_group
from tastegraph.operators.ratings import counted_ratings
from tastegraph.operators.skew import dealt_out, salted_join


def profile_weights(profile: DataFrame, by_user: bool = False) -> DataFrame:
    """Sum a profile's ratings per artist (repeats each count).

    ``Σ r · W(a, b)`` over rows equals ``R(a) · W(a, b)`` with ``R(a)`` the
    artist's rating total, so the product needs one row per artist only.
    """
    keys = ["user_id", "artist_id"] if by_user else ["artist_id"]
    return profile.groupBy(*keys).agg(F.sum("rating").alias("profile_weight"))


def profile_matrix_rows(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """Model cells of the artists the profile rated, each artist once."""
    artists = profile.select(F.col("artist_id").alias("item_a")).distinct()
    return cells.join(artists, "item_a", "left_semi")


def score_contributions(cells: DataFrame, profile: DataFrame) -> DataFrame:
    """``r · w`` for every profile row and every cell of its artist's row."""
    prof = profile.select(F.col("artist_id").alias("item_a"), "rating")
    return (prof.join(cells, "item_a")
            .select("item_a", "item_b", (F.col("rating") * F.col("weight")).alias("contribution")))


def candidate_scores(cells: DataFrame, profile: DataFrame, value: str = "weight") -> DataFrame:
    """Per candidate, the sum of contributions; profile artists stay in."""
    weights = profile_weights(profile).select(F.col("artist_id").alias("item_a"),
                                              "profile_weight")
    return (weights.join(cells, "item_a")
            .groupBy(F.col("item_b").alias("item_id"))
            .agg(F.sum(F.col("profile_weight") * F.col(value)).alias("score")))


def exclude_rated(scores: DataFrame, profile: DataFrame, key: str = "artist_id",
                  by_user: bool = False) -> DataFrame:
    """Drop candidates the profile rated, whatever the rating (0 included)."""
    keys = ["user_id", key] if by_user else [key]
    rated = profile.select(*(["user_id"] if by_user else []),
                           F.col("artist_id").alias(key)).distinct()
    return scores.join(rated, keys, "left_anti")


def rank_ascending(scores: DataFrame, key: str = "artist_id") -> DataFrame:
    """``position`` 1, 2, … by score ascending, ties by the smaller id."""
    return dense_index(scores, [F.col("score").asc(), F.col(key).asc()], "position", start=1)


def recommend_from_cells(cells: DataFrame, profile: DataFrame, value: str = "weight") -> DataFrame:
    """Unrated candidates of a pooled profile, scored against model cells."""
    scores = candidate_scores(cells, profile, value).withColumnRenamed("item_id", "artist_id")
    return exclude_rated(scores, profile)


def recommend_per_user(cells: DataFrame, profiles: DataFrame, value: str = "weight") -> DataFrame:
    """Each listener scored alone against model cells, rated artists removed."""
    weights = profile_weights(profiles, by_user=True).select(
        "user_id", F.col("artist_id").alias("item_a"), "profile_weight")
    model = cells.select("item_a", "item_b", value)
    # A popular artist appears in many profiles and has a long model row.
    scores = (salted_join(weights, model, "item_a")
              .groupBy("user_id", F.col("item_b").alias("artist_id"))
              .agg(F.sum(F.col("profile_weight") * F.col(value)).alias("score")))
    return exclude_rated(scores, profiles, by_user=True)


def cooccurrence_scores(ratings: DataFrame, profile: DataFrame) -> DataFrame:
    """``Σ r · W(a, b)`` with ``W`` the co-occurrence of the whole log,
    restricted to candidates reached from a profile artist.

    ``W`` is never materialised. ``W(a, b)`` sums ``floor((x + y) / 2)`` over the
    listeners' row pairs, which is ``(x >> 1) + (y >> 1) + (x & y & 1)``. So three
    sums over a listener's profile artists, weighted by the profile, say all that
    is needed of them: of the weights, of the halves ``x >> 1`` and of the parities
    ``x & 1``. The join has one row for each listener on its left, and only for
    those who rated a profile artist.
    """
    cells = rating_cells(dealt_out(counted_ratings(ratings).select("user_id", "artist_id", "rating"), "user_id"))
    weight, x, y = F.col("copies") * F.col("profile_weight"), F.col("rating"), F.col("rating_b")
    left = (cells.join(profile_weights(profile), "artist_id").groupBy("user_id").agg(
        F.sum(weight).alias("weights"), F.sum(weight * F.shiftright(x, 1)).alias("halves"),
        F.sum(weight * x.bitwiseAND(F.lit(1))).alias("parities")))
    right = cells.select("user_id", F.col("artist_id").alias("item_b"), x.alias("rating_b"),
                         F.col("copies").alias("copies_b"))
    term = F.col("copies_b") * (F.col("halves") + F.col("weights") * F.shiftright(y, 1)
                                + F.col("parities") * y.bitwiseAND(F.lit(1)))
    return (left.join(right, "user_id").groupBy(F.col("item_b").alias("artist_id"))
            .agg(F.sum(term).alias("score")))


def best_first(scores: DataFrame, n: int, key: str = "artist_id") -> DataFrame:
    """The ``n`` best candidates, ties to the smaller id, ranked from 1."""
    return top_n(scores, [F.col("score").desc(), F.col(key).asc()], n).select("rank", key, "score")


def best_first_per_user(scores: DataFrame, n: int, key: str = "artist_id",
                        tolerance: float | None = None) -> DataFrame:
    """Each listener's ``n`` best candidates, ranked from 1, ties to the smaller
    id. Scores at most ``tolerance`` apart are tied too."""
    if tolerance is None:
        best = top_n_per_group(scores, "user_id", [F.col("score").desc(), F.col(key).asc()], n)
    else:
        best = top_n_near_ties(scores, "user_id", "score", key, n, tolerance)
    return best.select("user_id", "rank", key, "score")


def explain_scores(listed: DataFrame, cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """``listed(user_id, artist_id, ...)`` with ``reasons``: what each artist that
    the listener rated adds to the score of the listed one, largest first.

    Only cells between a listener's own artists and their few listed ones are
    looked up, so nothing is scored again. Artists that add nothing are left out.
    """
    weights = profile_weights(profiles, by_user=True).select("user_id", F.col("artist_id").alias("item_a"), "profile_weight")
    asked = listed.select("user_id", F.col("artist_id").alias("item_b")).join(weights, "user_id")
    parts = (asked.join(cells.select("item_a", "item_b", "weight"), ["item_a", "item_b"])
             .groupBy("user_id", "item_a", "item_b").agg(F.sum(F.col("profile_weight") * F.col("weight")).alias("contribution"))
             .where("contribution <> 0"))
    order = F.struct((-F.col("contribution")).alias("least"), F.col("item_a").alias("artist_id"), "contribution")
    reasons = parts.groupBy("user_id", F.col("item_b").alias("artist_id")).agg(F.array_sort(F.collect_list(order)).alias("reasons"))
    return listed.join(reasons, ["user_id", "artist_id"], "left").withColumn("reasons", F.transform(
        F.coalesce("reasons", F.array().cast(reasons.schema["reasons"].dataType)),
        lambda r: F.struct(r.artist_id.alias("artist_id"), r.contribution.alias("contribution"))))
