"""Recommendation jobs.

Two models feed them: the co-occurrence matrix (computed from the rating log,
or read from stored matrix lines) and Pearson similarity (computed from the
rating log). Profiles are either a listener set of the rating log, pooled into
one profile, or the listeners of the profiles table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import matrices, ratings as rt, recommend as rec, similarity as sim
from tastegraph.operators.bounded_search import top_n_by_bounds, top_n_by_similarity
from tastegraph.operators.pairs import item_pairs
from tastegraph.operators.ranking import stable
from tastegraph.operators.skew import dealt_out
from tastegraph.plans.rating_log import chosen_listeners, load_ratings
from tastegraph.session import read_table, run_folder
from tastegraph.sinks.text import write_lines
from tastegraph.sources.vector_lines import latest_matrix_cells

TOP_N = 10
# Similarity-weighted scores at most this far apart count as tied.
SCORE_TIE = 1e-9


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles").select("user_id", "artist_id", "rating")


def load_model_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_matrix_cells(read_table(spark, data_dir, "matrix_lines"))


# -- co-occurrence computed from the rating log ------------------------------

def ratings_recommendations(ratings: DataFrame, listeners) -> DataFrame:
    """Unrated candidates of the pooled profile of ``listeners``, scored by
    co-occurrence over the whole log (no ranking)."""
    profile = rt.user_profile(ratings, listeners)
    scores = rec.cooccurrence_scores(ratings, profile)
    return rec.exclude_rated(scores, profile)


def recommend_from_ratings(spark: SparkSession, data_dir: str,
                           user_ids: Iterable[int] | None = None) -> DataFrame:
    """Raw rating log to ranked recommendations for the listeners ``user_ids``
    in one job; by default for those who made the latest rating."""
    ratings = load_ratings(spark, data_dir)
    return rec.rank_ascending(ratings_recommendations(ratings, chosen_listeners(ratings, user_ids)))


def top_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N,
                        user_ids: Iterable[int] | None = None) -> DataFrame:
    """The ``n`` best co-occurrence recommendations for the listeners
    ``user_ids``; by default for those who made the latest rating."""
    ratings = load_ratings(spark, data_dir)
    return rec.best_first(ratings_recommendations(ratings, chosen_listeners(ratings, user_ids)), n)


def top_n_from_ratings(ratings: DataFrame, n: int, listeners: DataFrame | None = None) -> DataFrame:
    """The ``n`` best unrated artists of each listener, or of the ``listeners``
    given, by co-occurrence over all ``ratings``.

    ``W`` is materialised once (it is catalogue-sized) and checkpointed. Nearly
    all artists share some listener, so most candidates of a listener can't enter
    the list; the search leaves out blocks of them.
    """
    cells = stable(matrices.cooccurrence(ratings))
    profiles = rt.counted_ratings(ratings).select("user_id", "artist_id", "rating")
    if listeners is not None:
        profiles = rt.in_listener_set(profiles, listeners)
    return top_n_by_bounds(cells, profiles, n, distinct=True)


def top_n_all_users(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Ten unrated artists for every listener of the log, by co-occurrence."""
    return top_n_from_ratings(load_ratings(spark, data_dir), n)


# -- Pearson similarity computed from the rating log -------------------------

def similarity_cells(ratings: DataFrame, profile: DataFrame) -> DataFrame:
    """``(item_a, item_b, similarity)`` of the profile's artists and their
    co-rated partners.

    A listener's cells of profile artists meet all of their cells, so a small
    profile costs few pairs. A pair of two profile artists is formed once, and
    its similarity is mirrored.
    """
    rows = rt.counted_ratings(ratings)
    cur = rt.current_ratings(dealt_out(rows, "user_id"))
    artists = profile.select("artist_id").distinct()
    flagged = (cur.join(artists.withColumn("in_profile", F.lit(True)), "artist_id", "left")
               .select("user_id", "artist_id", "rating",
                       F.coalesce("in_profile", F.lit(False)).alias("in_profile")))
    pairs = item_pairs(flagged, ["rating"], wanted="in_profile", source=rows)
    sums = sim.pair_sums(pairs, sim.product_type(rows))
    sims = matrices.mirror_triangle(sim.similarity_from_sums(sums), "similarity")
    return stable(sims.join(artists.select(F.col("artist_id").alias("item_a")), "item_a", "left_semi"))


def similarity_lists(ratings: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Each profiled listener's ``n`` best unrated artists by ``Σ r · s(a, b)`` over
    their profile rows, for co-rated partners ``b``."""
    return top_n_by_similarity(similarity_cells(ratings, profiles), profiles, n, SCORE_TIE)


def recommend_by_similarity(spark: SparkSession, data_dir: str,
                            user_ids: Iterable[int] | None = None) -> DataFrame:
    """Unrated artists for the listeners ``user_ids``, weighted by Pearson
    similarity; by default for those who made the latest rating."""
    ratings = load_ratings(spark, data_dir)
    profile = rt.user_profile(ratings, chosen_listeners(ratings, user_ids))
    return rec.recommend_from_cells(similarity_cells(ratings, profile), profile, value="similarity").select("artist_id", "score")


def similarity_top_n_per_user(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Ten unrated artists for every profiled listener, by Pearson similarity."""
    ratings = load_ratings(spark, data_dir)
    profiles = rt.profile_rows(load_profiles(spark, data_dir))
    return similarity_lists(ratings, profiles, n)


# -- stored co-occurrence model (matrix lines) --------------------------------
# These jobs pool the profiles of the listeners ``user_ids``, by default all.

def profile_matrix_rows(spark: SparkSession, data_dir: str,
                        user_ids: Iterable[int] | None = None) -> DataFrame:
    """The stored model's cells of the artists the pooled profile rated."""
    profile = rt.profile_rows(load_profiles(spark, data_dir), user_ids)
    return rec.profile_matrix_rows(load_model_cells(spark, data_dir), profile).select(
        "item_a", "position", "item_b", "weight")


def score_contributions(spark: SparkSession, data_dir: str,
                        user_ids: Iterable[int] | None = None) -> DataFrame:
    """``rating × weight`` for every profile row and model cell of its artist."""
    profile = rt.profile_rows(load_profiles(spark, data_dir), user_ids)
    return rec.score_contributions(load_model_cells(spark, data_dir), profile)


def candidate_scores(spark: SparkSession, data_dir: str,
                     user_ids: Iterable[int] | None = None) -> DataFrame:
    """Summed contributions per candidate, profile artists included."""
    profile = rt.profile_rows(load_profiles(spark, data_dir), user_ids)
    return rec.candidate_scores(load_model_cells(spark, data_dir), profile)


def recommend_from_matrix_file(spark: SparkSession, data_dir: str, output: str | None = None,
                               user_ids: Iterable[int] | None = None) -> DataFrame:
    """Score unrated artists for the pooled profile against the stored model;
    writes one ``artist⇥score`` line per artist, lowest score first."""
    profile = rt.profile_rows(load_profiles(spark, data_dir), user_ids)
    ranked = rec.rank_ascending(rec.recommend_from_cells(load_model_cells(spark, data_dir),
                                                         profile))
    out = run_folder(spark, "recommend_from_matrix_file", output)
    write_lines(ranked, f"{out}/recommendations",
                F.concat_ws("\t", F.col("artist_id").cast("string"), F.col("score").cast("string")),
                order=[F.col("position")])
    return ranked.select("artist_id", "score", "position")


def recommend_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profiled listener scored alone against the stored model."""
    profiles = rt.profile_rows(load_profiles(spark, data_dir))
    return rec.recommend_per_user(load_model_cells(spark, data_dir), profiles).select(
        "user_id", "artist_id", "score")


def top_recommendations_per_user(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Each profiled listener's ``n`` best recommendations from the stored model."""
    return rec.best_first_per_user(recommend_per_user(spark, data_dir), n)


def with_names(df: DataFrame, artists: DataFrame, key: str = "artist_id") -> DataFrame:
    """``df`` with the catalogue ``name`` of each artist, null if it has none."""
    return df.join(artists.select(F.col("artist_id").alias(key), "name"), key, "left")


def explain_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Each profiled listener's ``n`` best recommendations by name, and which of
    their own artists led to each, by how much."""
    artists, profiles = read_table(spark, data_dir, "artists"), rt.profile_rows(load_profiles(spark, data_dir))
    cells = stable(load_model_cells(spark, data_dir))
    listed = stable(rec.best_first_per_user(rec.recommend_per_user(cells, profiles), n))
    explained = rec.explain_scores(listed, cells, profiles)
    # Names are looked up for the reasons' artists alone and put back in order.
    reasons = with_names(explained.select("user_id", "rank", F.posexplode("reasons").alias("place", "reason"))
                         .select("user_id", "rank", "place", "reason.*"), artists)
    named = reasons.groupBy("user_id", "rank").agg(F.array_sort(F.collect_list(
        F.struct("place", "artist_id", "name", "contribution"))).alias("named"))
    dropped_place = F.transform("named", lambda r: F.struct(r["artist_id"].alias("artist_id"), r["name"].alias("name"),
                                                            r["contribution"].alias("contribution")))
    return (with_names(listed, artists).join(named, ["user_id", "rank"], "left").select(
        "user_id", "rank", "artist_id", "name", "score", F.coalesce(dropped_place, F.array().cast(
            "array<struct<artist_id:bigint,name:string,contribution:bigint>>")).alias("reasons")))
