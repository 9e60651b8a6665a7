"""Jobs over the rating log: validation, de-duplication, matrices and
co-occurrence.

Each job takes a session and the folder holding the Parquet tables and
returns its result as a lazy DataFrame. Jobs that also store outputs write
them under a fresh run folder (see ``tastegraph.session``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import matrices, ratings as rt
from tastegraph.session import read_table, run_folder
from tastegraph.sinks.text import write_table


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").select("user_id", "artist_id", "rating",
                                                         "rated_at")


def latest_listeners(ratings: DataFrame) -> DataFrame:
    """Who made the latest rating of the log: the listeners that the profile
    jobs serve unless they are given others."""
    latest = ratings.agg(F.max("rated_at").alias("rated_at"))
    return ratings.join(F.broadcast(latest), "rated_at", "left_semi").select("user_id").distinct()


def chosen_listeners(ratings: DataFrame, user_ids: Iterable[int] | None) -> Iterable[int] | DataFrame:
    """The listeners ``user_ids``, who may be none at all, or the default ones."""
    return latest_listeners(ratings) if user_ids is None else user_ids


def validate_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Tag every rating-log row with the reason it is unusable (or null).

    Writes the usable rows to a clean ratings table and the others, with
    their reason, to a quarantine table.
    """
    tagged = rt.validate_ratings(load_ratings(spark, data_dir))
    out = run_folder(spark, "validate_ratings", output)
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_table(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return tagged


def deduplicate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per listener and artist; the latest one wins."""
    return rt.current_ratings(load_ratings(spark, data_dir))


def user_profile(spark: SparkSession, data_dir: str,
                 user_ids: Iterable[int] | None = None) -> DataFrame:
    """The pooled profile (artist, rating) of the listeners ``user_ids``; by
    default of those who made the latest rating."""
    ratings = load_ratings(spark, data_dir)
    return rt.user_profile(ratings, chosen_listeners(ratings, user_ids))


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listener-by-artist matrix, one row per listener."""
    return matrices.user_vectors(load_ratings(spark, data_dir))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist-by-listener matrix, one row per artist."""
    return matrices.item_vectors(load_ratings(spark, data_dir))


def item_rating_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, a map from listener to current rating."""
    return matrices.item_rating_maps(rt.current_ratings(load_ratings(spark, data_dir)))


def ordered_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of one listener's counted ratings."""
    return matrices.ordered_item_pairs(load_ratings(spark, data_dir))


def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating-weighted co-occurrence matrix over the whole log."""
    return matrices.cooccurrence(load_ratings(spark, data_dir))


def cooccurrence_upper_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One triangle (``a <= b``) of the co-occurrence matrix."""
    return matrices.cooccurrence_triangle(load_ratings(spark, data_dir))


def cooccurrence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The co-occurrence matrix gathered into one row per artist."""
    return matrices.matrix_rows(matrices.cooccurrence(load_ratings(spark, data_dir)), "weight")


def common_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared listeners of every artist pair with a common audience."""
    return matrices.common_raters(load_ratings(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue size and the sizes of the full and half pair grids."""
    return matrices.pair_counts(load_ratings(spark, data_dir))


def approx_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of ``pair_counts``."""
    return matrices.approx_pair_counts(load_ratings(spark, data_dir))


def approx_raters_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of each artist's distinct raters."""
    return matrices.approx_raters_per_artist(load_ratings(spark, data_dir))


def approx_corated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate of every artist pair's shared audience from a sample of the
    listeners."""
    return matrices.approx_corated_counts(load_ratings(spark, data_dir))
