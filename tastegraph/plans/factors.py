"""A compact model beside the artist-pair matrices: a short vector for every
listener and artist, whose products approximate the ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import ratings as rt
from tastegraph.operators.ranking import dense_index, stable
from tastegraph.plans.rating_log import load_ratings


def factorise(current: DataFrame, length: int, steps: int = 10, decay: float = 0.02) -> DataFrame:
    """``(side, id, factors)`` from current ratings, by alternating least squares.

    The solver takes 32-bit numbers, so listeners and artists are numbered
    first; there may be two billion of each.
    """
    users = stable(dense_index(current.select("user_id").distinct(), [F.col("user_id")], "user"))
    items = stable(dense_index(current.select("artist_id").distinct(), [F.col("artist_id")], "item"))
    rows = stable(current.join(users, "user_id").join(items, "artist_id").select(
        F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"),
        F.col("rating").cast("float").alias("rating")))
    model = ALS(rank=length, maxIter=steps, regParam=decay, userCol="user", itemCol="item",
                ratingCol="rating", seed=1).fit(rows)

    def named(side: str, factors: DataFrame, ids: DataFrame, id_col: str, number: str) -> DataFrame:
        return factors.join(ids, factors["id"] == ids[number]).select(
            F.lit(side).alias("side"), F.col(id_col).alias("id"), F.col("features").cast("array<double>").alias("factors"))

    return named("user", model.userFactors, users, "user_id", "user").unionByName(
        named("artist", model.itemFactors, items, "artist_id", "item"))


def factorise_ratings(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """A vector of ``length`` numbers for every listener and artist with a
    rating in range."""
    usable = load_ratings(spark, data_dir).where(F.col("rating").between(rt.RATING_MIN, rt.RATING_MAX))
    return factorise(rt.current_ratings(usable), length)
