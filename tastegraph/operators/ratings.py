"""Row-level preparation of the rating log: validation, counting rules,
de-duplication and listener profiles.

The rating log is ``user_id, artist_id, rating, rated_at``. Operators downstream
agree on two views of it:

* counted rows: every row with a non-null artist and rating, repeats kept;
* current ratings: one row per (listener, artist), the latest ``rated_at``
  winning (null is earliest), ties going to the highest rating.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ratings are integers from 0 to 100; anything else (the 255 "never play
# again" code included) is out of range for a clean table.
RATING_MIN = 0
RATING_MAX = 100


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Tag every row with why it is unusable, or null when it is usable.

    The reasons are checked in order: ``null_artist``, ``null_rating``,
    ``out_of_range``. The row count equals the input's.
    """
    reason = (
        F.when(F.col("artist_id").isNull(), F.lit("null_artist"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when((F.col("rating") < RATING_MIN) | (F.col("rating") > RATING_MAX),
              F.lit("out_of_range"))
    )
    return ratings.select("user_id", "artist_id", "rating", "rated_at",
                          reason.alias("reason"))


def counted_ratings(ratings: DataFrame, item_col: str = "artist_id") -> DataFrame:
    """Rows that take part in the matrices: non-null item and rating."""
    return ratings.where(F.col(item_col).isNotNull() & F.col("rating").isNotNull())


# Packing of the "latest wins" order (has a time, time, rating) into one exact
# decimal(38,0): the time in microseconds, shifted to be positive (0 when
# absent), times 10^20, plus the rating shifted into [0, 2·10^19).
_TIME_SHIFT = 300_000_000_000_000_000
_RATING_SHIFT = "10000000000000000000"
_SLOT = "100000000000000000000"
_KEY = "decimal(38,0)"


def _dec(text: str) -> Column:
    return F.lit(text).cast(_KEY)


def latest_rating_key(rated_at: Column, rating: Column) -> Column:
    """An exact number that orders rows as "latest ``rated_at`` wins, null
    earliest, then the highest rating", so one ``max`` picks the winner.

    A single fixed-width key keeps the aggregate a hash aggregate (``max`` of
    a struct would force a sort-based one).
    """
    t = F.coalesce(F.unix_micros(rated_at) + F.lit(_TIME_SHIFT + 1), F.lit(0)).cast(_KEY)
    return t * _dec(_SLOT) + (rating.cast(_KEY) + _dec(_RATING_SHIFT))


def unpack_latest_key(key: Column) -> tuple[Column, Column]:
    """``(rating, rated_at)`` back from ``latest_rating_key``."""
    low = F.pmod(key, _dec(_SLOT))
    rating = (low - _dec(_RATING_SHIFT)).cast("bigint")
    t = ((key - low) / _dec(_SLOT)).cast("bigint")
    rated_at = F.when(t > 0, F.timestamp_micros(t - F.lit(_TIME_SHIFT + 1)))
    return rating, rated_at


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, artist_id): the latest ``rated_at`` wins.

    A null ``rated_at`` counts as earlier than any time; among rows tied on
    time the highest rating wins. One hash aggregate of ``max`` over a packed
    key: it partially aggregates before the shuffle and never sorts a group.
    """
    rated = counted_ratings(ratings)
    best = (rated.groupBy("user_id", "artist_id")
            .agg(F.max(latest_rating_key(F.col("rated_at"), F.col("rating"))).alias("k")))
    rating, rated_at = unpack_latest_key(F.col("k"))
    return best.select("user_id", "artist_id", rating.alias("rating"), rated_at.alias("rated_at"))


def listeners_frame(spark_or_df, user_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Normalise a listener set given as ids or as a frame with ``user_id``."""
    if isinstance(user_ids, DataFrame):
        return user_ids.select("user_id").distinct()
    spark = spark_or_df.sparkSession if isinstance(spark_or_df, DataFrame) else spark_or_df
    ids = sorted({int(u) for u in user_ids})
    return spark.createDataFrame([(u,) for u in ids], "user_id bigint")


def in_listener_set(df: DataFrame, user_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose ``user_id`` belongs to the set.

    A literal list becomes an ``isin`` filter, which reaches the Parquet scan
    as a pushed filter; a frame becomes a semi join.
    """
    if isinstance(user_ids, DataFrame):
        return df.join(user_ids.select("user_id").distinct(), "user_id", "left_semi")
    ids = sorted({int(u) for u in user_ids})
    return df.where(F.col("user_id").isin(ids))


def user_profile(ratings: DataFrame, user_ids: Iterable[int] | DataFrame) -> DataFrame:
    """The pooled profile of a listener set: counted rows, listener dropped.

    Rows of different listeners pool into one multiset of
    ``(artist_id, rating)``; repeats are kept.
    """
    return counted_ratings(in_listener_set(ratings, user_ids)).select("artist_id", "rating")


def profile_rows(profiles: DataFrame, user_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Profile rows with a rating, optionally restricted to a listener set."""
    rows = profiles if user_ids is None else in_listener_set(profiles, user_ids)
    return rows.where(F.col("rating").isNotNull() & F.col("artist_id").isNotNull())


def rating_split(ratings: DataFrame, cutoff: str | Column) -> tuple[DataFrame, DataFrame]:
    """Split the log at a time: (rows before it or undated, rows at or after it)."""
    cut = F.lit(cutoff).cast("timestamp") if isinstance(cutoff, str) else cutoff
    old = ratings.where(F.col("rated_at").isNull() | (F.col("rated_at") < cut))
    new = ratings.where(F.col("rated_at") >= cut)
    return old, new
