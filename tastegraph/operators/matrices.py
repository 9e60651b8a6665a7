"""Sparse rating matrices and the rating-weighted co-occurrence matrix.

The canonical form is a flat coordinate table. Vector rows (one array per
listener or artist) are views for exchange and inspection; the similarity and
recommendation paths never build them.

Co-occurrence: for every listener and every ordered pair ``(i, j)`` of that
listener's counted rows (a row paired with itself included),
``W(artist_i, artist_j) += floor((rating_i + rating_j) / 2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions import floor_half_sum
from tastegraph.operators.pairs import in_id_order, item_pairs
from tastegraph.operators.ratings import counted_ratings
from tastegraph.operators.skew import dealt_out, hot_keys, salted_join


def user_vectors(ratings: DataFrame) -> DataFrame:
    """One row per listener: the sorted multiset of ``(artist_id, rating)``."""
    cells = counted_ratings(ratings)
    return cells.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("artist_id", "rating"))).alias("entries"))


def item_vectors(ratings: DataFrame) -> DataFrame:
    """One row per artist: the sorted multiset of ``(user_id, rating)``.

    A popular artist's row holds all of its cells by definition; the partial
    aggregation still builds it from per-task pieces.
    """
    cells = counted_ratings(ratings)
    return cells.groupBy("artist_id").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("entries"))


def explode_vectors(vectors: DataFrame, key: str) -> DataFrame:
    """Turn vector rows back into one coordinate row per cell."""
    return vectors.select(key, F.inline("entries"))


def item_rating_maps(current: DataFrame) -> DataFrame:
    """One map per artist from listener to current rating.

    ``current`` must already hold one row per (user_id, artist_id), as
    ``current_ratings`` gives, so no map key repeats.
    """
    return current.groupBy("artist_id").agg(
        F.map_from_entries(F.collect_list(F.struct("user_id", "rating"))).alias("ratings"))


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Counted rows folded to ``(user_id, artist_id, rating, copies)``.

    Repeated rows become a multiplicity, so the self-join pairs distinct cells
    and weights each pair by ``copies_i * copies_j`` instead of pairing every
    copy.
    """
    return (counted_ratings(ratings)
            .groupBy("user_id", "artist_id", "rating")
            .agg(F.count(F.lit(1)).alias("copies")))


def ordered_item_pairs(ratings: DataFrame) -> DataFrame:
    """All ``n²`` ordered pairs of each listener's counted rows, as a multiset."""
    cells = counted_ratings(ratings).select("user_id", "artist_id", "rating")
    left = cells.select("user_id", F.col("artist_id").alias("item_a"),
                        F.col("rating").alias("rating_a"))
    right = cells.select("user_id", F.col("artist_id").alias("item_b"),
                         F.col("rating").alias("rating_b"))
    pairs = salted_join(left, right, "user_id", hot=hot_keys(cells, "user_id"))
    return pairs.select("user_id", "item_a", "item_b", "rating_a", "rating_b")


def pair_weights(pairs: DataFrame) -> DataFrame:
    """``W(a, b)`` for ``a <= b`` from the ``item_pairs`` of rating cells."""
    term = (F.col("times") * F.col("copies_a") * F.col("copies_b")
            * floor_half_sum(F.col("rating_a"), F.col("rating_b")))
    return in_id_order(pairs.groupBy("item_a", "item_b").agg(F.sum(term).alias("weight")))


def cooccurrence_triangle(ratings: DataFrame) -> DataFrame:
    """``W(a, b)`` for ``a <= b`` (numeric), diagonal included.

    Only one triangle of each listener's pairs is formed; the diagonal keeps
    every ordered combination of the listener's ratings of the artist.
    """
    # Rows per listener bound cells per listener; counting them needs no
    # second pass of the cell aggregate.
    # Dealt by listener, the cells and then the vectors come from one shuffle.
    rows = counted_ratings(ratings).select("user_id", "artist_id", "rating")
    return pair_weights(item_pairs(rating_cells(dealt_out(rows, "user_id")), ["rating", "copies"], with_self=True,
                                   source=rows))


def mirror_triangle(triangle: DataFrame, value: str) -> DataFrame:
    """Expand an upper triangle to both directions without a shuffle."""
    a, b, v = F.col("item_a"), F.col("item_b"), F.col(value)
    both = F.when(a < b, F.array(F.struct(a.alias("item_a"), b.alias("item_b"), v.alias(value)),
                                 F.struct(b.alias("item_a"), a.alias("item_b"), v.alias(value))))
    one = F.array(F.struct(a.alias("item_a"), b.alias("item_b"), v.alias(value)))
    return triangle.select(F.inline(F.coalesce(both, one)))


def cooccurrence(ratings: DataFrame) -> DataFrame:
    """The full co-occurrence matrix, both directions and the diagonal."""
    return mirror_triangle(cooccurrence_triangle(ratings), "weight")


def matrix_rows(matrix: DataFrame, value: str) -> DataFrame:
    """Gather a coordinate matrix into one row per ``item_a``, cells by ``item_b``."""
    return matrix.groupBy("item_a").agg(
        F.sort_array(F.collect_list(F.struct("item_b", value))).alias("entries"))


def common_raters(ratings: DataFrame) -> DataFrame:
    """Listeners shared by each artist pair ``a <= b`` (diagonal included)."""
    rows = counted_ratings(ratings).select("user_id", "artist_id")
    pairs = item_pairs(dealt_out(rows, "user_id").distinct(), [], with_self=True, source=rows)
    return (in_id_order(pairs.groupBy("item_a", "item_b")
                        .agg(F.sort_array(F.collect_list("user_id")).alias("users")))
            .select("item_a", "item_b", "users", F.size("users").cast("bigint").alias("n")))


def pair_counts(ratings: DataFrame) -> DataFrame:
    """Catalogue size and the sizes of the full and half artist-pair grids."""
    n = F.count_distinct("artist_id")
    return (counted_ratings(ratings).agg(n.alias("n_items"))
            .select("n_items",
                    (F.col("n_items") * F.col("n_items")).alias("n_grid"),
                    (F.col("n_items") * (F.col("n_items") + 1) / 2).cast("bigint").alias("n_pairs")))


# log2 of the number of HyperLogLog buckets. The DataSketches sketches keep
# an exact list of hashed coupons while a group is small, so small audiences
# are counted exactly; with 2^14 buckets the standard error of large counts
# is about 0.8% (the bound asked of raters is 5%), with 2^16 about 0.4% (2%
# asked of the catalogue size).
RATERS_LG_K = 14
CATALOGUE_LG_K = 16


def approx_pair_counts(ratings: DataFrame, lg_k: int = CATALOGUE_LG_K) -> DataFrame:
    """``pair_counts`` from a HyperLogLog estimate of the catalogue size."""
    n = F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", lg_k)).cast("double")
    return (counted_ratings(ratings).agg(n.alias("n_items"))
            .select("n_items",
                    (F.col("n_items") * F.col("n_items")).alias("n_grid"),
                    (F.col("n_items") * (F.col("n_items") + 1) / 2).alias("n_pairs")))


def approx_raters_per_artist(ratings: DataFrame, lg_k: int = RATERS_LG_K) -> DataFrame:
    """HyperLogLog estimate of each artist's distinct raters.

    The per-artist sketches are built partially in every task and merged
    after the shuffle, so a popular artist costs one fixed-size sketch per
    task, never its list of raters.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")
    return counted_ratings(ratings).groupBy("artist_id").agg(est.alias("raters"))


# The share of listeners that pair audiences are estimated from.
LISTENER_SHARE = 0.25


def approx_corated_counts(ratings: DataFrame, share: float = LISTENER_SHARE) -> DataFrame:
    """``(item_a, item_b, n)``: the estimated number of listeners who rated
    both artists, for every pair ``a < b`` that a sampled listener rated.

    A hash of the listener's id picks the ``share`` of listeners whose pairs
    are counted and scaled up. A pair with ``m`` common listeners has a standard
    error of ``sqrt(m * (1 - share) / share)``, 1.7 times the root of ``m`` by
    default. So the error depends on the common audience alone, however popular
    one of the artists is.
    """
    steps = 1 << 20
    picked = F.pmod(F.xxhash64("user_id", F.lit("audience")), F.lit(steps)) < int(share * steps)
    raters = counted_ratings(ratings).where(picked).select("user_id", "artist_id").distinct()
    pairs = salted_join(raters.withColumnRenamed("artist_id", "item_a"),
                        raters.withColumnRenamed("artist_id", "item_b"), "user_id",
                        condition=F.col("item_a") < F.col("item_b"),
                        hot=hot_keys(counted_ratings(ratings).where(picked), "user_id"))
    return pairs.groupBy("item_a", "item_b").agg(
        F.round(F.count(F.lit(1)) / share).cast("bigint").alias("n"))
