"""Pearson similarity between artists over their co-raters.

Every statistic is computed from exact integer sums in one aggregate over the
co-rated pairs (``n, Σx, Σy, Σxy, Σx², Σy²``), so a zero variance is detected
exactly and no second pass over the pairs is needed for the means. Undefined
correlations (one co-rater, constant ratings) are 0, never null or NaN.

All operators here take *current* ratings: one row per (user_id, artist_id),
as ``current_ratings`` gives. Where they also take a ``source``, it has the same
rows or more of them, and is cheaper to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.functions import centred_moments, guarded_pearson
from tastegraph.operators.matrices import mirror_triangle
from tastegraph.operators.pairs import in_id_order, item_pairs
from tastegraph.operators.ranking import top_n_near_ties
from tastegraph.operators.skew import hot_keys, salted_join


def corated_item_pairs(current: DataFrame) -> DataFrame:
    """Each listener's unordered pairs of distinct artists ``a < b``."""
    cells = current.select("user_id", "artist_id", "rating")
    left = cells.select("user_id", F.col("artist_id").alias("item_a"),
                        F.col("rating").alias("rating_a"))
    right = cells.select("user_id", F.col("artist_id").alias("item_b"),
                         F.col("rating").alias("rating_b"))
    pairs = salted_join(left, right, "user_id",
                        condition=F.col("item_a") < F.col("item_b"),
                        hot=hot_keys(cells, "user_id"))
    return pairs.select("user_id", "item_a", "item_b", "rating_a", "rating_b")


def grouped_pairs(current: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """The pairs of ``corated_item_pairs``, dealt out for grouping. Which artist
    comes first is free; ``in_id_order`` puts the sums right."""
    return item_pairs(current.select("user_id", "artist_id", "rating"), ["rating"], source=source)


def product_type(current: DataFrame) -> str:
    """The type in which sums of rating products can't overflow: 64-bit numbers
    unless some rating is very large (a few billion), then slower decimals."""
    low, high, rows = current.agg(F.min("rating"), F.max("rating"), F.count(F.lit(1))).first()
    largest = max(abs(low or 0), abs(high or 0), 1)
    return "bigint" if largest ** 2 * rows < 1 << 63 else "decimal(38,0)"


def pair_sums(pairs: DataFrame, products: str = "bigint") -> DataFrame:
    """Integer sums per pair: ``n, sum_a, sum_b, sum_ab, sum_aa, sum_bb``.
    ``products`` is the type to multiply in, see ``product_type``."""
    x, y = F.col("rating_a").cast(products), F.col("rating_b").cast(products)
    return in_id_order(pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sum_a"), F.sum(y).alias("sum_b"),
        F.sum(x * y).alias("sum_ab"), F.sum(x * x).alias("sum_aa"),
        F.sum(y * y).alias("sum_bb")), ("sum_a", "sum_b"), ("sum_aa", "sum_bb"))


def pair_totals(pairs: DataFrame) -> DataFrame:
    """Co-rater count and both rating sums per co-rated pair."""
    return in_id_order(pairs.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating_a").alias("sum_a"),
        F.sum("rating_b").alias("sum_b")), ("sum_a", "sum_b"))


def pair_means(pairs: DataFrame) -> DataFrame:
    """Mean ratings of each pair over its co-raters only."""
    t = pair_totals(pairs)
    return t.select("item_a", "item_b",
                    (F.col("sum_a") / F.col("n")).alias("mean_a"),
                    (F.col("sum_b") / F.col("n")).alias("mean_b"))


def pair_deviations(pairs: DataFrame) -> DataFrame:
    """Centred products of every co-rater, using the pair's means.

    A window over the pair gives its means, so the pairs are formed and
    shuffled once.
    """
    pair = Window.partitionBy("item_a", "item_b")
    joined = pairs.withColumn("mean_a", F.avg("rating_a").over(pair)).withColumn(
        "mean_b", F.avg("rating_b").over(pair))
    dx = F.col("rating_a") - F.col("mean_a")
    dy = F.col("rating_b") - F.col("mean_b")
    return in_id_order(joined.select("user_id", "item_a", "item_b", (dx * dy).alias("dxy"),
                                     (dx * dx).alias("dxx"), (dy * dy).alias("dyy")), ("dxx", "dyy"))


def _scaled_moments(sums: DataFrame):
    return centred_moments(F.col("n"), F.col("sum_a"), F.col("sum_b"),
                           F.col("sum_ab"), F.col("sum_aa"), F.col("sum_bb"))


def pair_moments(pairs: DataFrame, products: str = "bigint") -> DataFrame:
    """``Sxy, Sxx, Syy`` per pair, as exact integers divided once by ``n``."""
    sums = pair_sums(pairs, products)
    c, vx, vy = _scaled_moments(sums)
    n = F.col("n").cast("double")
    return sums.select("item_a", "item_b", (c.cast("double") / n).alias("sxy"),
                       (vx.cast("double") / n).alias("sxx"),
                       (vy.cast("double") / n).alias("syy"))


def with_similarity(sums: DataFrame) -> DataFrame:
    """``pair_sums``-shaped rows with their guarded Pearson similarity."""
    return sums.withColumn("similarity", guarded_pearson(*_scaled_moments(sums)))


def similarity_from_sums(sums: DataFrame) -> DataFrame:
    """Guarded Pearson similarity from ``pair_sums``-shaped rows."""
    return with_similarity(sums).select("item_a", "item_b", "similarity")


def pearson_corated(current: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Pearson similarity of every co-rated pair ``a < b``."""
    products = product_type(current if source is None else source)
    return similarity_from_sums(pair_sums(grouped_pairs(current, source), products))


def mirrored_similarity(current: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Co-rated similarities in both directions, no diagonal."""
    return mirror_triangle(pearson_corated(current, source), "similarity")


def item_self_similarity(current: DataFrame, key: str = "artist_id") -> DataFrame:
    """The diagonal: 1 when an artist's ratings vary, else 0."""
    r = F.col("rating").cast("decimal(19,0)")
    sums = current.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(r).alias("sum_a"), F.sum(r * r).alias("sum_aa"))
    n, sx, sxx = (F.col(c).cast("decimal(38,0)") for c in ("n", "sum_a", "sum_aa"))
    var = n * sxx - sx * sx
    return sums.select(F.col(key).alias("item_a"), F.col(key).alias("item_b"),
                       F.when(var > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("similarity"))


def similarity_rows(current: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """One neighbour list per artist, both directions, sorted by ``item_b``."""
    sims = mirrored_similarity(current, source)
    return sims.groupBy("item_a").agg(
        F.sort_array(F.collect_list(F.struct("item_b", "similarity"))).alias("entries"))


# Similarities at most this far apart are tied, and the tie goes to the
# smaller partner id.
SIMILARITY_TIE = 1e-12


def item_neighbours_top_k(current: DataFrame, k: int = 20, source: DataFrame | None = None) -> DataFrame:
    """The ``k`` most similar co-rated partners of each artist, best first."""
    ranked = top_n_near_ties(mirrored_similarity(current, source), "item_a", "similarity", "item_b", k, SIMILARITY_TIE)
    return ranked.select("item_a", "rank", "item_b", "similarity")
