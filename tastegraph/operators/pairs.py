"""The artist pairs of every listener, dealt out so that sums over a pair need
no further shuffle.

A listener with ``n`` ratings has about ``n² / 2`` pairs, far more data than the
ratings. So pairs are never shuffled one by one: each rating travels once,
with the listener's other artists beside it as arrays, to the partition of its
artist. There the pairs are formed and can be grouped at once. Of two
artists, the one with more listeners goes into the arrays, which keeps
popular artists from filling a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.operators.skew import BLOCK_ROWS, hot_keys, salted_join

# About so many pairs are grouped in one task.
PAIRS_PER_PARTITION = 1_000_000
# An artist is popular with more than this share of all ratings.
POPULAR_SHARE = 1 / 20_000


def _whole_type(low: int | None, high: int | None) -> str:
    """The smallest whole-number type that holds both ends."""
    return next(name for name, bits in (("tinyint", 7), ("smallint", 15), ("int", 31), ("bigint", 63))
                if -(1 << bits) <= (low or 0) and (high or 0) < 1 << bits)


def item_pairs(cells: DataFrame, values: list[str], with_self: bool = False, wanted: str | None = None,
               source: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(user_id, item_a, item_b, times)`` and each of ``values`` as ``…_a`` and
    ``…_b``: every unordered pair of a listener's ``cells``, which are distinct.

    The order of the two artists is free, but the same for all listeners; see
    ``in_id_order``. Grouping by ``item_a, item_b`` needs no shuffle.
    ``with_self`` adds the pairs of one artist, a cell with itself included;
    ``times`` is 2 where such a pair stands for both orders. With ``wanted``, the
    name of a boolean that is one of an artist's or listener's cell, only pairs
    with such a cell are formed. ``source`` has the rows of ``cells`` or more of
    them, and is cheaper to count.
    """
    source = cells if source is None else source
    whole = [c for c in ["artist_id", *values] if c in source.columns and dict(source.dtypes)[c] == "bigint"]
    listeners = source.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    size = listeners.agg(F.sum(F.col("n").cast("double") * F.col("n") / 2).alias("pairs"), F.sum("n").alias("rows"),
                         F.max("n").alias("most")).first()
    ends = source.agg(F.count(F.lit(1)), *(end(c).alias(f"{name}_{c}") for c in whole
                                           for name, end in (("low", F.min), ("high", F.max)))).first()
    kinds = dict(cells.dtypes) | {c: _whole_type(ends[f"low_{c}"], ends[f"high_{c}"]) for c in whole}
    popular = (source.groupBy("artist_id").agg(F.count(F.lit(1)).alias("raters"))
               .where(F.col("raters") > max(100, int((size["rows"] or 0) * POPULAR_SHARE))))
    # A pair's later cell is the one of the more popular artist, wanted or not.
    order = F.struct(F.coalesce("raters", F.lit(0)).alias("raters"), "artist_id", *values,
                     (F.col(wanted) if wanted else F.lit(True)).alias("wanted"))
    placed = (cells.where("user_id is not null and artist_id is not null")
              .join(F.broadcast(popular), "artist_id", "left").select("user_id", order.alias("cell")))
    hot = hot_keys(source, "user_id", block_rows) if (size["most"] or 0) > block_rows else None
    few = placed if hot is None else placed.join(hot, "user_id", "left_anti")
    columns = ["artist_id", *values]

    def arrays(cells_of: Column) -> list[Column]:
        return [cells_of[c].cast(f"array<{kinds[c]}>").alias(f"{c}_b") for c in columns]

    if wanted:
        up_to = Window.partitionBy("user_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        few = few.withColumn("cell", F.col("cell").withField("met", F.sum(F.col("cell.wanted").cast("int")).over(up_to)))
    vectors = few.groupBy("user_id").agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    # The arrays are made once for a listener, before the cells are listed.
    chosen = [c.alias(f"{name}_w") for c, name in zip(arrays(F.filter("cells", lambda c: c["wanted"])), columns)] if wanted else []
    rows = vectors.select("user_id", "cells", *arrays(F.col("cells")), *chosen).select("*", F.posexplode("cells").alias("place", "cell"))
    start = F.col("place") + (0 if with_self else 1)

    def later_cells(c: str) -> Column:
        rest = F.slice(f"{c}_b", start + 1, F.size(f"{c}_b"))
        # A cell that isn't wanted meets only the wanted ones after it.
        return F.when(F.col("cell.wanted"), rest).otherwise(
            F.slice(f"{c}_w", F.col("cell.met").cast("int") + 1, F.size(f"{c}_w"))) if wanted else rest

    rows = rows.select("user_id", F.col("cell").dropFields("met").alias("cell") if wanted else "cell",
                       (F.lit(with_self) & F.col("cell.wanted")).alias("itself"),
                       *(later_cells(c).alias(f"{c}_b") for c in columns)).where(F.size("artist_id_b") > 0)
    if hot is not None:
        many = placed.join(hot.select("user_id"), "user_id", "left_semi")
        later = F.col("cell") <= F.col("other") if with_self else F.col("cell") < F.col("other")
        met = salted_join(many, many.withColumnRenamed("cell", "other"), "user_id", later & (F.col("cell.wanted") | F.col("other.wanted")), block_rows, hot)
        rows = rows.unionByName(met.select("user_id", "cell", (F.col("cell") == F.col("other")).alias("itself"),
                                           *arrays(F.array("other"))))
    dealt = rows.select("user_id", "itself", F.col("cell.artist_id").alias("item_a"),
                        *(F.col(f"cell.{v}").alias(f"{v}_a") for v in values), *(f"{c}_b" for c in columns)).repartition(
        max(1, int((size["pairs"] or 0) / PAIRS_PER_PARTITION)), "item_a")
    pairs = dealt.select("*", F.posexplode("artist_id_b").alias("at", "item"))
    twice = (F.col("item_a") == F.col("item")) & ~(F.col("itself") & (F.col("at") == 0))
    pairs = pairs.select("user_id", "item_a", F.col("item").cast("bigint").alias("item_b"), *(f"{v}_a" for v in values),
                         *(F.col(f"{v}_b")[F.col("at")].cast(dict(cells.dtypes)[v]).alias(f"{v}_b") for v in values),
                         F.when(twice, 2).otherwise(1).alias("times"))
    return pairs if with_self else pairs.where("item_a <> item_b")


def in_id_order(pairs: DataFrame, *sides: tuple[str, str]) -> DataFrame:
    """``pairs`` with ``item_a <= item_b``; the columns of ``sides``, which
    belong to the first and to the second artist, change places with them."""
    ahead, swapped = F.col("item_a") <= F.col("item_b"), {}
    for a, b in (("item_a", "item_b"), *sides):
        swapped |= {a: F.when(ahead, F.col(a)).otherwise(F.col(b)), b: F.when(ahead, F.col(b)).otherwise(F.col(a))}
    return pairs.select(*(swapped[c].alias(c) if c in swapped else F.col(c) for c in pairs.columns))
