"""Partitions of a steady size, and equi-joins on a key that may be heavily skewed.

Co-occurrence and co-rating join a listener's cells with themselves, so a
listener who rated a large share of the catalogue makes a quadratic number of
pairs under one join key. ``salted_join`` cuts the rows of such keys into
blocks on both sides and joins every pair of blocks by itself. However large a
key is, no join key then has more than about ``BLOCK_ROWS`` rows on either
side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ranking import stable

# Rows of one key that are kept together.
BLOCK_ROWS = 5_000
# About so many rows are grouped in one task.
PARTITION_ROWS = 500_000


def dealt_out(df: DataFrame, *keys: str, partition_rows: int | None = None) -> DataFrame:
    """``df`` dealt out by ``keys``, so that grouping by them needs no further
    shuffle. A large table gets more partitions than the session's number, which
    keeps the memory of one task from growing with the table."""
    needed = -(-df.count() // (partition_rows or PARTITION_ROWS))
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


def hot_keys(df: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Keys with more than ``block_rows`` rows and how many blocks they fill.

    The list is written once, so the planner knows its size and broadcasts it
    only if it is small.
    """
    rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return stable(rows.where(F.col("__rows") > block_rows)
                  .select(key, F.ceil(F.col("__rows") / block_rows).cast("int").alias("__blocks")))


def block_pairs(left: DataFrame, right: DataFrame, key: str, block_rows: int = BLOCK_ROWS,
                hot: DataFrame | None = None) -> tuple[DataFrame, DataFrame] | None:
    """Both sides with the blocks ``__i`` (of the left) and ``__j`` (of the
    right) in which their rows meet; None if no key is hot.

    A row lies in one block of its own side, given by a hash of the row, and is
    copied to each block of the other side.
    """
    if hot is not None:
        sizes = hot.select(key, F.col("__blocks").alias("__left"), F.col("__blocks").alias("__right"))
    else:
        one = F.lit(1)
        sizes = (hot_keys(left, key, block_rows).select(key, F.col("__blocks").alias("__left"), one.alias("__right"))
                 .unionByName(hot_keys(right, key, block_rows)
                              .select(key, one.alias("__left"), F.col("__blocks").alias("__right"))))
    if sizes.isEmpty():
        return None
    if hot is None:
        sizes = sizes.groupBy(key).agg(F.max("__left").alias("__left"), F.max("__right").alias("__right"))

    def dealt(side: DataFrame, own: str, own_block: str, other: str, other_block: str) -> DataFrame:
        row = F.xxhash64(*(c for c in side.columns if c != key))
        return side.join(sizes, key, "left").select(
            *side.columns, F.pmod(row, F.coalesce(own, F.lit(1))).cast("int").alias(own_block),
            F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(other_block))

    return dealt(left, "__left", "__i", "__right", "__j"), dealt(right, "__right", "__j", "__left", "__i")


def salted_join(left: DataFrame, right: DataFrame, key: str, condition: Column | None = None,
                block_rows: int = BLOCK_ROWS, hot: DataFrame | None = None) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``key``, cutting hot keys into blocks.

    The sides have no column in common but ``key``, which the result has once.
    ``condition`` is an extra predicate over the columns of both. When a table
    is joined with itself, ``hot`` gives its ``hot_keys``; otherwise the rows
    of both sides are counted. Without hot keys, this is a plain join.
    """
    blocks = block_pairs(left, right, key, block_rows, hot)
    if blocks is None:
        joined = left.join(right, key)
    else:
        joined = blocks[0].join(blocks[1], [key, "__i", "__j"]).drop("__i", "__j")
    return joined if condition is None else joined.where(condition)
