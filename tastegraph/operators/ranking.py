"""Distributed dense numbering and ranking.

A global ``row_number()`` without a partition pulls every row into one task.
``dense_index`` numbers rows in a total order without that: it range-partitions
and sorts the rows, tags each with its partition and position, writes that
once to the checkpoint folder (so the tags are stable if a task is retried),
and adds to each position the running total of the smaller partitions' sizes.
Only one row per partition ever meets in a single task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# monotonically_increasing_id() keeps the record number in the low 33 bits.
_RECORD_BITS = 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder named by the session, set if only
    ``spark.checkpoint.dir`` carries it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "jobs cut lineage there so they survive lost executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stable(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back.

    Later reads see the same rows (no recomputation, so nondeterministic tags
    stay fixed) and a lost executor cannot force a recomputation from the
    source. Unlike ``checkpoint()``, the Parquet copy keeps size statistics,
    so joins on it can still be planned as broadcasts.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def dense_index(df: DataFrame, order: list[Column], index_col: str = "index",
                start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, …`` in the total order ``order``.

    ``order`` must be a total order over the rows (end it with a unique key)
    for the numbering to be reproducible.
    """
    cols = df.columns
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = stable(ordered.select(
        *cols, F.spark_partition_id().alias("__pid"),
        F.monotonically_increasing_id().alias("__mid")))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0))
                           .alias("__offset"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), _RECORD_BITS)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .select(*cols, (F.col("__offset") + local + F.lit(start)).alias(index_col)))


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` is planned as a distributed partial top-K, so only
    ``n`` rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("bigint"))


def top_n_per_group(df: DataFrame, group: str, order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group, ranked from 1.

    ``row_number() <= n`` becomes a window group limit, applied before the
    shuffle as well as after it.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(rank_col) <= n)


def top_n_near_ties(df: DataFrame, group: str, score: str, key: str, n: int, tolerance: float,
                    rank_col: str = "rank") -> DataFrame:
    """The ``n`` rows of every group with the highest ``score``, ranked from 1,
    where scores that are almost equal count as tied and go by the smaller ``key``.

    In score order, a new tie starts where the distance to the score before
    exceeds ``tolerance``. So no border can part two scores that are close.
    """
    # Before the shuffle, each task drops rows beyond n + 1 coarse steps of its
    # scores. Only a tie of a billion different scores could reach further.
    step = F.floor(F.col(score) / (tolerance * (1 << 30)))
    steps = Window.partitionBy(group).orderBy(step.desc())
    high = df.withColumn("__step", F.dense_rank().over(steps)).where(F.col("__step") <= n + 1)
    by_score = Window.partitionBy(group).orderBy(F.col(score).desc())
    far = F.coalesce(F.lag(score).over(by_score) - F.col(score) > tolerance, F.lit(True))
    ties = (high.withColumn("__first", F.when(far, F.row_number().over(by_score)))
            .withColumn("__tie", F.max("__first").over(by_score)).where(F.col("__tie") <= n))
    return top_n_per_group(ties, group, [F.col("__tie"), F.col(key)], n, rank_col).drop("__step", "__first", "__tie")
