"""Exact duplicates: group by content hash, then compare the bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ranking import stable

# White space other than a single space. Leaving single spaces alone gives the
# same text as replacing every run, with far fewer replacements.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is
    empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_bits: int = 128) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for each row of
    ``docs``. Rows are equal if their normalised texts are; the smallest id of
    a group stays.

    Rows are grouped by the first ``hash_bits`` bits of the text's SHA-256.
    Only texts whose hash occurs twice are moved, to be compared byte by byte;
    equal ones merge before the shuffle. So copies of one text never gather in
    a task, and texts that merely share a hash stay apart.

    A null text counts as empty. A null id stays only if the whole group has
    no other. Rows that repeat an id stay or go together. An empty table gives
    an empty result, and other columns are ignored.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    text = docs.select(row.alias("row"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    hashed = stable(text.select("row", "id", F.sha2("text", 256).alias("sha"))
                    .withColumn("key", F.substring("sha", 1, hash_bits // 4)))
    shared = hashed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = stable(hashed.join(shared, "key", "left_semi").select("row").distinct())
    # Joining on the row first leaves the other texts unread by the regex.
    compared = (docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("raw"))
                .join(copies, "row", "left_semi").select("row", "id", normalised(F.col("raw")).alias("text"))
                .withColumn("sha", F.sha2("text", 256)))
    groups = compared.groupBy("sha", "text").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    # The full hash stands for the text from here on, unless two texts share it.
    classes = stable(groups.select("sha", "keep_id", "group_size"))
    clash = classes.groupBy("sha").count().where("count > 1")
    if not clash.isEmpty():
        raise RuntimeError("two different texts have the same SHA-256")
    return (hashed.join(classes.select("sha", "keep_id", "group_size"), "sha", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("group_size").isNull(), F.col("id"))
                    .otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    F.col("sha").alias("text_sha256")))
