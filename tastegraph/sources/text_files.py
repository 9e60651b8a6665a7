"""Reading the text layouts straight from files.

``read_text_lines`` turns text files into the ``(path, line_no, line)`` rows
the parsers take. Line numbers are 1-based within each file and follow file
order however the files are split: a line's place in its split is added to the
number of lines in the file's earlier splits, so no line is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.operators.ranking import dense_index, stable
from tastegraph.sources.rating_text import ingest_rating_lines, unpack_rating_packs
from tastegraph.sources.vector_lines import (
    parse_artist_vector_lines,
    parse_matrix_lines,
    parse_user_vector_lines,
)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no, line`` for every line of the text files at ``path``."""
    raw = stable(spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__split"), F.monotonically_increasing_id().alias("__at")))
    splits = raw.groupBy("path", "__split").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__lines"))
    earlier = Window.partitionBy("path").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("path", "__split", "__first", F.coalesce(F.sum("__lines").over(earlier), F.lit(0)).alias("__before"))
    return raw.join(before, ["path", "__split"]).select(
        "path", (F.col("__at") - F.col("__first") + F.col("__before") + 1).alias("line_no"), "line")


def with_line_ids(lines: DataFrame) -> DataFrame:
    """``line_id, line`` numbered in file order across all files."""
    return dense_index(lines, [F.col("path"), F.col("line_no")], "line_id", start=1).select(
        "line_id", "line")


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed rating rows (with validity) from ``user⇥artist⇥rating`` files."""
    return ingest_rating_lines(read_text_lines(spark, path))


def read_packed_records(packs: DataFrame) -> DataFrame:
    """Typed rating rows from ``(pack_key, value)`` records, for example from
    ``read_sequence_documents``."""
    return unpack_rating_packs(packs)


def read_user_vector_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Coordinates (and quarantine) from user vector text files."""
    return parse_user_vector_lines(with_line_ids(read_text_lines(spark, path)))


def read_artist_vector_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Coordinates (and quarantine) from artist vector text files."""
    return parse_artist_vector_lines(with_line_ids(read_text_lines(spark, path)))


def read_matrix_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Weighted coordinates (and quarantine) from co-occurrence row files."""
    return parse_matrix_lines(with_line_ids(read_text_lines(spark, path)))
