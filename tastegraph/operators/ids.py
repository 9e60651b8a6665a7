"""Id dictionaries: dense integer ids for the names of an edge list.

Ids are 0, 1, 2, … in order of first appearance: by ``line_id``, the source
before the target within a line. Both columns share one namespace. Each
name's first position is found with one hash aggregate (``min`` of
``(line_id, side)``); the positions are then numbered with the distributed
``dense_index``, so no step gathers the names in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.operators.ranking import dense_index


def first_appearances(edges: DataFrame) -> DataFrame:
    """``name, first`` with ``first = (line_id, side)``, side 0 for the source."""
    sides = edges.select("line_id", F.posexplode(F.array("src", "dst")).alias("side", "name"))
    return sides.groupBy("name").agg(
        F.min(F.struct(F.col("line_id"), F.col("side"))).alias("first"))


def build_id_dictionary(edges: DataFrame, start: int = 0) -> DataFrame:
    """``name, id``: every distinct name numbered by first appearance."""
    firsts = first_appearances(edges)
    return dense_index(firsts, [F.col("first")], "id", start=start).select("name", "id")


def extend_id_dictionary(dictionary: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Add the names first seen in ``new_edges`` after the largest id.

    Existing entries never change; running it again with the same edges adds
    nothing.
    """
    top = dictionary.agg(F.max("id").alias("m")).first()["m"]
    start = 0 if top is None else int(top) + 1
    firsts = first_appearances(new_edges).join(dictionary.select("name"), "name", "left_anti")
    added = dense_index(firsts, [F.col("first")], "id", start=start).select("name", "id")
    return dictionary.select("name", "id").unionByName(added)


def _lookup(df: DataFrame, dictionary: DataFrame, name_col: str, id_col: str) -> DataFrame:
    d = dictionary.select(F.col("name").alias(name_col), F.col("id").alias(id_col))
    return df.join(d, name_col, "left")


def _require(col: str, what: str, shown: str) -> Column:
    return F.when(F.col(col).isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} missing from the id dictionary: "),
                                         F.col(shown).cast("string")))
                  ).otherwise(F.col(col))


def encode_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace both names of every edge by their ids; a missing name fails."""
    enc = _lookup(_lookup(edges, dictionary, "src", "src_id"), dictionary, "dst", "dst_id")
    return enc.select("line_id", _require("src_id", "name", "src").alias("src_id"),
                      _require("dst_id", "name", "dst").alias("dst_id"))


def decode_edges(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Turn ``src_id`` back into a name; ``dst_id`` stays as decimal text."""
    names = dictionary.select(F.col("id").alias("src_id"), F.col("name").alias("src_name"))
    dec = encoded.join(names, "src_id", "left")
    return dec.select("line_id", _require("src_name", "id", "src_id").alias("src_name"),
                      F.col("dst_id").cast("string").alias("dst"))
