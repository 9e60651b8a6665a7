"""Stored matrix rows as text lines, read back into coordinate rows.

Three layouts share one cell grammar, ``id,value`` with both parts non-empty
ASCII-digit integers:

* user vectors: ``user⇥artist,rating⇥…`` (any white space separates tokens);
* artist vectors: ``artist␣user,rating⇥…`` (a space after the key);
* co-occurrence rows: ``artist⇥artist,weight⇥…``.

A line with a malformed key or cell is quarantined whole and gives no rows.
Each parser returns ``(parsed, quarantine)``; ``parsed`` has one row per cell
with its 1-based ``position`` on the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.functions import WHITESPACE_CLASS, digits_to_long, rstrip_ws, split_fields, strip_ws


def _parse_cells(cells: Column) -> Column:
    def one(cell: Column) -> Column:
        parts = split_fields(cell, ",")
        ok = F.size(parts) == 2
        return F.struct(F.when(ok, digits_to_long(F.get(parts, 0))).alias("k"),
                        F.when(ok, digits_to_long(F.get(parts, 1))).alias("v"))
    return F.transform(cells, one)


def _split_parsed(lines: DataFrame, key: Column, cells: Column,
                  names: tuple[str, str, str]) -> tuple[DataFrame, DataFrame]:
    parsed_cells = _parse_cells(cells)
    good = (key.isNotNull() & (F.size(cells) > 0)
            & F.forall(parsed_cells, lambda c: c["k"].isNotNull() & c["v"].isNotNull()))
    tagged = lines.select("line_id", "line", key.alias("__key"), parsed_cells.alias("__cells"),
                          good.alias("__good"))
    quarantine = tagged.where(~F.col("__good")).select("line_id", "line")
    key_name, cell_key, cell_val = names
    parsed = (tagged.where("__good")
              .select("line_id", "__key", F.posexplode("__cells").alias("pos", "cell"))
              .select("line_id", (F.col("pos") + 1).cast("bigint").alias("position"),
                      F.col("__key").alias(key_name), F.col("cell.k").alias(cell_key),
                      F.col("cell.v").alias(cell_val)))
    return parsed, quarantine


def parse_user_vector_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``user⇥artist,rating…``: tokens split on runs of white space."""
    tokens = F.split(strip_ws("line"), f"{WHITESPACE_CLASS}+", -1)
    key = digits_to_long(F.get(tokens, 0))
    cells = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return _split_parsed(lines, key, cells, ("user_id", "artist_id", "rating"))


def parse_artist_vector_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``artist␣user,rating⇥…``: the key ends at the first space."""
    text = rstrip_ws("line")
    has_space = F.instr(text, " ") > 0
    key = F.when(has_space, digits_to_long(F.substring_index(text, " ", 1)))
    rest = text.substr(F.instr(text, " ") + 1, F.length(text))
    cells = F.when(has_space, split_fields(rest, "\t")).otherwise(F.array().cast("array<string>"))
    return _split_parsed(lines, key, cells, ("artist_id", "user_id", "rating"))


def _tag_matrix_lines(lines: DataFrame) -> DataFrame:
    fields = split_fields(rstrip_ws("line"), "\t")
    key = digits_to_long(F.get(fields, 0))
    cells = _parse_cells(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))))
    good = key.isNotNull() & F.forall(cells, lambda c: c["k"].isNotNull() & c["v"].isNotNull())
    return lines.select("line_id", "line", key.alias("item_a"), cells.alias("__cells"),
                        good.alias("__good"))


def _explode_matrix_cells(tagged: DataFrame) -> DataFrame:
    return (tagged.select("line_id", "item_a", F.posexplode("__cells").alias("pos", "cell"))
            .select("line_id", (F.col("pos") + 1).cast("bigint").alias("position"),
                    "item_a", F.col("cell.k").alias("item_b"), F.col("cell.v").alias("weight")))


def parse_matrix_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``artist⇥artist,weight⇥…``: every field split on tabs.

    A line holding only its key is well formed and lists no cells.
    """
    tagged = _tag_matrix_lines(lines)
    quarantine = tagged.where(~F.col("__good")).select("line_id", "line")
    return _explode_matrix_cells(tagged.where("__good")), quarantine


def latest_matrix_cells(lines: DataFrame) -> DataFrame:
    """Model cells ``(item_a, position, item_b, weight)`` of the well-formed
    line with the largest ``line_id`` per artist; older lines of an artist
    are superseded whole, and malformed lines count nothing."""
    good = _tag_matrix_lines(lines).where("__good")
    latest = good.groupBy("item_a").agg(F.max("line_id").alias("line_id"))
    kept = good.join(latest, ["item_a", "line_id"], "left_semi")
    return _explode_matrix_cells(kept).select("item_a", "position", "item_b", "weight")


def parse_similarity_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``artist␣artist,similarity⇥…``: similarity rows as the all-pairs job
    writes them (decimal or exponent notation for the value).

    Returns ``(cells, quarantine)`` with cells ``line_id, position, item_a,
    item_b, similarity``.
    """
    text = rstrip_ws("line")
    has_space = F.instr(text, " ") > 0
    key = F.when(has_space, digits_to_long(F.substring_index(text, " ", 1)))
    rest = text.substr(F.instr(text, " ") + 1, F.length(text))
    cells = F.when(has_space, split_fields(rest, "\t")).otherwise(F.array().cast("array<string>"))

    def one(cell: Column) -> Column:
        parts = split_fields(cell, ",")
        ok = F.size(parts) == 2
        value = F.get(parts, 1)
        number = F.when(value.rlike("^-?[0-9]+(\\.[0-9]+)?([eE]-?[0-9]+)?$"), value.try_cast("double"))
        return F.struct(F.when(ok, digits_to_long(F.get(parts, 0))).alias("k"),
                        F.when(ok, number).alias("v"))

    parsed_cells = F.transform(cells, one)
    good = (key.isNotNull() & (F.size(cells) > 0)
            & F.forall(parsed_cells, lambda c: c["k"].isNotNull() & c["v"].isNotNull()))
    tagged = lines.select("line_id", "line", key.alias("item_a"), parsed_cells.alias("__cells"),
                          good.alias("__good"))
    quarantine = tagged.where(~F.col("__good")).select("line_id", "line")
    parsed = (tagged.where("__good")
              .select("line_id", "item_a", F.posexplode("__cells").alias("pos", "cell"))
              .select("line_id", (F.col("pos") + 1).cast("bigint").alias("position"), "item_a",
                      F.col("cell.k").alias("item_b"), F.col("cell.v").alias("similarity")))
    return parsed, quarantine
