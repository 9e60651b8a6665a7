"""Writers for the text exchange layouts, the JSON dictionary and
SequenceFiles.

Ordered text output is written by a global ``orderBy``: Spark range-partitions
the rows, so the part files, read in name order, hold the lines in order
without funnelling them through one task. ``single_file=True`` asks for one
part file instead, for small outputs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, line: Column | str = "line",
                order: list[Column] | None = None, single_file: bool = False, compression: str = "none") -> None:
    """Write one text line per row, in ``order`` when given."""
    out = df
    if order:
        out = out.orderBy(*order)
    out = out.select(F.col(line).alias("value") if isinstance(line, str) else line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path, compression=compression)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a typed table as Parquet."""
    df.write.mode(mode).parquet(path)


def cells_line(key: Column, cells: Column, key_sep: str, cell_id: str, cell_value: str,
               value_format: str | None = None) -> Column:
    """``key<sep>id,value⇥id,value…`` from an array of structs.

    Numbers are written in plain decimal; ``value_format`` is an optional
    ``format_string`` pattern for the value (for example ``%.6f``).
    """
    def cell(c: Column) -> Column:
        v = c[cell_value]
        v_text = v.cast("string") if value_format is None else F.format_string(value_format, v)
        return F.concat(c[cell_id].cast("string"), F.lit(","), v_text)
    return F.concat(key.cast("string"), F.lit(key_sep),
                    F.array_join(F.transform(cells, cell), "\t"))


def write_id_dictionary(dictionary: DataFrame, path: str) -> None:
    """Store the dictionary as one JSON object, one entry per line.

    Lines are ``{``, then ``"name": id`` entries in id order separated by
    commas, then ``}``. Concatenating the part files in name order gives one
    JSON object; no task has to hold the whole dictionary.
    """
    last = dictionary.agg(F.max("id").alias("m")).first()["m"]
    entry = F.regexp_replace(F.to_json(F.create_map(F.col("name"), F.col("id"))), "^\\{|\\}$", "")
    sep = F.when(F.col("id") == F.lit(last), F.lit("")).otherwise(F.lit(","))
    body = dictionary.select(F.lit(1).alias("section"), F.col("id").alias("k"),
                             F.concat(entry, sep).alias("value"))
    spark = dictionary.sparkSession
    ends = spark.createDataFrame([(0, 0, "{"), (2, 0, "}")], "section int, k bigint, value string")
    (body.unionByName(ends).orderBy("section", "k").select("value")
     .write.mode("errorifexists").text(path))


def write_sequence_documents(packs: DataFrame, path: str) -> None:
    """Store ``(pack_key, value)`` rows as a Text/Text Hadoop SequenceFile.

    Spark has no DataFrame writer for SequenceFiles, so this edge goes
    through the pair-RDD API.
    """
    packs.select("pack_key", "value").rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a Text/Text SequenceFile as ``pack_key, value`` rows."""
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text",
                                          "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, "pack_key string, value string")
