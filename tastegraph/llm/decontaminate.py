"""Finding benchmark passages in training texts by winnowing (Schleimer and
others, 2003)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.texts import ascii_lower
from tastegraph.operators.ranking import stable

# What separates words once A-Z are lower case: all of ASCII but 0-9 and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The least hash is kept of so many neighbouring grams.
WINNOW = 4


def words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def _spread(df: DataFrame, source: str, width: int, join, to: str) -> DataFrame:
    """Combine each element with the ``width - 1`` after it, in about log2
    steps that combine an array with itself moved on.

    Near the end, where fewer elements follow, fewer are combined. Those
    values can only add candidates.
    """
    df, done = df.withColumn(to, F.col(source)), 1
    while done < width:
        step = min(done, width - done)
        df = df.withColumn(to, F.zip_with(to, F.slice(to, step + 1, F.size(to)), join))
        done += step
    return df


def _mixed(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _fingerprints(df: DataFrame, window: int, short: list[int]) -> DataFrame:
    """Add ``prints``: the least hash of every ``WINNOW`` neighbouring grams,
    and every gram of the lengths in ``short``.

    A gram has ``window - WINNOW + 1`` words, so any ``window`` words hold
    ``WINNOW`` whole grams, and the least of them is kept wherever those words
    occur. That can't be said of fewer words, hence ``short``.
    """
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = _spread(df, "hashes", window - WINNOW + 1, _mixed, "grams")
    df = _spread(df, "grams", WINNOW, lambda a, b: F.least(a, b), "prints")
    for n in short:
        df = _spread(df, "hashes", n, _mixed, f"grams_{n}")
    return df.withColumn("prints", F.array_distinct(F.concat("prints", *(f"grams_{n}" for n in short))))


def _windows(lengths: list[int]) -> Column:
    """Every run of so many words with its place, for each of the lengths."""
    def of(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(0), F.size("words") - n)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(n).alias("length"),
            F.array_join(F.slice("words", i + 1, n), " ").alias("window")))
    return F.concat(*map(of, lengths))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_hit, items)`` for each document: its number of words,
    how many of them lie in a passage of ``window`` words that an item has too,
    and the sorted ids, as strings, of those items.

    An item of fewer words counts as one passage. Fingerprints of the
    documents meet those of the items first. Only documents that share one are
    read again, and their passages are compared word by word.

    A null text has no words. Items with a null id mark words but aren't
    listed. Rows equal in id and text are one document; an empty table of
    documents gives an empty result, one of items gives no hits; other columns
    are ignored.
    """
    if window < WINNOW:
        raise ValueError(f"window must be at least {WINNOW}")
    tests = stable(items.select(F.col(item_col).cast("string").alias("item"),
                                words(F.col(item_text_col)).alias("words")).where(F.size("words") > 0))
    size = F.least(F.size("words"), F.lit(window))
    lengths = sorted(r[0] for r in tests.select(size).distinct().collect())  # at most `window` numbers
    # The hash alone is short: among very many documents, two may share it.
    row = F.struct(F.xxhash64(F.col(id_col), F.col(text_col)).alias("hash"), F.col(id_col).alias("id")).alias("row")
    texts = docs.select(row, words(F.col(text_col)).alias("words"))
    if not lengths:
        return texts.select("row", F.size("words").alias("n_words")).distinct().select(
            F.col("row.id").alias(id_col), F.col("n_words").cast("long"), F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"))
    short = [n for n in lengths if n < window]

    known = stable(_fingerprints(tests, window, short).select(F.explode("prints").alias("print"))
                   .distinct().withColumn("known", F.lit(True)))
    prints = (_fingerprints(texts, window, short).select("row", F.size("words").alias("n_words"), "prints")
              .select("row", "n_words", F.explode_outer("prints").alias("print")))
    marked = stable(prints.join(known, "print", "left").groupBy("row", "n_words")
                    .agg(F.coalesce(F.max("known"), F.lit(False)).alias("suspect")))

    passages = stable(tests.select("item", F.explode(_windows(lengths)).alias("w"), size.alias("whole"))
                      .where("w.length = whole").select("item", "w.window").distinct())
    suspects = marked.where("suspect").select("row")
    hits = stable(docs.select(row, F.col(text_col).alias("text")).join(suspects, "row", "left_semi")
                  .select("row", words(F.col("text")).alias("words"))
                  .select("row", F.explode_outer(_windows(lengths)).alias("w")).select("row", "w.*")
                  .join(passages.select("window").distinct(), "window", "left_semi"))
    hit_words = (hits.select("row", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word"))
                 .distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit")))
    hit_items = (hits.select("row", "window").distinct().join(passages, "window")
                 .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (marked.join(hit_words.join(hit_items, "row"), "row", "left")
            .select(F.col("row.id").alias(id_col), F.col("n_words").cast("long"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
