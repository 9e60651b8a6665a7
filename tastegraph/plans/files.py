"""Jobs over the text layouts the batch chain exchanges: uploaded rating
files, packed key/value records, and stored user, artist and co-occurrence
lines.

Each job parses with built-in expressions, quarantines what it cannot parse
(with the line's identity and text) and writes its text outputs in the order
the layout requires, using a global sort rather than one writer. ``output``
names the folder for these files; without it, each run gets a new one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.operators import matrices, recommend as rec, similarity as sim
from tastegraph.operators.bounded_search import top_n_by_bounds
from tastegraph.operators.ranking import stable
from tastegraph.operators.ratings import counted_ratings, profile_rows
from tastegraph.plans.recommend import TOP_N, load_profiles, with_names
from tastegraph.plans.similarity import pearson_all_pairs_from, sparse_similarity
from tastegraph.session import read_table, run_folder
from tastegraph.sinks.text import (
    cells_line,
    read_sequence_documents,
    write_lines,
    write_sequence_documents,
    write_table,
)
from tastegraph.sources.rating_text import (
    ingest_rating_lines,
    packable_records,
    unpack_rating_packs as unpack_records,
    valid_ratings,
)
from tastegraph.sources.text_files import read_text_lines, with_line_ids
from tastegraph.sources.vector_lines import (
    parse_artist_vector_lines,
    parse_matrix_lines,
    parse_similarity_lines,
    parse_user_vector_lines,
)

# Records per pack when packing rating files: bounds the size of one value.
PACK_RECORDS = 5_000


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# -- ingest and unpack ---------------------------------------------------------

def ingest_rating_files(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Typed ratings from uploaded text files; malformed lines quarantined.

    Appends the valid lines to the table ``ratings`` in the folder ``output``
    and the invalid ones, with path, line number and text, to ``quarantine``.
    Runs with the same folder add to the same tables.
    """
    parsed = stable(ingest_rating_lines(_lines(spark, data_dir, "rating_lines")))
    out = run_folder(spark, "ingest_rating_files", output)
    write_table(valid_ratings(parsed), f"{out}/ratings", mode="append")
    write_table(parsed.where(~F.col("valid")).select("path", "line_no", "line"),
                f"{out}/quarantine", mode="append")
    return parsed.select("path", "line_no", "valid", "user_id", "artist_id", "rating")


def unpack_rating_packs(spark: SparkSession, data_dir: str,
                        output: str | None = None) -> DataFrame:
    """Typed rating rows from packed records; malformed records quarantined."""
    parsed = stable(unpack_records(_lines(spark, data_dir, "rating_packs")))
    out = run_folder(spark, "unpack_rating_packs", output)
    write_table(parsed.where("valid").select("pack_key", "position", "user_id", "artist_id",
                                             "rating"), f"{out}/ratings")
    write_table(parsed.where(~F.col("valid")).select("pack_key", "position",
                                                     F.col("record").alias("text")),
                f"{out}/quarantine")
    return parsed.select("pack_key", "position", "valid", "user_id", "artist_id", "rating")


def _quarantined_lines(spark: SparkSession, job: str, quarantine: DataFrame,
                       output: str | None) -> None:
    write_table(quarantine, f"{run_folder(spark, job, output)}/quarantine")


def read_user_vector_lines(spark: SparkSession, data_dir: str,
                           output: str | None = None) -> DataFrame:
    """Stored user vector lines back to one coordinate row per cell."""
    parsed, bad = parse_user_vector_lines(_lines(spark, data_dir, "user_vector_lines"))
    _quarantined_lines(spark, "read_user_vector_lines", bad, output)
    return parsed


def read_artist_vector_lines(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Stored artist vector lines back to one coordinate row per cell."""
    parsed, bad = parse_artist_vector_lines(_lines(spark, data_dir, "artist_vector_lines"))
    _quarantined_lines(spark, "read_artist_vector_lines", bad, output)
    return parsed


def read_matrix_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """A stored co-occurrence model's lines as weighted coordinate rows."""
    parsed, bad = parse_matrix_lines(_lines(spark, data_dir, "matrix_lines"))
    _quarantined_lines(spark, "read_matrix_lines", bad, output)
    return parsed


# -- packing -------------------------------------------------------------------

def pack_records(records: DataFrame, pack_records_max: int = PACK_RECORDS) -> DataFrame:
    """Group packable records into packs of at most ``pack_records_max``.

    A pack holds consecutive records of one file, so a very large file
    becomes many packs and no group grows with the data.
    """
    ok = records.where("packable")
    chunk = F.floor((F.col("line_no") - 1) / pack_records_max)
    grouped = (ok.groupBy("path", chunk.alias("chunk"))
               .agg(F.sort_array(F.collect_list(F.struct("line_no", "record"))).alias("recs")))
    return grouped.select(
        F.concat(F.col("path"), F.lit("#"), F.col("chunk").cast("string")).alias("pack_key"),
        F.array_join(F.transform("recs", lambda r: r["record"]), " ").alias("value"))


def pack_rating_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pack uploaded rating files into space-joined key/value records and
    store them as a SequenceFile folder; records holding a space are
    reported with path and line number."""
    records = stable(packable_records(_lines(spark, data_dir, "rating_lines")))
    packs = pack_records(records)
    out = run_folder(spark, "pack_rating_files", output)
    write_sequence_documents(packs, f"{out}/packs")
    write_table(records.where(~F.col("packable")).select("path", "line_no", "record"),
                f"{out}/rejected")
    return packs


# -- vector lines from ratings -------------------------------------------------

def _valid_pack_ratings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    parsed = stable(unpack_records(_lines(spark, data_dir, "rating_packs")))
    write_table(parsed.where(~F.col("valid")).select("pack_key", "position",
                                                     F.col("record").alias("text")),
                f"{out}/quarantine")
    return parsed.where("valid").select("user_id", "artist_id", "rating")


def _valid_file_ratings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    parsed = stable(ingest_rating_lines(_lines(spark, data_dir, "rating_lines")))
    write_table(parsed.where(~F.col("valid")).select("path", "line_no", "line"),
                f"{out}/quarantine")
    return valid_ratings(parsed)


def user_vector_lines(ratings: DataFrame) -> DataFrame:
    """``user⇥artist,rating⇥…`` per listener, cells by artist then rating."""
    vec = matrices.user_vectors(ratings)
    return vec.select("user_id", cells_line(F.col("user_id"), F.col("entries"), "\t",
                                            "artist_id", "rating").alias("line"))


def item_vector_lines(ratings: DataFrame) -> DataFrame:
    """``artist␣user,rating⇥…`` per artist, cells by listener then rating."""
    vec = matrices.item_vectors(ratings)
    return vec.select("artist_id", cells_line(F.col("artist_id"), F.col("entries"), " ",
                                              "user_id", "rating").alias("line"))


def packs_to_user_vectors(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """One user vector line per listener from packed records, written in
    ascending listener order."""
    out = run_folder(spark, "packs_to_user_vectors", output)
    lines = stable(user_vector_lines(_valid_pack_ratings(spark, data_dir, out)))
    write_lines(lines, f"{out}/lines", order=[F.col("user_id")])
    return lines


def packs_to_item_vectors(spark: SparkSession, data_dir: str,
                          output: str | None = None) -> DataFrame:
    """One artist vector line per artist from packed records, written in
    ascending artist order."""
    out = run_folder(spark, "packs_to_item_vectors", output)
    lines = stable(item_vector_lines(_valid_pack_ratings(spark, data_dir, out)))
    write_lines(lines, f"{out}/lines", order=[F.col("artist_id")])
    return lines


def text_to_item_vectors(spark: SparkSession, data_dir: str,
                         output: str | None = None) -> DataFrame:
    """One artist vector line per artist from uploaded rating files."""
    out = run_folder(spark, "text_to_item_vectors", output)
    lines = stable(item_vector_lines(_valid_file_ratings(spark, data_dir, out)))
    write_lines(lines, f"{out}/lines", order=[F.col("artist_id")])
    return lines


# -- co-occurrence and similarity from stored lines ----------------------------

def cooccurrence_from_packs(spark: SparkSession, data_dir: str,
                            output: str | None = None) -> DataFrame:
    """The co-occurrence matrix straight from packed records."""
    out = run_folder(spark, "cooccurrence_from_packs", output)
    return matrices.cooccurrence(_valid_pack_ratings(spark, data_dir, out))


def cooccurrence_lines(ratings: DataFrame) -> DataFrame:
    """``a⇥b,W⇥…`` per artist, cells by ascending ``b``."""
    rows = matrices.matrix_rows(matrices.cooccurrence(ratings), "weight")
    return rows.select("item_a", cells_line(F.col("item_a"), F.col("entries"), "\t",
                                            "item_b", "weight").alias("line"))


def user_vectors_to_cooccurrence(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """Co-occurrence rows from stored user vector lines, written as text in
    ascending artist order compared as strings."""
    cells, bad = parse_user_vector_lines(_lines(spark, data_dir, "user_vector_lines"))
    out = run_folder(spark, "user_vectors_to_cooccurrence", output)
    write_table(bad.select("line_id"), f"{out}/quarantine")
    lines = stable(cooccurrence_lines(cells.select("user_id", "artist_id", "rating")))
    write_lines(lines, f"{out}/lines", order=[F.col("item_a").cast("string")])
    return lines


def cooccurrence_rows_from_item_vectors(spark: SparkSession, data_dir: str,
                                        output: str | None = None) -> DataFrame:
    """Co-occurrence rows from stored artist vector lines. The same ratings
    stored as user vectors give the same rows."""
    cells, bad = parse_artist_vector_lines(_lines(spark, data_dir, "artist_vector_lines"))
    out = run_folder(spark, "cooccurrence_rows_from_item_vectors", output)
    write_table(bad.select("line_id"), f"{out}/quarantine")
    lines = stable(cooccurrence_lines(cells.select("user_id", "artist_id", "rating")))
    write_lines(lines, f"{out}/lines", order=[F.col("item_a").cast("string")])
    return lines


def user_vectors_to_pearson_pairs(spark: SparkSession, data_dir: str,
                                  output: str | None = None) -> DataFrame:
    """Pearson similarity of co-rated pairs from stored user vector lines;
    one ``(a, b)⇥similarity`` line per pair, six decimals."""
    cells, bad = parse_user_vector_lines(_lines(spark, data_dir, "user_vector_lines"))
    out = run_folder(spark, "user_vectors_to_pearson_pairs", output)
    write_table(bad.select("line_id"), f"{out}/quarantine")
    best = stable(cells.groupBy("user_id", "artist_id").agg(F.max("rating").alias("rating")))
    sims = stable(sim.pearson_corated(best))
    text = F.format_string("(%d, %d)\t%.6f", "item_a", "item_b",
                           F.bround("similarity", 6))
    write_lines(sims, f"{out}/pairs", text)
    return sims


def _artist_line_ratings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Current ratings from the artist vector lines; malformed ones are
    quarantined under ``out``."""
    cells, bad = parse_artist_vector_lines(_lines(spark, data_dir, "artist_vector_lines"))
    write_table(bad.select("line_id"), f"{out}/quarantine")
    last = F.max(F.struct("line_id", "position", "rating"))
    return (cells.groupBy("artist_id", "user_id").agg(last.alias("l"))
            .select("user_id", "artist_id", F.col("l.rating").alias("rating")))


def _write_similarity_rows(pairs: DataFrame, path: str) -> None:
    """One line per artist with its pairs, ids compared as text; most are zeros,
    which compress well."""
    rows = (pairs.groupBy("item_a")
            .agg(F.sort_array(F.collect_list(F.struct(F.col("item_b").cast("string").alias("k"),
                                                      "item_b", "similarity"))).alias("cells")))
    text = cells_line(F.col("item_a"), F.col("cells"), " ", "item_b", "similarity")
    # The lines are far smaller than the cells that they are made of, so they are sorted.
    write_lines(rows.select("item_a", text.alias("line")), path, order=[F.col("item_a").cast("string")], compression="gzip")


def item_vectors_to_pearson_rows(spark: SparkSession, data_dir: str,
                                 output: str | None = None) -> DataFrame:
    """Pearson similarity of every artist pair (ids compared as text) from
    stored artist vector lines, written as one line per artist."""
    out = run_folder(spark, "item_vectors_to_pearson_rows", output)
    ratings = stable(_artist_line_ratings(spark, data_dir, out))
    result = pearson_all_pairs_from(ratings, order=F.col("item").cast("string"))
    _write_similarity_rows(result, f"{out}/rows")
    return result


def recommend_from_similarity_rows(lines: DataFrame, profile: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score a profile against stored similarity rows, one triangle of the
    matrix with or without its zeros; also returns the malformed lines.

    Every profile row (a, r) adds ``r · s(a, b)`` to each artist ``b`` of the
    rows outside the profile. Pairs that aren't stored have similarity 0, so all
    these artists get a score if the rows know any profile artist.
    """
    cells, bad = parse_similarity_lines(lines)
    cells = stable(cells.select("item_a", "item_b", "similarity"))
    both = cells.unionByName(cells.where(F.col("item_a") != F.col("item_b")).select(
        F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"), "similarity"))
    catalogue = both.select(F.col("item_a").alias("artist_id")).distinct()
    scores = rec.recommend_from_cells(both.where("similarity <> 0"), profile, value="similarity")
    if catalogue.join(profile, "artist_id", "left_semi").isEmpty():
        return scores, bad
    return rec.exclude_rated(catalogue, profile).join(scores, "artist_id", "left").select(
        "artist_id", F.coalesce("score", F.lit(0.0)).alias("score")), bad


def similarity_file_recommendations(spark: SparkSession, data_dir: str,
                                    output: str | None = None) -> DataFrame:
    """Score the pooled profiles against similarity rows stored as text.

    The rows come from the artist vector lines and leave out zero similarities,
    so they grow with the pairs that share listeners, not with all pairs.
    """
    out = run_folder(spark, "similarity_file_recommendations", output)
    pairs = sparse_similarity(stable(_artist_line_ratings(spark, data_dir, out)))
    swap = F.col("item_a").cast("string") > F.col("item_b").cast("string")
    _write_similarity_rows(pairs.select(F.when(swap, F.col("item_b")).otherwise(F.col("item_a")).alias("item_a"),
                                        F.when(swap, F.col("item_a")).otherwise(F.col("item_b")).alias("item_b"),
                                        "similarity"), f"{out}/rows")
    scores, bad = recommend_from_similarity_rows(with_line_ids(read_text_lines(spark, f"{out}/rows")),
                                                 profile_rows(load_profiles(spark, data_dir)))
    write_table(bad, f"{out}/quarantine_rows")
    return scores.select("artist_id", "score")


# -- recommendation from files -------------------------------------------------

def files_to_recommendations(spark: SparkSession, data_dir: str, output: str | None = None,
                             user_ids: Iterable[int] | None = None) -> DataFrame:
    """Uploaded rating files to ranked recommendations for the pooled
    profiles of the listeners ``user_ids`` (by default all): ingest, user vectors, co-occurrence, scoring.

    Stores the quarantine, the user vector lines, the co-occurrence lines
    and the recommendations in position order; returns the recommendations.
    """
    out = run_folder(spark, "files_to_recommendations", output)
    parsed = ingest_rating_lines(_lines(spark, data_dir, "rating_lines"))
    write_table(parsed.where(~F.col("valid")).select("path", "line_no", "line"),
                f"{out}/quarantine")
    write_table(valid_ratings(parsed), f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    write_lines(user_vector_lines(ratings), f"{out}/user_vectors", order=[F.col("user_id")])
    write_table(matrices.cooccurrence(ratings), f"{out}/cooccurrence")
    weights = spark.read.parquet(f"{out}/cooccurrence")
    rows = matrices.matrix_rows(weights, "weight")
    write_lines(rows.select("item_a", cells_line(F.col("item_a"), F.col("entries"), "\t",
                                                 "item_b", "weight").alias("line")),
                f"{out}/cooccurrence_lines", order=[F.col("item_a").cast("string")])
    profile = profile_rows(load_profiles(spark, data_dir), user_ids)
    ranked = rec.rank_ascending(rec.recommend_from_cells(weights, profile))
    write_table(ranked.select("artist_id", "score", "position"), f"{out}/recommendations")
    result = spark.read.parquet(f"{out}/recommendations")
    write_lines(result, f"{out}/recommendation_lines",
                F.concat_ws("\t", F.col("artist_id").cast("string"), F.col("score").cast("string")),
                order=[F.col("position")])
    return result


def all_ratings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The ratings of the log, of uploaded and packed records and of both kinds
    of stored vectors in one table; what can't be read goes to ``quarantine``."""
    columns = ["user_id", "artist_id", "rating"]
    log = counted_ratings(read_table(spark, data_dir, "ratings")).select(columns)
    found = log.unionByName(_valid_file_ratings(spark, data_dir, f"{out}/rating_lines").select(columns)).unionByName(
        _valid_pack_ratings(spark, data_dir, f"{out}/rating_packs"))
    for name, parse in (("user_vector_lines", parse_user_vector_lines), ("artist_vector_lines", parse_artist_vector_lines)):
        cells, bad = parse(_lines(spark, data_dir, name))
        write_table(bad, f"{out}/{name}/quarantine")
        found = found.unionByName(cells.select(columns))
    return found


def refresh_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N,
                            output: str | None = None) -> DataFrame:
    """One model from the ratings of all sources, and from it the ``n`` best
    artists by name for every profiled listener.

    Stores the model in ``cooccurrence`` for later scoring, the lists in
    ``recommendations``, and a quarantine for each source.
    """
    out = run_folder(spark, "refresh_recommendations", output)
    write_table(matrices.cooccurrence(stable(all_ratings(spark, data_dir, out))), f"{out}/cooccurrence")
    profiles = profile_rows(load_profiles(spark, data_dir))
    lists = top_n_by_bounds(spark.read.parquet(f"{out}/cooccurrence"), profiles, n, distinct=True)
    best = with_names(lists, read_table(spark, data_dir, "artists"))
    write_table(best.select("user_id", "rank", "artist_id", "name", "score"), f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def recommend_from_record_files(spark: SparkSession, model: str, profile: str, output: str) -> DataFrame:
    """Score the artists that a profile lacks, lowest score first, from two
    SequenceFiles.

    ``model`` holds co-occurrence lines, one for each artist, and ``profile``
    ``user⇥artist⇥rating`` records, all pooled into one profile. Records are joined
    by single spaces into values; how they are grouped and the keys don't
    matter. The folder ``output`` receives one ``artist⇥score`` line for each
    artist in ``lines``, and malformed records in ``quarantine``.
    """
    records = (read_sequence_documents(spark, model)
               .select(F.explode(F.split("value", " ")).alias("line")).where("line <> ''"))
    cells, bad_model = parse_matrix_lines(records.withColumn("line_id", F.lit(0)))
    rated = unpack_records(read_sequence_documents(spark, profile))
    bad = bad_model.select(F.lit("model").alias("file"), "line").unionByName(
        rated.where(~F.col("valid")).select(F.lit("profile").alias("file"), F.col("record").alias("line")))
    write_table(bad, f"{output}/quarantine")
    scores = rec.recommend_from_cells(cells, stable(rated.where("valid").select("artist_id", "rating")))
    ranked = stable(rec.rank_ascending(scores).select("artist_id", "score", "position"))
    write_lines(ranked, f"{output}/lines",
                F.concat_ws("\t", F.col("artist_id").cast("string"), F.col("score").cast("string")),
                order=[F.col("position")])
    return ranked
