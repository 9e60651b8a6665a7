"""Text layouts, the id dictionary and SequenceFiles: literal expected values
and round trips. All lines below are made up for the tests, including the
deliberately malformed ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import ids, matrices
from tastegraph.plans import files
from tastegraph.plans.files import item_vector_lines, user_vector_lines
from tastegraph.sinks.text import (
    write_lines,
)
from tastegraph.sources.vector_lines import (
    latest_matrix_cells,
    parse_artist_vector_lines,
    parse_matrix_lines,
    parse_user_vector_lines,
)


def lines_frame(spark, lines):
    return spark.createDataFrame([(i + 1, x) for i, x in enumerate(lines)], "line_id bigint, line string")


def test_decode_keeps_second_column_text(spark):
    d = spark.createDataFrame([("oak", 0), ("elm", 1), ("ash", 2)], "name string, id bigint")
    encoded = spark.createDataFrame([(1, 2, "0.75")], "line_id bigint, src_id bigint, dst_id string")
    row = ids.decode_edges(encoded, d).first()
    assert (row.src_name, row.dst) == ("ash", "0.75")


def test_vector_and_matrix_lines(spark):
    users = lines_frame(spark, ["5\t9,1\t10,2\r", "6\t9,\t1,1", "7", "8 3,4  5,6"])
    parsed, bad = parse_user_vector_lines(users)
    assert [(r.line_id, r.position, r.user_id, r.artist_id, r.rating)
            for r in parsed.orderBy("line_id", "position").collect()] == [
        (1, 1, 5, 9, 1), (1, 2, 5, 10, 2), (4, 1, 8, 3, 4), (4, 2, 8, 5, 6)]
    assert sorted(r.line_id for r in bad.collect()) == [2, 3]
    artists = lines_frame(spark, ["9 1,10\t2,20\r", "9\t1,10", "10 x,1"])
    parsed, bad = parse_artist_vector_lines(artists)
    assert [(r.artist_id, r.user_id, r.rating) for r in parsed.orderBy("position").collect()] == [
        (9, 1, 10), (9, 2, 20)]
    assert sorted(r.line_id for r in bad.collect()) == [2, 3]
    matrix = lines_frame(spark, ["1\t1,5\t2,0\r", "1\t3,7", "2\t1,x", "2\t9,9"])
    parsed, bad = parse_matrix_lines(matrix)
    assert parsed.count() == 4 and [r.line_id for r in bad.collect()] == [3]
    latest = {(r.item_a, r.item_b): r.weight for r in latest_matrix_cells(matrix).collect()}
    assert latest == {(1, 3): 7, (2, 9): 9}


def test_vector_lines_format(spark):
    ratings = spark.createDataFrame([(2, 10, 5), (1, 9, 7), (1, 9, 3), (1, 10, 0)],
                                    "user_id bigint, artist_id bigint, rating bigint")
    u = {r.user_id: r.line for r in user_vector_lines(ratings).collect()}
    assert u == {1: "1\t9,3\t9,7\t10,0", 2: "2\t10,5"}
    i = {r.artist_id: r.line for r in item_vector_lines(ratings).collect()}
    assert i == {9: "9 1,3\t1,7", 10: "10 1,0\t2,5"}
    parsed, _ = parse_user_vector_lines(user_vector_lines(ratings).select(
        F.col("user_id").alias("line_id"), "line"))
    back = sorted((r.user_id, r.artist_id, r.rating) for r in parsed.collect())
    assert back == sorted((r.user_id, r.artist_id, r.rating) for r in ratings.collect())


def test_ordered_text_output(spark, scratch):
    df = spark.createDataFrame([(k, f"line{k}") for k in (30, 4, 100, 7, 55)], "k bigint, line string")
    write_lines(df.repartition(3), f"{scratch}/out", order=[F.col("k")])
    parts = sorted(p for p in os.listdir(f"{scratch}/out") if p.startswith("part-"))
    text = [ln for p in parts for ln in open(f"{scratch}/out/{p}").read().splitlines()]
    assert text == ["line4", "line7", "line30", "line55", "line100"]


def test_text_files_round_trip(spark, scratch):
    from tastegraph.sources.text_files import read_matrix_files, read_rating_files, read_text_lines
    os.makedirs(f"{scratch}/in")
    # Made-up upload files, one with CRLF endings and a comment line.
    with open(f"{scratch}/in/a.tsv", "w") as fh:
        fh.write("1\t9\t10\r\n# header\r\n1\t10\t21\r\n")
    with open(f"{scratch}/in/b.tsv", "w") as fh:
        fh.write("2\t9\t20\n2\t10\t41\nbad\n")
    lines = sorted((os.path.basename(r.path), r.line_no, r.line)
                   for r in read_text_lines(spark, f"{scratch}/in").collect())
    # The text reader ends lines at LF or CRLF, so no CR is left behind.
    assert lines == [("a.tsv", 1, "1\t9\t10"), ("a.tsv", 2, "# header"), ("a.tsv", 3, "1\t10\t21"),
                     ("b.tsv", 1, "2\t9\t20"), ("b.tsv", 2, "2\t10\t41"), ("b.tsv", 3, "bad")]
    ratings = read_rating_files(spark, f"{scratch}/in").where("valid")
    w = matrices.cooccurrence(ratings)
    rows = matrices.matrix_rows(w, "weight")
    from tastegraph.sinks.text import cells_line
    text = rows.select("item_a", cells_line(F.col("item_a"), F.col("entries"), "\t", "item_b",
                                            "weight").alias("line"))
    write_lines(text, f"{scratch}/w", order=[F.col("item_a")])
    back, bad = read_matrix_files(spark, f"{scratch}/w")
    assert bad.count() == 0
    assert sorted((r.item_a, r.item_b, r.weight) for r in back.collect()) == sorted(
        (r.item_a, r.item_b, r.weight) for r in w.collect())


def test_similarity_text_layouts(spark, scratch):
    from tastegraph.operators import ratings as rt, similarity as sim
    # Made-up ratings giving one pair with similarity 0.5 and constant items.
    rows = [(1, 9, 10), (1, 10, 21), (1, 100, 50), (2, 9, 20), (2, 10, 41), (2, 100, 50),
            (3, 9, 30), (3, 10, 31)]
    df = spark.createDataFrame(rows, "user_id bigint, artist_id bigint, rating bigint")
    sims = sim.pearson_corated(rt.current_ratings(df.withColumn("rated_at", F.lit(None).cast("timestamp"))))
    text = F.format_string("(%d, %d)\t%.6f", "item_a", "item_b", F.bround("similarity", 6))
    write_lines(sims, f"{scratch}/pairs", text, order=[F.col("item_a"), F.col("item_b")])
    parts = sorted(p for p in os.listdir(f"{scratch}/pairs") if p.startswith("part-"))
    lines = [ln for p in parts for ln in open(f"{scratch}/pairs/{p}").read().splitlines()]
    assert lines == ["(9, 10)\t0.500000", "(9, 100)\t0.000000", "(10, 100)\t0.000000"]


def test_similarity_lines(spark):
    from tastegraph.sources.vector_lines import parse_similarity_lines
    # Made-up similarity rows, including exponent notation and broken cells.
    lines = lines_frame(spark, ["9 9,1.0\t10,0.5\t7,-0.25\r", "10 10,1.0E-5", "7 8,x", "8\t8,1.0"])
    cells, bad = parse_similarity_lines(lines)
    got = sorted((r.item_a, r.item_b, r.similarity) for r in cells.collect())
    assert got == [(9, 7, -0.25), (9, 9, 1.0), (9, 10, 0.5), (10, 10, 1.0e-5)]
    assert sorted(r.line_id for r in bad.collect()) == [3, 4]


def test_ingested_files_add_to_the_tables_of_the_named_folder(spark, small_dir, scratch):
    out = f"{scratch}/ingested"
    rows = [files.ingest_rating_files(spark, small_dir, output=out) for _ in range(2)][0]
    good = rows.where("valid").select("user_id", "artist_id", "rating")
    assert spark.read.parquet(f"{out}/ratings").exceptAll(good.unionAll(good)).count() == 0
    assert spark.read.parquet(f"{out}/ratings").count() == 2 * good.count()
    bad = spark.read.parquet(f"{out}/quarantine").distinct()
    lines = spark.read.parquet(f"{small_dir}/rating_lines.parquet").select("path", "line_no", "line")
    assert bad.exceptAll(lines).count() == 0 and bad.count() == rows.where("not valid").distinct().count()


def test_stored_vector_lines_are_in_order_and_complete(spark, small_dir, scratch):
    for job, key, order in ((files.packs_to_user_vectors, "user_id", int),
                            (files.user_vectors_to_cooccurrence, "item_a", str)):
        out = f"{scratch}/{job.__name__}"
        result = {r[key]: r.line for r in job(spark, small_dir, output=out).collect()}
        lines = [r.value for r in spark.read.text(f"{out}/lines").select(
            "value", "_metadata.file_name", F.monotonically_increasing_id().alias("at")).orderBy("file_name", "at").collect()]
        assert lines == [result[k] for k in sorted(result, key=order)]
