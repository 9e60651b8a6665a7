"""The text jobs over a folder of tables: ``job(spark, data_dir)`` reads
``documents`` and what else it needs, and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm.decontaminate import find_contamination
from tastegraph.llm.exact_dedup import exact_duplicates
from tastegraph.llm.labelled import is_held_out
from tastegraph.llm.mixing import mix_domains
from tastegraph.llm.quality import score_quality, train_quality
from tastegraph.llm.secrets import RULES, scan_versions
from tastegraph.llm.sharding import balanced_shards
from tastegraph.llm.simhash import near_duplicates
from tastegraph.llm.token_counts import count_tokens
from tastegraph.llm.token_files import read_token_files, write_token_files
from tastegraph.llm.toxicity import score_toxicity, train_toxicity
from tastegraph.session import read_table, run_folder

GOOD_QUALITY = 0.3
TOXIC = 0.5
SHARDS = 24
SHINGLE_WORDS, MAX_BITS = 4, 4
PASSAGE_WORDS = 10
CONTEXT_TOKENS = 1024
END_TOKEN = 1
# Shares of the training mixture's tokens.
MIXTURE = {"clean": 0.93, "junk": 0.05, "toxic": 0.02}


def _scored(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return _scored(score_quality(docs, model), GOOD_QUALITY)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _scored(score_toxicity(docs, model), TOXIC)


def shard_documents(docs: DataFrame) -> DataFrame:
    """Deal documents to shards of equal row counts, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"), F.lit("rows").alias("law"),
        F.xxhash64("doc_id", "text").alias("row"), F.unhex(F.md5(F.col("text").cast("binary"))).alias("same_text"))
    return balanced_shards(sized, "doc_id", "same_text", SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and the place in it of every document."""
    return shard_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near-copies it is in."""
    return near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark"), PASSAGE_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document in tokens, and whether it fits the context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def stored_token_ids(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all documents as token ids, and say from the files where each
    one lies and what it holds. ``output`` names the folder, which is new."""
    folder = run_folder(spark, "token_files", output)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, data_dir, "documents"), path, folder, END_TOKEN)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").cast("long").alias("ids_crc32"))


def secret_findings(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Where each document has credentials in its text. Texts that the folder
    ``ledger`` knows from earlier runs aren't scanned again; by default it is new."""
    found = scan_versions(read_table(spark, data_dir, "documents"), run_folder(spark, "secret_ledger", ledger))

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s.kind == kind)).cast("long")

    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *(number(r.kind).alias(f"n_{r.kind}") for r in RULES),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document; half-labelled ones have none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when((F.col("quality") == 0) & (F.col("toxic") == 0), "junk").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean")
    return labels.select("doc_id", domain.alias("domain"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document belongs in a mixture of set domain shares."""
    mixed = mix_domains(read_table(spark, data_dir, "documents"),
                        labelled_domains(read_table(spark, data_dir, "labels")), MIXTURE)
    return mixed.select("doc_id", "tokens", *(F.col("posterior")[d].alias(f"p_{d}") for d in MIXTURE),
                        "rate", "copies")
