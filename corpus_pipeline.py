"""From raw documents to shards that a training run can read.

``STAGES`` are applied in turn. Each gets what the one before has kept, stored
as Parquet in between, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.llm import jobs
from tastegraph.llm.decontaminate import find_contamination
from tastegraph.llm.mixing import mix_domains
from tastegraph.llm.simhash import near_duplicates
from tastegraph.llm.toxicity import score_toxicity, train_toxicity
from tastegraph.operators.ranking import stable
from tastegraph.session import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't in ``dropped``; a null id stays, and
    rows that repeat an id go or stay together."""
    return docs.join(stable(dropped.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, score_toxicity(docs, model).where(F.col("score") >= jobs.TOXIC))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and
    one of the rows that have it."""
    groups = stable(near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS))
    kept = _without(docs, groups.where("doc_id <> component_id"))
    twice = stable(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return _without(kept, twice).unionByName(kept.join(twice, "doc_id", "left_semi").select(docs.columns)
                                             .dropDuplicates(["doc_id"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"), jobs.PASSAGE_WORDS)
    return _without(docs, found.where("n_hit > 0"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Thin out the domains that exceed their share. Documents are never
    repeated, so a domain that is short keeps all it has."""
    shares = {d: jobs.MIXTURE[d] for d in ("clean", "junk")}  # toxic texts are gone by now
    mixed = mix_domains(docs, jobs.labelled_domains(read_table(spark, data_dir, "labels")), shares)
    return _without(docs, mixed.where("copies = 0"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and its place there, and keep its columns."""
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    texts = docs.select(F.struct(*kept).alias("kept"), F.col("doc_id").alias("text_id"), F.xxhash64("doc_id", "text").alias("text_row"))
    # Only ids and checksums are moved to find the places. Equal rows are one here, and meet all their places.
    same = F.col("text_row").eqNullSafe(F.col("row")) & F.col("text_id").eqNullSafe(F.col("doc_id"))
    return (texts.dropDuplicates(["text_id", "text_row"]).join(jobs.shard_documents(docs), same)
            .select("kept.*", "shard", "slot"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``: the documents that stay, each
    with its ``shard`` and its ``slot`` there. Null texts count as empty; an
    empty table gives an empty result; further columns are kept."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, data_dir))
    return docs
