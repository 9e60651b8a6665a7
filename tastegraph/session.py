"""Session settings and the folders jobs write to.

Jobs write their outputs (typed tables, quarantines, text layouts) under a
folder the cluster shares. It is ``spark.tastegraph.output.dir`` when set,
else a folder inside the session's reliable checkpoint directory
(``spark.checkpoint.dir``). Each run gets a fresh sub-folder, so a run never
touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tastegraph.operators.ranking import ensure_checkpoint_dir

OUTPUT_DIR_CONF = "spark.tastegraph.output.dir"

# Settings the jobs are planned for: adaptive execution re-plans joins and
# partition counts from real shuffle sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tastegraph",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (and the UI off)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """The shared folder that job outputs go under."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/outputs"


def run_folder(spark: SparkSession, job: str, output: str | None = None) -> str:
    """The folder ``output`` that a caller names for the files of ``job``, or a
    new, unique one."""
    return (output.rstrip("/") if output
            else f"{output_root(spark)}/{job}/{uuid.uuid4().hex}")


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))
