"""Bounded training samples and the held-out fold for text classifiers."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(id_col: Column) -> Column:
    """True for the fifth of the ids that no classifier learns from (and for
    a null id)."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                  label_col: str, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` documents of each label 0 and 1, as
    ``(id, text, label)``.

    The documents with the smallest hash of their id are taken, whatever their
    order or partition. Only ids are compared to find them; the chosen ids
    (their number is bounded) are then broadcast to the texts. Null labels and
    held-out ids are left out.
    """
    known = (labels.select(F.col(id_col), F.col(label_col).cast("int").alias("__label"))
             .where(F.col("__label").isin(0, 1) & ~is_held_out(F.col(id_col)))
             .dropDuplicates([id_col])
             .join(docs.select(id_col), id_col, "left_semi"))
    by_hash = [F.xxhash64(id_col), F.col(id_col)]
    chosen = (known.where("__label = 0").orderBy(*by_hash).limit(per_class)
              .unionByName(known.where("__label = 1").orderBy(*by_hash).limit(per_class)))
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)


def sample_features(rows: pa.Table, kind: type) -> tuple[list[np.ndarray], np.ndarray]:
    """The features and labels of a collected sample, in an order that depends
    on the rows alone, so that a rerun learns the same model.

    The arrays are views of ``rows``: texts of very unequal length take no more
    memory than they need.
    """
    labels = rows.column(0).to_numpy().astype(float)
    features = [v.as_buffer() for v in rows.column(1)]
    order = sorted(range(len(labels)), key=lambda i: (labels[i], crc32(features[i])))
    return [np.frombuffer(features[i], kind) for i in order], labels[order]
