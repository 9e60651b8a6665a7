"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, UPPER, LOWER)


def map_texts(docs: DataFrame, id_col: str, text_col: str, fields: str,
              start: Callable[[], Callable[[bytes], tuple]]) -> DataFrame:
    """One row per document: its id and what a Python function makes of its
    whole text (UTF-8; null counts as empty).

    ``start`` runs once per task and returns that function, so a model is
    unpacked once and not once per row. Ids pass through Arrow untouched, null
    ids included. ``fields`` names the results, as in ``"score double"``.
    """
    source = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
                         .cast("binary").alias("__text"))
    id_type = source.schema[0].dataType.simpleString()
    names = [f.split()[0] for f in fields.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = start()
        for batch in batches:
            if batch.num_rows:
                rows = [of_text(text.as_py()) for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c) for c in zip(*rows))], [id_col, *names])

    return source.mapInArrow(run, f"`{id_col}` {id_type}, {fields}")
