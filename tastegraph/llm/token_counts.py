"""Token counts by looking up the lengths of pre-tokens.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each for
itself, so a text's count is the sum of its pre-tokens' counts. Frequent ones
are in a small table sent to every task; the rest are encoded once for each
worker and remembered there. Nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegraph.llm.texts import map_texts

# How byte-level BPE cuts texts: contractions, letters, digits and other signs,
# each with a space before it, then white space.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000


class _Remembered(dict):
    """Token counts of the pre-tokens that this worker has met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 100:
            self[piece] = count
        return count


class _Frequent(dict):
    """The table of frequent pre-tokens, with the worker's memory behind it."""

    def __init__(self, table: dict[str, int], rest: _Remembered):
        super().__init__(table)
        self.rest = rest

    def __missing__(self, piece: str) -> int:
        return self.rest[piece]


@lru_cache(maxsize=1)
def _worker_memory(definition: str) -> tuple[_Remembered, list[str]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _Remembered(tokenizer), [t.content for t in tokenizer.get_added_tokens_decoder().values()]


def token_counter(definition: str, table: dict[str, int]) -> Callable[[str], int]:
    """A function that counts the tokens of a text."""
    rest, added = _worker_memory(definition)
    lengths = _Frequent(table, rest)

    def count(text: str) -> int:
        if any(t in text for t in added):  # such strings are tokens of their own
            return len(rest.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(lengths.__getitem__, PRE_TOKENS.findall(text)))

    return count


def frequent_pre_tokens(docs: DataFrame, id_col: str, text_col: str, sample_docs: int,
                        entries: int) -> list[str]:
    """The most frequent pre-tokens of ``sample_docs`` documents, picked by
    the hash of their id."""
    chosen = docs.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(sample_docs)
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col, "left_semi").select(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(p for p in PRE_TOKENS.findall(text.as_py() or "") if len(p) <= 40)
        rows = iter(found.items())
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], ["piece", "n"])

    totals = texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r["piece"] for r in totals.orderBy(F.desc("n"), "piece").limit(entries).collect()]


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sample_docs: int = 1000, entries: int = 20_000) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for each row of ``docs``, as a byte-level BPE
    tokenizer file in JSON gives them, without added special tokens.

    The table of frequent pre-tokens has at most ``entries`` of them, found in
    ``sample_docs`` documents. It changes the speed and never a count. A null
    text counts as empty; repeated rows each get their row; an empty table
    gives an empty result; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    tokenizer = Tokenizer.from_str(definition)
    pieces = frequent_pre_tokens(docs, id_col, text_col, sample_docs, entries)
    found = tokenizer.encode_batch(pieces, add_special_tokens=False)
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, {p: len(e.ids) for p, e in zip(pieces, found)}))

    def start():
        count = token_counter(*shared.value)
        return lambda text: (len(text), count(text.decode()))

    return map_texts(docs, id_col, text_col, "n_bytes long, n_tokens long", start)
