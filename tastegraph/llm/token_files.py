"""Token ids in files: each id has a canonical Huffman code of limited length.

The folder holds two Parquet tables. ``code`` gives the length in bits of each
id's code. Codes of one length are consecutive numbers in the order of the ids,
and shorter ones come first, so the lengths say all. ``blocks`` holds the coded
texts in ascending order of their document's id:

    part, first   place of the block: its file part, and how many ids of that part precede it
    docs, sizes   the documents in the block and how many token ids each has
    marks         the bit at which every 256th id starts
    bits          the codes, first bit first

A block holds whole documents and is read without any other. All its stretches
of 256 ids are decoded side by side, one table look-up for each id.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tastegraph.llm.texts import map_texts
from tastegraph.operators.ranking import stable

# A block is closed once it has so many ids; each stretch has so many.
BLOCK, STRETCH = 1 << 18, 256
# A worker remembers so many words, and as many from before.
REMEMBERED = 500_000


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """The lengths of the codes that need the fewest bits in all while none is
    longer than ``max_bits`` (package-merge; Larmore and Hirschberg, 1990).
    What never occurs has length 0."""
    by_count = np.argsort(counts, kind="stable")
    by_count = by_count[counts[by_count] > 0]
    lengths, n = np.zeros(len(counts), np.uint8), len(by_count)
    if n > 1 << max_bits:
        raise ValueError(f"{n} different ids need more than {max_bits} bits")
    if n < 2:
        lengths[by_count] = 1
        return lengths
    single, packages, levels = counts[by_count].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(max_bits):
        merged = np.concatenate([single, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < n)
        packages = merged[order][:len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * n - 2
    for is_single in reversed(levels):
        singles = int(is_single[:taken].sum())
        lengths[by_count[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """The code that belongs to the lengths."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        self.lengths, self.width = lengths.astype(np.uint64), int(lengths.max(initial=1))
        span = np.uint64(1) << (np.uint64(self.width) - self.lengths[used])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[used] = (np.cumsum(span, dtype=np.uint64) - span) >> (np.uint64(self.width) - self.lengths[used])
        # What the next ``width`` bits start with. A lone id leaves half of the table unused.
        self.starts = np.resize(np.repeat(used, span.astype(np.int64)), 1 << self.width) if len(used) else used

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """``(marks, bits)`` of the ids. A code touches at most two words of 32
        bits, and the bits of different codes never overlap, so sums join them."""
        size = self.lengths[ids]
        end = np.cumsum(size, dtype=np.uint64)
        at = end - size
        placed = self.codes[ids] << (64 - (at & 31) - size)
        word, words = (at >> 5).astype(np.int64), int(end[-1] >> 5) + 2 if len(ids) else 0
        joined = (np.bincount(word, placed >> 32, words) + np.bincount(word + 1, placed & 0xFFFFFFFF, words))
        return at[::STRETCH].astype(np.int64), joined.astype(">u4").tobytes()

    def decode(self, marks: np.ndarray, bits: bytes, count: int) -> np.ndarray:
        """The ``count`` ids that ``encode`` was given."""
        # The last stretch may be short; it reads on into zeros.
        words = np.frombuffer(bits + bytes(STRETCH * self.width // 8 + 8), ">u4", len(bits) // 4 + STRETCH * self.width // 32 + 1)
        words = words.astype(np.uint64)
        pairs, at = words[:-1] << 32 | words[1:], marks.astype(np.uint64)
        ids = np.empty((min(STRETCH, count), len(at)), np.uint32)
        for step in ids:
            step[:] = self.starts[pairs[at >> 5] << (at & 31) >> (64 - self.width)]
            at += self.lengths[step]
        return ids.T.reshape(-1)[:count]


class _Letters(dict):
    """How the tokenizer spells single letters before it joins them to tokens."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        text = self.tokenizer.normalizer.normalize_str(chr(letter)) if self.tokenizer.normalizer else chr(letter)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if self.tokenizer.pre_tokenizer else [(text, None)]
        # Letters that come apart are left to the tokenizer, which a blank marks.
        self[letter] = pieces[0][0] if len(pieces) == 1 and text.isalpha() else " "
        return self[letter]


class _Words(dict):
    """The token ids of the words that this worker has met."""

    def __init__(self, tokenizer: Tokenizer, kind: str):
        super().__init__()
        self.tokenizer, self.kind, self.letters, self.earlier = tokenizer, kind, _Letters(tokenizer), {}
        # Whether white space only parts words, a stop after a letter is a word of
        # its own, and a word of letters is what its letters spell.
        self.parts_words = all(self.of(f"{s}Ab{s}{s}c1,{s}") == self.of("Ab") + self.of("c1,") for s in " \t\n\r\f\v")
        self.parts_stops = all(self.of(f"Ab{stop}") == self.of("Ab") + self.of(stop) for stop in ".,")
        self.spells = all(self.of(w) == self.spelt(w) for w in ("Strengths", "Übermäßig", "œuvre", "s", "Ll"))

    def of(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def spelt(self, word: str) -> bytes | None:
        """The ids of a word of Latin letters, straight from the vocabulary.
        Such letters never join into others, which takes accents of their own."""
        if not word.isalpha() or max(word) >= "\u0250" or " " in (spelling := word.translate(self.letters)):
            return None
        return array(self.kind, [t.id for t in self.tokenizer.model.tokenize(spelling)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None and self.parts_stops and word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        if ids is None:
            text = word.decode()
            ids = (self.spelt(text) if self.spells else None) or self.of(text)
        if len(word) <= 100:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _worker_words(definition: str, kind: str) -> _Words:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _Words(tokenizer, kind)


def text_encoder(definition: str, kind: str) -> Callable[[bytes], bytes]:
    """A function from a text to its token ids, each an unsigned number of the
    type that ``array`` calls ``kind``. Where the tokenizer drops white space,
    words are encoded once and remembered."""
    words = _worker_words(definition, kind)
    if words.parts_words:
        return lambda text: b"".join(map(words.__getitem__, text.split()))
    return lambda text: words.of(text.decode())


def _blocks(batches: Iterator[pa.RecordBatch], code: Code, kind: str, block_ids: int) -> Iterator[pa.RecordBatch]:
    docs, texts, first, held = [], [], 0, 0

    def block() -> pa.RecordBatch:
        marks, bits = code.encode(np.concatenate(texts))
        values = [part, first, held, docs, list(map(len, texts)), marks, bits]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    names = ["part", "first", "total", "docs", "sizes", "marks", "bits"]
    for batch in batches:
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(batch.schema.field(0).type), pa.list_(pa.int32()),
                 pa.list_(pa.int64()), pa.binary()]
        for doc, ids, part in zip(*(c.to_pylist() for c in batch.columns)):
            docs.append(doc)
            texts.append(np.frombuffer(ids, kind))
            held += len(texts[-1])
            if held >= block_ids:
                yield block()
                docs, texts, first, held = [], [], first + held, 0
    if docs:
        yield block()


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", max_bits: int = 18, block_ids: int = BLOCK) -> None:
    """Write the token ids of each whole text, and ``end_id`` after each, to
    the new folder ``folder``.

    Special tokens aren't added. Ids are counted over all texts, and the counts
    (no more than the vocabulary has entries) make the code. A null text counts
    as empty; repeated rows are stored repeatedly, rows with a null id first;
    an empty table gives files without rows; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    size = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    kind = "H" if size <= 1 << 16 else "I"
    end = array(kind, [end_id]).tobytes()

    def start():
        encode = text_encoder(definition, kind)
        return lambda text: (encode(text) + end,)

    tokens = stable(map_texts(docs, id_col, text_col, "ids binary", start))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["token", "n"])

    counts = np.zeros(size, np.int64)
    for token, n in tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").sum("n").collect():
        counts[token] = n
    lengths = code_lengths(counts, max_bits)
    spark = docs.sparkSession
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "token int, bits int").coalesce(
        1).write.parquet(f"{folder}/code")
    shared = spark.sparkContext.broadcast(Code(lengths))
    order = [F.col(id_col), F.xxhash64("ids")]
    id_type = tokens.schema[id_col].dataType.simpleString()
    (tokens.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
     .mapInArrow(lambda batches: _blocks(batches, shared.value, kind, block_ids),
                 f"part int, first long, total long, docs array<{id_type}>, sizes array<int>, marks array<long>, bits binary")
     .write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids)`` for each stored text: how many ids all
    texts before it have, how many it has, and the ids as little-endian
    unsigned 32-bit numbers."""
    known = spark.read.parquet(f"{folder}/code").collect()  # no more rows than the vocabulary has
    lengths = np.zeros(max((r.token for r in known), default=0) + 1, np.uint8)
    lengths[[r.token for r in known]] = [r.bits for r in known]
    shared = spark.sparkContext.broadcast(Code(lengths))
    blocks = spark.read.parquet(f"{folder}/blocks")
    id_type = blocks.schema["docs"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, total, docs, sizes, marks, bits = (c[i] for c in batch.columns)
                ids = shared.value.decode(marks.values.to_numpy(), bits.as_py(), total.as_py()).astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy().astype(np.int64))
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [docs.values, pa.repeat(part, len(ends)), pa.array(first.as_py() + starts), pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    [id_col, "part", "first", "n_tokens", "ids"])

    # One row for each file part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("total").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    texts = blocks.mapInArrow(decode, f"`{id_col}` {id_type}, part int, first long, n_tokens long, ids binary")
    return texts.join(F.broadcast(parts), "part").select(
        id_col, (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")
