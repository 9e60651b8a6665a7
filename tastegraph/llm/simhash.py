"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

Two fingerprints that differ in at most H bits are linked. The 64 bits are cut
into H + 1 segments that form a ring. The pigeonring principle (Qin and Xiao,
2018) says that from some segment on, every chain of l consecutive segments
differs in at most floor(l * H / (H + 1)) = l - 1 bits. So the chain's first
segment is equal and the second differs in at most one bit, hence in at most
one of its halves: the first segment with either half of the second is the key
under which fingerprints meet. The longer chains are tested next, and only what
is left gets the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.components import connected_components
from tastegraph.llm.texts import map_texts
from tastegraph.operators.ranking import stable

SEED = 42
# Shingles hashed at once, and fingerprints of one key compared in one place.
CHUNK = 1 << 16
BLOCK_ROWS = 10_000


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint, as a signed integer: a bit is set if more than
    half of the shingles' hashes have it. A text without words gives 0."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for done in range(0, total, CHUNK):
        part = np.fromiter(islice(hashes, CHUNK), np.uint64, min(CHUNK, total - done))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def ring_segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, bits)`` of the ``max_bits + 1`` segments."""
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _keys(fingerprint: str, max_bits: int) -> list:
    """The keys of a fingerprint: its place on the ring, the segment there, and
    one half of the segment after it."""
    ring, keys = ring_segments(max_bits), []

    def bits(start: int, size: int):
        return F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << size) - 1))

    for i, (start, size) in enumerate(ring):
        after, width = ring[(i + 1) % len(ring)]
        low = width // 2
        for half, (a, n) in enumerate(((after, low), (after + low, width - low))):
            keys.append(F.struct(F.lit(2 * i + half).alias("place"), bits(start, size).alias("segment"),
                                 bits(a, n).alias("half")))
    return keys


def _chain_near(differing: np.ndarray, place: int, max_bits: int) -> np.ndarray:
    """Positions whose chains from ``place`` on stay within their budgets, the
    last chain being all 64 bits."""
    ring = ring_segments(max_bits)
    left, total = np.arange(len(differing)), np.zeros(len(differing), np.int64)
    for length in range(1, len(ring) + 1):
        start, size = ring[(place + length - 1) % len(ring)]
        mask = np.uint64(((1 << size) - 1) << start)
        total = total + np.bitwise_count(differing[left] & mask)
        near = total <= length - 1
        left, total = left[near], total[near]
    return left


def _spanning_links(prints: np.ndarray, place: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is near each other under one key: a search from
    one fingerprint to the next that looks only at those not yet reached, so
    a group of n gives n - 1 links and not all its pairs."""
    rest, links = np.arange(len(prints)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _chain_near(prints[rest] ^ prints[at], place, max_bits)
            if len(near):
                found = rest[near]
                links += [(at, x) for x in found]
                queue += list(found)
                rest = np.delete(rest, near)
    return links


def link_fingerprints(prints: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints differing in at most
    ``max_bits`` bits, from distinct ``(fingerprint, node)`` rows.

    A key with more than ``block_rows`` fingerprints is cut into blocks, and
    each pair of blocks is compared in a task of its own: no task ever holds
    more than two blocks.
    """
    keyed = prints.select("fingerprint", "node", F.explode(F.array(*_keys("fingerprint", max_bits)))
                          .alias("key")).select("fingerprint", "node", "key.*")
    key = ["place", "segment", "half"]
    large = stable(keyed.groupBy(*key).count().where(F.col("count") > block_rows)
                   .withColumn("blocks", F.ceil(F.col("count") / block_rows).cast("int")).drop("count"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    placed = keyed.join(large, key, "left").withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(-1))).otherwise(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))))
    blocks = [*key, "low", "high"]
    dealt = placed.select("fingerprint", "node", *key,
                          F.when(F.col("other") < 0, -1).otherwise(F.least("own", "other")).alias("low"),
                          F.when(F.col("other") < 0, -1).otherwise(F.greatest("own", "other")).alias("high"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last key may go on in the next batch
        for batch in _with_end(batches):
            if batch is not None:
                held = [np.concatenate(x) for x in zip(held, _columns(batch))] if held else _columns(batch)
            if not held or not len(held[0]):
                continue
            prints, nodes, *keys = held
            new = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
            starts = np.concatenate([[0], new])
            ends = np.append(new, len(prints))
            if batch is not None:
                starts, ends = starts[:-1], ends[:-1]
            a, b = [], []
            for s, e in zip(*(x[ends - starts > 1] for x in (starts, ends))):
                for x, y in _spanning_links(prints[s:e], int(keys[0][s]) // 2, max_bits):
                    a.append(nodes[s + x])
                    b.append(nodes[s + y])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
            held = [x[ends[-1] if len(ends) else 0:] for x in held]

    return (dealt.repartition(*blocks).sortWithinPartitions(*blocks, "fingerprint")
            .mapInArrow(run, "a long, b long"))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    first = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
    return [first, *(batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, batch.num_columns))]


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` is 16 hex digits over shingles of ``shingle`` words.
    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own id included. A null text has no words;
    a text without words has the fingerprint 0 and is linked like any other.
    Copies meet once, as one fingerprint. Rows with a null id link others like
    any row; their component is null if no row in it has an id. Repeated rows each
    get their row, an empty table gives an empty result, and other columns are
    ignored.
    """
    if not 1 <= max_bits <= 15:
        raise ValueError("max_bits must be from 1 to 15")
    prints = stable(map_texts(docs, id_col, text_col, "fingerprint long",
                              lambda: lambda text: (simhash(text, shingle),)))
    # Fingerprints are linked, not ids: a row without an id may join others that have one.
    nodes = stable(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")))
    found = connected_components(link_fingerprints(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits))
    members = stable(nodes.join(found, nodes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    named = members.join(members.groupBy("component").agg(F.min("least").alias("component_id")), "component").select(
        "fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
