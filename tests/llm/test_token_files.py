"""Token files: the code against a plain Huffman code, and round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import heapq
import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from tastegraph.llm import jobs
from tastegraph.llm.token_files import Code, code_lengths, read_token_files, write_token_files


def huffman_cost(counts):
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        total += joined
        heapq.heappush(heap, joined)
    return total


def best_limited_cost(counts, limit):
    """The least cost over all nondecreasing lengths that leave no code over."""
    counts = sorted((int(c) for c in counts if c), reverse=True)

    def search(i, shortest, room):
        if i == len(counts):
            return 0
        return min((n * counts[i] + search(i + 1, n, room - (1 << limit - n)) for n in range(shortest, limit + 1)
                    if room - (1 << limit - n) >= len(counts) - i - 1), default=float("inf"))

    return search(0, 1, 1 << limit)


def test_code_lengths_are_the_best_within_the_limit():
    rng = np.random.default_rng(1)
    for n in (2, 3, 50, 700):
        counts = (rng.pareto(0.5, n) * 10).astype(np.int64).clip(0, 10**12)
        counts[:2] = 1
        lengths = code_lengths(counts, 40)
        assert (lengths * counts).sum() == huffman_cost(counts) and ((lengths > 0) == (counts > 0)).all()
    for counts in ([1, 1, 2, 4, 8, 16, 32], [5, 5, 5, 5, 5], [0, 1, 100, 1, 3, 0, 9, 1000]):
        for limit in (3, 4, 5):
            lengths = code_lengths(np.array(counts), limit)
            assert lengths.max() <= limit and (lengths * counts).sum() == best_limited_cost(counts, limit)
    assert code_lengths(np.array([0, 7]), 5).tolist() == [0, 1] and code_lengths(np.zeros(3, int), 5).tolist() == [0] * 3
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, int), 2)


def test_ids_survive_the_code():
    rng = np.random.default_rng(2)
    for n, most in ((1, 1), (255, 3), (256, 900), (257, 900), (100_000, 40_000)):
        ids = (rng.random(n) ** 3 * most).astype(np.uint32)
        code = Code(code_lengths(np.bincount(ids), 18))
        assert (code.decode(*code.encode(ids), n) == ids).all()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["The", "lamp,", "RIVER.", "éa", "über...", "don't", "x1", "İı", "é", "<|endoftext|>", "a<|startoftext|>b",
             "42", "—", "日本", " ", " ", "!?.,", "Σας", "ﬁ", "́", "'S"]
    rows = [(i * 7 % 90, "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t", ""]) for _ in range(rng.choice([1, 5, 300]))))
            for i in range(90)]
    return [*rows, (100, None), (101, ""), (102, " \n"), (103, "word. " * 50_000), (7, "again"), (7, "again"), (None, "no id")]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_give_back_what_the_tokenizer_says(spark, rows, scratch, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, ids string, part int").repartition(5)
    write_token_files(docs, path, f"{scratch}/files", 1, block_ids=2000)
    assert spark.read.parquet(f"{scratch}/files/blocks").count() > 5
    got = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(((-1 if doc is None else doc, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
                   for doc, text in rows))
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [-1 if r.doc_id is None else r.doc_id for r in got] == [doc for doc, _ in want]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    write_token_files(docs.limit(0), path, f"{scratch}/empty", 1)
    assert read_token_files(spark, f"{scratch}/empty").count() == 0


def test_documents_are_found_in_their_files(spark, small_dir):
    got = jobs.stored_token_ids(spark, small_dir).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row, doc in zip(got, spark.read.parquet(f"{small_dir}/documents.parquet").orderBy("doc_id").collect(), strict=True):
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
