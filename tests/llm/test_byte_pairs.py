"""Byte-pair encoding against tiktoken, and exact round trips. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from formcast.llm import queries
from formcast.llm.byte_pairs import BytePairs, PerfectHash, encode_documents, read_ranks
from formcast.llm.text import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain(tokens):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_every_token_has_a_slot_of_its_own(tokens):
    table = PerfectHash(tokens)
    assert sorted(table.token_at) == list(range(len(tokens)))
    rank = {t: i for i, t in enumerate(tokens)}
    for strings in (tokens, [t + b"\x00" for t in tokens], [t[:-1] + b"e" for t in tokens]):
        expected = np.array([rank.get(t, -1) for t in strings])
        lengths = np.array([len(t) for t in strings])
        assert (table.find(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(lengths) - lengths, lengths) == expected).all()


def test_ids_are_tiktokens(tokens, plain):
    rng, own = random.Random(1), BytePairs(tokens)
    signs = "ab Zé1٣²'  \n\t\r.,!?<|endoftext|>中文　\xa0’'sx'll'tre'vé😀\x1c\x85"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)] + ["don't ''s b'll'd", "'", "", "a" * 3000, " " * 3000]
    # Every character next to letters, numbers and spaces, as their kinds decide where texts are cut.
    texts += [f"a{c}1{c} {c}a" for c in map(chr, range(0, sys.maxunicode, 7)) if not "\ud800" <= c <= "\udfff"]
    for block in blocks(pa.array(texts), 200_000):
        ids, bounds = own.encode(block)
        expected = plain.encode_ordinary_batch(texts[block.first : block.first + len(block)], num_threads=1)
        assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == expected


def test_documents_are_encoded_and_read_back(spark, odd, plain):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = queries.document_tokens(spark, odd).collect()
    assert len(found) >= len(texts) > 0
    for r in found:
        ids = np.array(plain.encode_ordinary(texts[r.doc_id]), "<u4")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_odd_rows(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = [(1, None, "a"), (1, None, "a"), (None, "", None), (2, "hello hello", "b")]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, token_ids string"), ranks).collect()
    assert sorted(r.n_tokens for r in found)[:3] == [0, 0, 0] and len(found) == 4
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
