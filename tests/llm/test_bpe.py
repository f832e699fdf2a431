"""Token ids against the tiktoken library, and back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from dealflow.llm import bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    with open(RANKS, "rb") as file:
        return bpe.Vocabulary(file.read())


def odd_texts() -> list[str | None]:
    rng = random.Random(1)
    letters = "aeiou tnrs.,'  \n\t0123éßñ中文😀²Ⅷ_-  "
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(300)]
    return texts + [None, "", " ", "  \n ", "it's they'll I'D", "<|endoftext|>", "a" * 3000,
                    "".join(rng.choices("abcdefgh", k=5000)), "ÿ" * 1500, "x" * 2047 + " y", "\0\0"]


def test_ids_equal_the_library_and_decode_to_the_text(vocabulary):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    texts = odd_texts()
    for text, ids in zip(texts, vocabulary.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert vocabulary.decode(ids) == (text or "").encode()


def test_heap_and_matrix_merge_alike(vocabulary):
    rng = random.Random(2)
    for size in (1, 2, 9, 500):
        piece = "".join(rng.choices("thaenior", k=size)).encode()
        assert vocabulary.merge_long(piece).tolist() == vocabulary.merge_matrix([piece])[0].tolist()


def test_columns_keep_other_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "Hello there", "a"), (1, "Hello there", "a"), (None, None, None)],
                                 "doc_id long, text string, decoded string").drop("decoded")
    ranks = bpe.read_ranks(docs, RANKS)
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in rows) == [(0, b""), (1, b"Hello there"), (1, b"Hello there")]
    assert bpe.encode(docs.limit(0), ranks).count() == 0
