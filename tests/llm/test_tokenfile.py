"""Token files: packed blocks, random access, and the ids of the tokenizers library."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dealflow.llm import tokenfile
from tests.llm.test_bpe import odd_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 2**32 - 1), st.integers(0, 99)), min_size=1, max_size=1024))
def test_a_block_unpacks_to_its_ids(ids):
    assert tokenfile.unpack_block(tokenfile.pack_block(np.array(ids, np.int64)), len(ids)).tolist() == ids


def test_any_range_of_a_file_can_be_read():
    ids = np.random.default_rng(1).integers(0, 50_000, 70_000)
    data = io.BytesIO()
    writer = tokenfile.TokenFileWriter(data)
    for doc, part in enumerate(np.split(ids, [0, 10, 1034, 66_000])):
        writer.add(doc, part)
    writer.finish()
    file = tokenfile.TokenFile(data, len(data.getvalue()))
    assert file.documents["ids"].tolist() == [0, 10, 1024, 64_966, 4_000]
    for start, stop in ((0, 70_000), (0, 0), (1023, 1025), (69_999, 70_000), (5_000, 9_000)):
        assert file.ids(start, stop).tolist() == ids[start:stop].tolist()


def test_files_hold_the_library_ids_in_id_order(spark, tmp_path):
    texts = odd_texts()
    rows = [(len(texts) - i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    broadcast = tokenfile.read_tokenizer(docs, TOKENIZER)
    got = tokenfile.read_token_files(tokenfile.write_token_files(docs, broadcast, str(tmp_path))).collect()
    library = tokenfile.Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    start = 0
    for (doc_id, text, _), row in zip(sorted(rows), sorted(got)):
        want = library.encode(text or "", add_special_tokens=False).ids + [tokenfile.END_ID]
        assert (row.doc_id, row.start) == (doc_id, start)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        start += len(want)
    empty = tokenfile.write_token_files(docs.limit(0), broadcast, str(tmp_path))
    assert tokenfile.read_token_files(empty).count() == 0


def test_words_are_encoded_once_and_as_in_their_text():
    rng = random.Random(4)
    definition = open(TOKENIZER, encoding="utf-8").read()
    encoder, library = tokenfile.WordEncoder(definition), tokenfile.Tokenizer.from_str(definition)
    # Made-up texts: every mix of white space, letters and signs.
    mixed = ["".join(rng.choices(" \n\t\u00a0\u3000\x1c\x85ab1's.\u6f22", k=rng.randint(0, 20))) for _ in range(3_000)]
    for texts in (["a plain text, a plain text.", "", "plain"], mixed):
        ids, bounds = encoder.encode(pa.array(texts))
        want = [coded.ids for coded in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want
        letters = encoder.letters
        encoder.encode(pa.array(texts))
        assert encoder.letters == letters
