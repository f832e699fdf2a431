"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector binds its letters'
vectors, each rotated by its place, by multiplication; a text's vector is the sum over its
n-grams; a language's prototype bundles the texts of that language. The language whose
prototype has the largest cosine with a text is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import text_blocks

DIMENSIONS = 1024
NGRAM = 3
TEXTS_PER_LANGUAGE = 2000
UNKNOWN = "und"
GRAMS_AT_ONCE = 2048
#: Text whose n-grams are held at once.
BYTES_AT_ONCE = 1 << 18
BOUNDARY = 32


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For every code point, the lower-case letter it stands for, or a word boundary."""
    table = np.full(0x110000, BOUNDARY, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """One vector of +1/-1 per letter, computed from its code point alone."""
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    x = letters.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + (lanes + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(29))) * np.uint64(factor)
    x ^= x >> np.uint64(32)
    return np.unpackbits(x.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Vectors of n-grams given as packed letters, 21 bits each, first letter highest."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for place in range(NGRAM):
        letters = (grams >> np.uint64(21 * place)) & np.uint64(0x1FFFFF)
        distinct, index = np.unique(letters, return_inverse=True)
        bound *= np.roll(_letter_vectors(distinct), place, axis=1)[index]
    return bound.astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """One vector per text; all zero for a text without letters."""
    owners, grams = [], []
    for row, text in enumerate(texts):
        points = np.frombuffer((text or "").encode("utf-32-le"), np.uint32)
        letters = np.concatenate(([BOUNDARY], _letter_table()[points], [BOUNDARY])).astype(np.uint64)
        inner = letters != BOUNDARY
        if not inner.any():
            continue
        letters = letters[np.concatenate(([True], inner[1:] | inner[:-1]))]
        packed = letters[: 1 - NGRAM].copy()
        for place in range(1, NGRAM):
            packed = (packed << np.uint64(21)) | letters[place : len(letters) - NGRAM + 1 + place]
        grams.append(packed)
        owners.append(np.full(len(packed), row))
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not grams:
        return vectors
    distinct, index = np.unique(np.concatenate(grams), return_inverse=True)
    cells, counts = np.unique(index * len(texts) + np.concatenate(owners), return_counts=True)
    for start in range(0, len(distinct), GRAMS_AT_ONCE):
        stop = min(start + GRAMS_AT_ONCE, len(distinct))
        a, b = np.searchsorted(cells, (start * len(texts), stop * len(texts)))
        rows, where = np.unique(cells[a:b] % len(texts), return_inverse=True)
        block = np.zeros((len(rows), stop - start), np.float32)
        block[where, cells[a:b] // len(texts) - start] = counts[a:b]
        vectors[rows] += block @ _gram_vectors(distinct[start:stop])
    return vectors


def learn_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """Prototype vector of every language in `docs`, a table of texts labelled with `lang`.

    Learns from at most about `texts_per_language` different texts of each language, chosen
    by a hash of the text; all texts of a rarer language. Rows without text or label are left
    out. Only one vector per language comes to the driver.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    chosen = labelled.join(F.broadcast(counts), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * F.col("count") < texts_per_language << 20
    ).select("text", "lang").distinct()

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for block in text_blocks(batches, "text", BYTES_AT_ONCE):
            signs = np.sign(text_vectors(block.column("text").to_pylist())).astype(np.int64)
            labels = np.array(block.column("lang").to_pylist(), object)
            for label in set(labels):
                sums[label] = sums.get(label, 0) + signs[labels == label].sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_pydict(
                {"lang": list(sums), "vector": [v.tolist() for v in sums.values()]},
                pa.schema([("lang", pa.string()), ("vector", pa.list_(pa.int64()))]),
            )

    parts = chosen.mapInArrow(bundle, "lang string, vector array<long>")
    cells = parts.select("lang", F.posexplode("vector").alias("place", "value"))
    summed = cells.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = summed.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("cells"))
    profiles = {r.lang: np.array([c.value for c in r.cells], np.float64) for r in rows.collect()}
    return {k: profiles[k] for k in sorted(profiles) if profiles[k].any()}


def with_language(
    docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text", output: str = "language"
) -> DataFrame:
    """Add a struct `output` (lang, score) with the predicted language of each whole text.

    `score` is the cosine with the language's prototype, from 0 to 1. A text that is null or
    has no letters, and every text if there are no profiles, gets 'und' and 0. Equal cosines
    go to the first language in alphabetical order.
    """
    names = np.array(list(profiles) or [UNKNOWN], object)
    stacked = np.stack(list(profiles.values())) if profiles else np.zeros((1, DIMENSIONS))
    units = stacked / np.maximum(np.linalg.norm(stacked, axis=1, keepdims=True), 1e-12)

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        labels, scores = [], []
        for block in text_blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", BYTES_AT_ONCE):
            vectors = text_vectors(block.column(0).to_pylist()).astype(np.float64)
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ units.T / np.maximum(norms, 1e-12)[:, None]
            best = cosines.argmax(axis=1)
            known = norms > 0
            labels.extend(np.where(known, names[best], UNKNOWN))
            scores.extend(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    # Otherwise a filter on the language would predict anew, in Python workers of its own.
    return docs.withColumn(output, predict.asNondeterministic()(F.col(text)))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is kept out of learning, chosen by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))
