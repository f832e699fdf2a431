"""SimHash near-duplicates, found by ball hashing.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ
in at most 2r bits have a common variant that differs from each in at most r bits. So every
fingerprint emits all its variants within r flips, equal variants meet, and colliding pairs
are checked. Variants are grouped by their leading bits: a fingerprint is sent once to each
prefix that its variants reach and is expanded there, which shuffles a few dozen rows per
fingerprint instead of thousands.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import attach, linked_groups, local_groups, materialize

BITS = 64
SEED = 42
VARIANTS_PER_GROUP = 2_000_000


def shingle_fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit integer.

    Words are runs without ASCII white space, A-Z in lower case; repeated shingles count. A
    text of fewer words is one shingle; one without words gives zero. A bit is set if more
    than half of the shingle hashes have it.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(tokens))
    hashes = [
        xxhash.xxh64_intdigest(joined[a:b], SEED)
        for a, b in zip(starts[: len(tokens) - size + 1].tolist(), ends[size - 1 :].tolist())
    ]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    chosen = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(chosen).view(">u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", output: str = "fingerprint", words: int = 4) -> DataFrame:
    """Add the SimHash of `text` as a signed long (the same 64 bits)."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [shingle_fingerprint(t.as_py(), words) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.withColumn(output, fingerprint(F.col(text)))


@lru_cache(maxsize=None)
def _flips(bits: int, most: int) -> np.ndarray:
    """All masks over the low `bits` bits with at most `most` set."""
    masks = [sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)]
    return np.array(masks, np.uint64)


def _variants(prints: np.ndarray, bucket: int, prefix_bits: int, radius: int, part: int, parts: int):
    """Variants of `prints` within `radius` flips whose prefix is `bucket`, with their owners.

    Part `part` of `parts` (a power of two) holds the variants whose folded low bits are `part`.
    """
    low_bits = BITS - prefix_bits
    low_mask = np.uint64((1 << low_bits) - 1)
    spent = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(bucket))
    values, owners = [], []
    for used in range(radius + 1):
        members = np.flatnonzero(spent == used)
        if not len(members):
            continue
        masks = _flips(low_bits, radius - used)
        low = prints[members] & low_mask
        folds = _fold(low, parts)
        mask_folds = _fold(masks, parts)
        for fold in np.unique(folds):
            mine = folds == fold
            chosen = masks[mask_folds == (fold ^ part)]
            values.append((low[mine][:, None] ^ chosen[None, :]).ravel())
            owners.append(np.repeat(members[mine], len(chosen)))
    if not values:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(values), np.concatenate(owners)


def _fold(values: np.ndarray, parts: int) -> np.ndarray:
    """A linear hash of the bits to 0 .. parts-1: flipping a bit always changes the same bits."""
    mixed = np.zeros(len(values), np.int64)
    for bit in range(BITS if parts > 1 else 0):
        column = (bit * 0x9E3779B1 >> 7) % parts
        mixed ^= ((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * column
    return mixed


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `max_bits` (even) apart.

    `prints` has one distinct long column `fingerprint`. Fingerprints that share a variant are
    all within the distance of each other, so each group of them is returned as links to its
    smallest member, not as all pairs; no connection is lost.
    """
    radius = max_bits // 2
    per_print = len(_flips(BITS, radius))
    count = prints.count()
    prefix_bits = min(max(ceil(log2(max(count * per_print / VARIANTS_PER_GROUP, 1))), 1), 24)
    low_bits = BITS - prefix_bits
    reach = F.array(*[F.lit(int(m)) for m in _flips(prefix_bits, radius)])
    sent = prints.select(
        "fingerprint",
        F.explode(reach).alias("flip"),
    ).select(
        "fingerprint",
        F.shiftrightunsigned("fingerprint", low_bits).bitwiseXOR(F.col("flip")).alias("bucket"),
        (F.col("flip") == 0).alias("own"),
    )
    crowded = (
        sent.where("own").groupBy("bucket").count()
        .where(F.col("count") * per_print > 4 * VARIANTS_PER_GROUP)
        .select(
            "bucket",
            F.pow(2, F.ceil(F.log2(F.col("count") * per_print / VARIANTS_PER_GROUP))).cast("int").alias("parts"),
        )
    )
    grouped = (
        sent.join(crowded, "bucket", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .drop("own")
    )

    def collide(table: pa.Table) -> pa.Table:
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        bucket, part, parts = (table[c][0].as_py() for c in ("bucket", "part", "parts"))
        values, owners = _variants(prints, bucket, prefix_bits, radius, part, parts)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        same = np.flatnonzero(values[1:] == values[:-1])
        pairs = np.unique(owners[same] * len(prints) + owners[same + 1])
        left, right = pairs // len(prints), pairs % len(prints)
        close = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        root = local_groups(len(prints), left[close], right[close])
        linked = np.flatnonzero(root != np.arange(len(prints)))
        return pa.table(
            {"a": prints[linked].view(np.int64), "b": prints[root[linked]].view(np.int64)}
        )

    return grouped.groupBy("bucket", "part").applyInArrow(collide, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most `max_bits` bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id of the group. Null and empty texts have fingerprint zero and are linked
    like any other; a null doc_id stays null and never names a group that has another id.
    Repeated rows stay repeated; further columns are ignored.
    """
    prints = materialize(
        with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), words=words)
        .select("doc_id", "fingerprint"),
        "simhash-prints",
    )
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")),
        "simhash-distinct",
    )
    groups = linked_groups(near_links(distinct.select("fingerprint"), max_bits), "simhash-links")
    rooted = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", "rows", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(
        rooted.join(least, "root").select("fingerprint", "component_id", "rows"), "simhash-groups"
    )
    return attach(prints, named, "fingerprint", "rows", F.col("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """Drop every document but the one with the smallest id of each near-duplicate group.

    Of rows that repeat that id, all stay. Rows with a null id stay.
    """
    dropped = near_duplicates(docs, doc_id, text, words, max_bits).where("component_id <> doc_id")
    return docs.join(
        dropped.select(F.col("doc_id").alias(doc_id)).distinct(), doc_id, "left_anti"
    ).select(docs.columns)
