"""Per-key ordered neighbours that stay balanced when one key holds a large share of rows.

A plain `Window.partitionBy(key)` sends every row of a key to one task, so a single hot
key (a monitor that resends one deal, say) becomes one straggler task as big as that
key. `with_neighbors` cuts the (key, order...) sequence into contiguous chunks instead:

1. `chunk_bounds` counts the rows and keeps those whose hash of the sort tuple falls
   below k / count: a sample of about k rows that is the same on every run and does not
   depend on row order or partitioning. Keys whose share of the sample exceeds about
   two chunks get boundaries at every chunk's worth of their sampled rows; a key holding
   a third of the rows is split into about a third as many pieces as there are chunks.
   Other keys stay whole.
2. Each row's chunk is a pure function of the row: 0 unless its key is split (a hash-set
   membership test), else a binary search over that boundary list written as nested
   comparisons with literals. Every branch of the plan and every recomputation after a
   lost executor assigns the same chunk.
3. A window inside each (key, chunk) computes the neighbours. Only keys that are the key
   of a boundary can span chunks; their rows at chunk edges take their neighbours from a
   per-chunk summary of those keys alone (at most twice as many rows as chunks, so it is
   broadcast) through a lag/lead over the chunks of the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealflow.workspace import shared_dir

_KN, _KV, _CHUNK, _POS, _TAIL = "_seq_knull", "_seq_key", "_seq_chunk", "_seq_pos", "_seq_tail"

# Sampled rows per chunk when choosing boundaries.
SAMPLE_PER_CHUNK = 16
HASH_RANGE = 1 << 53


def _chunk_count(df: DataFrame, chunks: int | None) -> int:
    if chunks:
        return chunks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _sort_tuple(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def chunk_bounds(df: DataFrame, cols: Sequence[str], chunks: int | None = None) -> list[Row]:
    """Boundaries that split every key holding more than about two chunks' worth of rows
    (a chunk is 1 / `chunks` of all rows) into pieces of about one chunk each.

    The sample holds about `chunks * SAMPLE_PER_CHUNK` rows of the sort columns only;
    keys below the threshold get no boundary and stay whole.
    """
    n = _chunk_count(df, chunks)
    k = n * SAMPLE_PER_CHUNK
    types = {f.name: f.dataType for f in df.schema.fields}
    # Timestamps travel as epoch microseconds, so no time zone touches the boundaries.
    plain = [
        F.unix_micros(c).alias(c) if isinstance(types[c], T.TimestampType) else F.col(c)
        for c in cols
    ]
    total = df.count()
    if total == 0:
        return []
    # Keep each row when its hash, scaled to [0, 1), falls below k / total: a sample of
    # about k rows whatever the input's partitioning, and the same rows on every run.
    unit = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(HASH_RANGE)) / F.lit(float(HASH_RANGE))
    share = min(1.0, k / total)
    # The sample is small, so it is sorted in one task rather than by a global sort.
    sample = (
        df.where(unit < F.lit(share))
        .select(*plain)
        .repartition(1)
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in cols])
        .collect()
    )
    per_chunk = max(len(sample) // n, 1)
    bounds: list[Row] = []
    for _, group in groupby(sample, key=lambda r: r[0]):
        rows = list(group)
        if len(rows) < 2 * per_chunk:
            continue
        for i in range(per_chunk, len(rows), per_chunk):
            if not bounds or tuple(rows[i]) != tuple(bounds[-1]):
                bounds.append(rows[i])
    return bounds


def _literal(value: object, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(value).cast("long"))
    return F.lit(value).cast(dtype)


def split_keys(key: str, bounds: Sequence[Row], dtype: T.DataType) -> Column:
    """True on rows whose key has boundaries: the only keys split over chunks."""
    values = sorted({b[0] for b in bounds if b[0] is not None})
    cond = F.col(key).isin(*[_literal(v, dtype) for v in values]) if values else F.lit(False)
    if any(b[0] is None for b in bounds):
        cond = cond | F.col(key).isNull()
    return cond


def _spanning_groups(bounds: Sequence[Row]) -> Column:
    """`split_keys` on the (null flag, key text) group columns."""
    values = sorted({str(b[0]) for b in bounds if b[0] is not None})
    cond = (~F.col(_KN) & F.col(_KV).isin(*values)) if values else F.lit(False)
    if any(b[0] is None for b in bounds):
        cond = cond | F.col(_KN)
    return cond


def chunk_of(df: DataFrame, cols: Sequence[str], bounds: Sequence[Row]) -> Column:
    """The chunk of each row: for a split key, the number of boundaries at or below its
    sort tuple (a binary search over literals); 0 for every other key."""
    types = {f.name: f.dataType for f in df.schema.fields}
    if not bounds:
        return F.lit(0)
    row = _sort_tuple(cols)
    lits = [
        F.struct(*[_literal(b[i], types[c]).alias(c) for i, c in enumerate(cols)]) for b in bounds
    ]

    def search(lo: int, hi: int) -> Column:
        # chunk in [lo, hi]; chunk j starts at bounds[j - 1]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(row < lits[mid - 1], search(lo, mid - 1)).otherwise(search(mid, hi))

    return F.when(split_keys(cols[0], bounds, types[cols[0]]), search(0, len(bounds))).otherwise(F.lit(0))


def with_neighbors(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    prev: Sequence[str] = (),
    following: Sequence[str] = (),
    position: str | None = None,
    prior_max: Sequence[str] = (),
    prior_last: Sequence[str] = (),
    chunks: int | None = None,
    bounds: Sequence[Row] | None = None,
    keep_chunks: bool = False,
    summary_source: DataFrame | None = None,
) -> DataFrame:
    """Add neighbour columns within each key, in `order` (ascending, nulls first).

    - `prev_<c>` for c in `prev`: c of the previous row of the same key (null on the first).
    - `next_<c>` for c in `following`: c of the next row of the same key (null on the last).
    - `position`: the row's 1-based place within its key, if a name is given.
    - `prior_max_<c>` for c in `prior_max`: the largest c among earlier rows of the key.
    - `prior_last_<c>` for c in `prior_last`: the last c among earlier rows that is not null.

    A null key forms one group. Rows that tie on the whole order are ordered arbitrarily,
    so callers pass an order that is unique within a key. `bounds` may be reused from
    `chunk_bounds` of a superset of the rows with the same key and order.

    With `keep_chunks`, the output keeps its chunk columns; passing such output (or a
    filter of it) back in with the same `bounds` reuses them. `summary_source` may give
    the same rows as `df` for the split keys only (computed apart, from a filtered
    input), so that the chunk-edge summary does not recompute all of `df`.
    """
    sort_cols = [key, *order]
    if bounds is None:
        bounds = chunk_bounds(df, sort_cols, chunks)
    group = [_KN, _KV, _CHUNK]
    base_cols = [c for c in df.columns if c not in group]
    if all(c in df.columns for c in group):
        chunked = df
    else:
        chunked = (
            df.withColumn(_CHUNK, chunk_of(df, sort_cols, bounds))
            .withColumn(_KN, F.col(key).isNull())
            .withColumn(_KV, F.coalesce(F.col(key).cast("string"), F.lit("")))
        )
    w = Window.partitionBy(*group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local_cols: list[Column] = [
        F.row_number().over(w).alias(_POS),
        F.lead(F.lit(1)).over(w).isNull().alias(_TAIL),
    ]
    local_cols += [F.lag(c).over(w).alias(f"_seq_lag_{c}") for c in prev]
    local_cols += [F.lead(c).over(w).alias(f"_seq_lead_{c}") for c in following]
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols += [F.max(c).over(before).alias(f"_seq_pmax_{c}") for c in prior_max]
    local_cols += [F.last(c, ignorenulls=True).over(before).alias(f"_seq_plast_{c}") for c in prior_last]
    local = chunked.select("*", *local_cols)

    # Only a key that is the key of some boundary can span two chunks, so only those
    # keys need values carried across chunks. Their summary has one row per (key,
    # chunk) and at most 2 * (len(bounds) + 1) rows in all, so it is broadcast; every
    # other key lies inside one chunk and needs no carry.
    # Written on the window's partition columns, so that Catalyst can push it through
    # an earlier pass's window and join when this pass reads that pass's output.
    spanning = _spanning_groups(bounds)
    ordering = _sort_tuple(order)
    aggs: list[Column] = [F.count(F.lit(1)).alias("_seq_n")]
    if prev:
        aggs.append(F.max_by(F.struct(*prev), ordering).alias("_seq_last"))
    if following:
        aggs.append(F.min_by(F.struct(*following), ordering).alias("_seq_first"))
    aggs += [F.max(c).alias(f"_seq_cmax_{c}") for c in prior_max]
    aggs += [F.max_by(c, F.when(F.col(c).isNotNull(), ordering)).alias(f"_seq_clast_{c}") for c in prior_last]
    source = chunked if summary_source is None else summary_source
    summary = source.where(spanning).groupBy(*group).agg(*aggs)

    ws = Window.partitionBy(_KN, _KV).orderBy(_CHUNK)
    earlier = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols: list[Column] = [
        F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_base")
    ]
    if prev:
        carry_cols.append(F.lag("_seq_last").over(ws).alias("_seq_carry_prev"))
    if following:
        carry_cols.append(F.lead("_seq_first").over(ws).alias("_seq_carry_next"))
    carry_cols += [F.max(f"_seq_cmax_{c}").over(earlier).alias(f"_seq_cpmax_{c}") for c in prior_max]
    carry_cols += [
        F.last(f"_seq_clast_{c}", ignorenulls=True).over(earlier).alias(f"_seq_cplast_{c}") for c in prior_last
    ]
    carry = summary.select(*group, *carry_cols)

    joined = local.join(F.broadcast(carry), group, "left")
    out: list[Column] = [F.col(c) for c in base_cols]
    first = F.col(_POS) == 1
    for c in prev:
        out.append(
            F.when(first, F.col("_seq_carry_prev").getField(c))
            .otherwise(F.col(f"_seq_lag_{c}"))
            .alias(f"prev_{c}")
        )
    for c in following:
        out.append(
            F.when(F.col(_TAIL), F.col("_seq_carry_next").getField(c))
            .otherwise(F.col(f"_seq_lead_{c}"))
            .alias(f"next_{c}")
        )
    if position:
        out.append((F.coalesce(F.col("_seq_base"), F.lit(0)) + F.col(_POS)).cast("long").alias(position))
    for c in prior_max:
        out.append(
            F.greatest(F.col(f"_seq_pmax_{c}"), F.col(f"_seq_cpmax_{c}")).alias(f"prior_max_{c}")
        )
    for c in prior_last:
        out.append(F.coalesce(f"_seq_plast_{c}", f"_seq_cplast_{c}").alias(f"prior_last_{c}"))
    if keep_chunks:
        out += [F.col(c) for c in group]
    return joined.select(*out)



def latest_per_key(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                   prefix: str = "last_") -> DataFrame:
    """The columns of each key's last row in `order` (nulls first), one row per key.

    An aggregate (`max_by`) with partial aggregation, so a hot key is combined on the
    map side before the shuffle.
    """
    ordering = _sort_tuple(order)
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_picked")
    return df.groupBy(key).agg(picked).select(
        key, *[F.col("_picked").getField(c).alias(f"{prefix}{c}") for c in columns]
    )


def with_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add each row's 1-based place in the whole table in `order`.

    The rows are sorted over range partitions and stored; each row's place is its place in its
    partition plus the rows of the partitions before it, of which there is one count each.
    """
    shared_dir(df.sparkSession)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), local.alias("_place")).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return ordered.join(F.broadcast(starts), "_part").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + F.col("_place") + 1).alias(position)
    )
