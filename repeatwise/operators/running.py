"""Running and sliding aggregates that stay balanced when one key is very hot.

A plain ``Window.partitionBy(user)`` sends every event of a user to one task,
so a single account holding a large share of the log would serialise the job.
These operators cut each key's timeline into fixed-width chunks and compute

* the total of each chunk with an ordinary (partially aggregated) group-by,
* the running total over earlier chunks with a window over the chunk table,
  which has one row per (key, chunk) and is small, and
* the running total inside a chunk with a window partitioned by (key, chunk).

The final value is the combination of the two. Every heavy step is
partitioned by (key, chunk), so a hot key is spread over as many tasks as it
has chunks. Keys with few rows need one chunk only: many small chunks cost
more than the rows in them. The aggregates must be decomposable: sum, min or max (a count is
a sum of ones; a "latest row" is the max of a struct led by its time).

:func:`running_aggregate` and :func:`running_aggregates_by_user_and_pair` carry
the earlier-chunk totals as extra rows, so that one shuffle of the rows serves
all totals; :func:`sliding_aggregate` handles a trailing window of fixed length
and :func:`sliding_aggregates_by_user_and_pair` applies it to busy users only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repeatwise.functions.time import epoch_micros

_AGG = {"sum": F.sum, "min": F.min, "max": F.max}

#: Chunk of rows whose key has no other chunk, so that no totals need to be carried to them.
ONLY_CHUNK = -(2**63)

Spec = tuple[str, str, str]  # (output column, "sum" | "min" | "max", input column)


def _combine_many(kind: str, parts: list[Column]) -> Column:
    if kind == "sum":
        total = F.coalesce(parts[0], F.lit(0))
        for p in parts[1:]:
            total = total + F.coalesce(p, F.lit(0))
        return total
    return (F.least if kind == "min" else F.greatest)(*parts)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    specs: Sequence[Spec],
    chunk: Column,
) -> DataFrame:
    """Add, for every row, the aggregate over rows of the same key with order value <= its own.

    Ties are included (a RANGE frame), so rows with equal order values get
    equal results. ``chunk`` must be non-decreasing in ``order_col`` within a
    key (for example the day of a timestamp), so that all ties share a chunk.
    Rows with a null key or chunk are dropped.
    """
    known = reduce(and_, [F.col(k).isNotNull() for k in keys], chunk.isNotNull())
    return running_aggregates_by_user_and_pair(df.where(known), keys, [], order_col, specs, [], chunk)


def sliding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    lookback_micros: int,
    specs: Sequence[Spec],
    chunk_micros: int,
) -> DataFrame:
    """Add, for every row, the aggregate over rows of its key with ts in [ts - lookback, ts].

    Both bounds and ties are included. ``lookback_micros`` must be a whole
    multiple k of ``chunk_micros``. For a row at t in chunk c the window is

    * the head of chunk c, rows with ts <= t,
    * the whole chunks c-k+1 .. c-1, from a window over the small chunk table, and
    * the tail of chunk c-k, rows with ts >= t - lookback.

    The tail is found without a join: every row also sends a copy of itself,
    shifted forward by the lookback, to chunk c+k, so the tail of a row's
    window is the set of shifted copies at or after it in its own chunk. Head
    and tail are windows partitioned by (key, chunk), in rising and in falling
    order: both grow row by row, while a frame that ends with its partition
    would be added up anew for each row.
    """
    if lookback_micros % chunk_micros or lookback_micros < chunk_micros:
        raise ValueError("lookback must be a whole, positive multiple of the chunk width")
    k = lookback_micros // chunk_micros
    keys = list(keys)
    cols = df.columns
    c, t = "_chunk", "_t_us"
    srcs = sorted({src for _, _, src in specs})
    data = df.withColumn(t, epoch_micros(ts_col)).withColumn(c, F.floor(F.col(t) / F.lit(chunk_micros)).cast("bigint"))

    totals = data.groupBy(*keys, c).agg(*[_AGG[kind](F.col(src)).alias(f"_t_{out}") for out, kind, src in specs])
    between = Window.partitionBy(*keys).orderBy(c).rangeBetween(-(k - 1), -1)
    middle = totals.select(
        *keys, c, *[_AGG[kind](F.col(f"_t_{out}")).over(between).alias(f"_m_{out}") for out, kind, _ in specs]
    )

    originals = data.select(
        *cols, c, t, F.lit(False).alias("_copy"),
        *[F.col(s).alias(f"_o_{s}") for s in srcs],
        *[F.lit(None).cast(data.schema[s].dataType).alias(f"_s_{s}") for s in srcs],
    )
    copies = data.select(
        *keys, (F.col(c) + k).alias(c), (F.col(t) + lookback_micros).alias(t), F.lit(True).alias("_copy"),
        *[F.lit(None).cast(data.schema[s].dataType).alias(f"_o_{s}") for s in srcs],
        *[F.col(s).alias(f"_s_{s}") for s in srcs],
    )
    line = originals.unionByName(copies, allowMissingColumns=True)
    chunks = Window.partitionBy(*keys, c)
    head = chunks.orderBy(t).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    tail = chunks.orderBy(F.desc(t)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    framed = line.select(
        *cols, c, "_copy",
        *[_AGG[kind](F.col(f"_o_{src}")).over(head).alias(f"_h_{out}") for out, kind, src in specs],
        *[_AGG[kind](F.col(f"_s_{src}")).over(tail).alias(f"_s_{out}") for out, kind, src in specs],
    ).where(~F.col("_copy"))
    joined = framed.join(middle, on=[*keys, c], how="inner")
    return joined.select(
        *cols,
        *[
            _combine_many(kind, [F.col(f"_s_{out}"), F.col(f"_m_{out}"), F.col(f"_h_{out}")]).alias(out)
            for out, kind, _ in specs
        ],
    )


def sliding_aggregates_by_user_and_pair(
    df: DataFrame,
    busy: DataFrame,
    user_keys: Sequence[str],
    pair_keys: Sequence[str],
    ts_col: str,
    lookback_micros: int,
    user_specs: Sequence[Spec],
    pair_specs: Sequence[Spec],
    chunk_micros: int,
) -> DataFrame:
    """Trailing aggregates per user and per (user, pair), as :func:`sliding_aggregate` gives them for either.

    Most users have few rows in any window. These are added up for each row
    after a single shuffle by user. Only the users in ``busy`` take the chunks.
    """
    ukeys, pkeys = list(user_keys), [*user_keys, *pair_keys]
    specs = [*user_specs, *pair_specs]
    quiet = df.where(reduce(and_, [F.col(k).isNotNull() for k in [*pkeys, ts_col]])).join(busy, ukeys, "left_anti").withColumn("_t_us", epoch_micros(ts_col))
    by_user, by_pair = (Window.partitionBy(*keys).orderBy("_t_us").rangeBetween(-lookback_micros, Window.currentRow) for keys in (ukeys, pkeys))
    framed = quiet.select(
        *df.columns,
        *[_AGG[kind](F.col(src)).over(by_user).alias(out) for out, kind, src in user_specs],
        *[_AGG[kind](F.col(src)).over(by_pair).alias(out) for out, kind, src in pair_specs],
    ).withColumns({out: F.coalesce(F.col(out), F.lit(0)) for out, kind, _ in specs if kind == "sum"})
    if busy.isEmpty():
        return framed
    cut = sliding_aggregate(df.join(busy, ukeys, "left_semi"), ukeys, ts_col, lookback_micros, user_specs, chunk_micros)
    return framed.unionByName(sliding_aggregate(cut, pkeys, ts_col, lookback_micros, pair_specs, chunk_micros))


def running_aggregates_by_user_and_pair(
    df: DataFrame,
    user_keys: Sequence[str],
    pair_keys: Sequence[str],
    order_col: str,
    user_specs: Sequence[Spec],
    pair_specs: Sequence[Spec],
    chunk: Column,
) -> DataFrame:
    """Running aggregates per user and per (user, pair) with a single shuffle of the rows.

    Same results as :func:`running_aggregate` applied with ``user_keys`` and
    then with ``user_keys + pair_keys``. The totals of earlier chunks travel
    as "carry" rows: one per (user, chunk) and one per (user, pair, chunk)
    after the first, unioned into the rows and ordered first in their chunk, so both running
    windows (partitioned by (user, chunk) and by (user, chunk, pair)) find
    them in place. Rows are shuffled once, by (user, chunk); pair keys of
    real rows must not be null.
    """
    ukeys, pkeys = list(user_keys), list(pair_keys)
    cols = df.columns
    c = "_chunk"
    data = df.withColumn(c, chunk)

    def carry(keys: list[str], specs: Sequence[Spec]) -> DataFrame:
        totals = data.where(F.col(c) != ONLY_CHUNK).groupBy(*keys, c).agg(*[_AGG[k](F.col(src)).alias(f"_t_{out}") for out, k, src in specs])
        chunks = Window.partitionBy(*keys).orderBy(c)
        earlier = chunks.rowsBetween(Window.unboundedPreceding, -1)
        sums = [_AGG[k](F.col(f"_t_{out}")).over(earlier).alias(f"_c_{out}") for out, k, _ in specs]
        return totals.select(*keys, c, *sums, F.row_number().over(chunks).alias("_nth")).where("_nth > 1")

    def as_rows(frame: DataFrame, specs: Sequence[Spec], is_user: bool) -> DataFrame:
        values = {f"_c_{out}": F.col(f"_c_{out}") for out, _, _ in specs}
        out_cols = [F.col(k) for k in ukeys]
        out_cols += [F.lit(None).cast(data.schema[k].dataType).alias(k) if is_user else F.col(k) for k in pkeys]
        out_cols += [F.col(c), F.lit(0).alias("_first")]
        for out, _, _ in [*user_specs, *pair_specs]:
            if f"_c_{out}" in values:
                out_cols.append(F.col(f"_c_{out}").alias(f"_m_{out}"))
        return frame.select(*out_cols)

    real = data.select(
        *cols, c, F.lit(1).alias("_first"), *[F.col(src).alias(f"_m_{out}") for out, _, src in [*user_specs, *pair_specs]]
    )
    line = real.unionByName(as_rows(carry(ukeys, user_specs), user_specs, True), allowMissingColumns=True)
    if pair_specs:
        line = line.unionByName(as_rows(carry(ukeys + pkeys, pair_specs), pair_specs, False), allowMissingColumns=True)
    order = [F.col("_first"), F.col(order_col)]
    by_user = Window.partitionBy(*ukeys, c).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_pair = Window.partitionBy(*ukeys, c, *pkeys).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    framed = line.select(
        *cols,
        "_first",
        *[_AGG[k](F.col(f"_m_{out}")).over(by_user).alias(out) for out, k, _ in user_specs],
        *[_AGG[k](F.col(f"_m_{out}")).over(by_pair).alias(out) for out, k, _ in pair_specs],
    )
    return framed.where(F.col("_first") == 1).select(
        *cols, *[(F.coalesce(F.col(out), F.lit(0)) if k == "sum" else F.col(out)).alias(out) for out, k, _ in [*user_specs, *pair_specs]]
    )
