"""Row-offset features over ordered groups: lags, trailing means and moving
averages, computed without putting a whole group in one task.

``Window.partitionBy(key)`` sorts each group inside one task, so a hot key
(a popular route, one big customer) serialises the job. ``sequential_features``
instead range-partitions on ``(keys, order)``: a hot group is split across
many tasks. Frames only look back a bounded number of rows ``H``, so a task
needs at most the ``H`` rows that precede its first row. Those come from a
small halo table: for every partition, the last ``H`` rows and values of its last group
(at most twice ``H`` times the partition count, a size bound that does not grow with
the data), collected once and broadcast. Each task then prepends the halo of
its first group and computes every feature with prefix sums in numpy.

The order must end in a unique column so that positions are deterministic.
The plain window versions below are kept as the simple, single-task-per-group
definitions and are used to test the partitioned one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import cut_lineage, ship_library


@dataclass(frozen=True)
class Lag:
    """``value`` ``k`` rows earlier in the group; NULL for the first ``k`` rows."""

    name: str
    k: int


@dataclass(frozen=True)
class TrailingMean:
    """Mean of the ``n`` rows before the current one (the current row too when
    ``include_current``). With ``full`` the mean is NULL unless all ``n`` rows
    exist and are non-NULL; otherwise it is the mean of the non-NULL values
    among up to ``n`` rows, NULL when there are none. With ``skip_null`` only
    rows with a value count towards ``n``, so a row without one can read the
    mean of the latest ``n`` values and never pushes one out for later rows."""

    name: str
    n: int
    full: bool = False
    include_current: bool = False
    skip_null: bool = False


Feature = Lag | TrailingMean


def _span(f: Feature) -> int:
    if isinstance(f, Lag):
        return f.k
    return f.n if not f.include_current else max(f.n - 1, 0)


def _sort_cols(keys: Sequence[str], order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in [*keys, *order]]


def _group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Boolean array: row starts a new group (NULL keys compare equal)."""
    n = len(pdf)
    starts = np.zeros(n, dtype=bool)
    if n == 0:
        return starts
    starts[0] = True
    for k in keys:
        col = pdf[k]
        prev = col.shift(1)
        both_null = col.isna().to_numpy() & prev.isna().to_numpy()
        differ = (col != prev).to_numpy() & ~both_null
        starts |= differ
    starts[0] = True
    return starts


def _carried(frame: pd.DataFrame, keys: Sequence[str], value: str, rows: int) -> pd.DataFrame:
    """What later rows of the last group can look back on: its last ``rows`` rows and last ``rows`` values."""
    last_start = int(np.flatnonzero(_group_starts(frame, keys))[-1])
    group = frame.iloc[last_start:]
    kept = np.arange(len(group)) >= len(group) - rows
    kept[np.flatnonzero(group[value].notna().to_numpy())[-rows:]] = True
    return group[kept].reset_index(drop=True)


def _compute(frame: pd.DataFrame, keys, value: str, features: Sequence[Feature]) -> pd.DataFrame:
    n = len(frame)
    starts = _group_starts(frame, keys)
    group_id = np.cumsum(starts) - 1
    first_index = np.flatnonzero(starts)[group_id]
    pos = np.arange(n) - first_index  # position within the group in this frame
    raw = pd.to_numeric(frame[value], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
    present = ~np.isnan(raw)
    vals = np.where(present, raw, 0.0)
    csum = np.concatenate([[0.0], np.cumsum(vals)])
    ccnt = np.concatenate([[0], np.cumsum(present.astype(np.int64))])
    idx = np.arange(n)
    value_sum = np.concatenate([[0.0], np.cumsum(raw[present])])
    out = {}
    for f in features:
        if isinstance(f, Lag):
            ok = pos >= f.k
            src = np.where(ok, idx - f.k, 0)
            lagged = np.where(ok & present[src], raw[src], np.nan)
            out[f.name] = lagged
        elif f.skip_null:
            end = ccnt[idx + f.include_current]
            count = np.minimum(end - ccnt[first_index], f.n)
            with np.errstate(invalid="ignore", divide="ignore"):
                out[f.name] = np.where(count > 0, (value_sum[end] - value_sum[end - count]) / count, np.nan)
        else:
            end = idx + 1 if f.include_current else idx  # exclusive
            avail = pos + 1 if f.include_current else pos
            width = np.minimum(avail, f.n)
            start = end - width
            total = csum[end] - csum[start]
            count = ccnt[end] - ccnt[start]
            with np.errstate(invalid="ignore", divide="ignore"):
                mean = total / count
            if f.full:
                valid = (width == f.n) & (count == f.n)
            else:
                valid = count > 0
            out[f.name] = np.where(valid, mean, np.nan)
    res = frame.copy()
    for name, arr in out.items():
        res[name] = arr
    return res


def sequential_features(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    features: Sequence[Feature],
    partitions: int | None = None,
) -> DataFrame:
    """Add lag and trailing-mean columns of ``value`` within groups of ``keys``
    ordered by ``order``; offsets count rows. Feature columns are doubles for
    means and keep ``value``'s type for lags."""
    spark = df.sparkSession
    ship_library(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    halo_rows = max([_span(f) for f in features] + [0])
    keys = list(keys)
    order = list(order)
    sort_cols = _sort_cols(keys, order)
    # Both passes must see identical partitions, so the range-partitioned,
    # sorted rows are checkpointed once; this also cuts the lineage.
    ranged = cut_lineage(df.repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(*sort_cols))

    carry_cols = [*keys, *order, value]
    carry_schema = T.StructType(
        [T.StructField("_pid", T.IntegerType())] + [df.schema[c] for c in carry_cols]
    )

    def tails(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        tail = None
        for pdf in batches:
            if len(pdf) and halo_rows > 0:
                tail = _carried(pdf if tail is None else pd.concat([tail, pdf], ignore_index=True), keys, value, halo_rows)
        if tail is not None:
            out = tail[carry_cols].copy()
            out.insert(0, "_pid", pid)
            yield out

    if halo_rows > 0:
        halo = ranged.select(*carry_cols).mapInPandas(tails, carry_schema).toPandas()
    else:
        halo = pd.DataFrame(columns=["_pid", *carry_cols])
    halo_bc = spark.sparkContext.broadcast(halo)

    lag_types = {f.name: df.schema[value].dataType for f in features if isinstance(f, Lag)}
    out_fields = list(df.schema.fields)
    for f in features:
        dtype = lag_types.get(f.name, T.DoubleType())
        out_fields.append(T.StructField(f.name, dtype, True))
    out_schema = T.StructType(out_fields)
    feature_names = [f.name for f in features]

    def halo_for(first_row: pd.Series, pid: int) -> pd.DataFrame:
        h = halo_bc.value
        if len(h) == 0:
            return h.iloc[0:0]
        mask = h["_pid"] < pid
        for k in keys:
            v = first_row[k]
            if pd.isna(v):
                mask &= h[k].isna()
            else:
                mask &= h[k] == v
        rows = h[mask].sort_values(["_pid", *order], kind="stable")
        return (_carried(rows, keys, value, halo_rows) if len(rows) else rows).drop(columns=["_pid"])

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            pdf = pdf.reset_index(drop=True)
            if carry is None:
                carry = halo_for(pdf.iloc[0], pid)[carry_cols].reset_index(drop=True)
            frame = pd.concat([carry, pdf[carry_cols]], ignore_index=True)
            result = _compute(frame, keys, value, features)
            out = pdf.copy()
            for name in feature_names:
                out[name] = result[name].to_numpy()[len(carry):]
            for name, dtype in lag_types.items():
                if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
                    out[name] = pd.array(
                        [None if np.isnan(v) else int(v) for v in out[name].to_numpy()], dtype="Int64"
                    )
            carry = _carried(frame, keys, value, halo_rows) if halo_rows > 0 else frame.iloc[0:0]
            yield out

    return ranged.mapInPandas(compute, out_schema)


# --- plain window definitions --------------------------------------------------


def lag_window(df: DataFrame, keys, order, value: str, k: int, name: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(name, F.lag(value, k).over(w))


def trailing_mean_window(
    df: DataFrame, keys, order, value: str, n: int, name: str, full: bool = False, include_current: bool = False
) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
    mean = F.avg(value).over(frame)
    if full:
        mean = F.when(F.count(value).over(frame) == n, mean)
    return df.withColumn(name, mean)
