"""Order-dependent float32 folds, reproducing single-precision arithmetic exactly.

Two folds are defined by their order and cannot be re-associated:

- the running truncated total: ``t = int(float(t) + m)`` per line, where the
  addition is rounded to float32 and the conversion truncates toward zero
  (NaN gives 0, values beyond 32 bits clamp to the ends);
- the float32 running sum of a key's measures.

Spark hash-partitions the rows by group and sorts each partition by (group,
order); a Pandas function then streams over the sorted Arrow batches and
carries the fold state across batch boundaries.  Memory stays at one batch
whatever the size of a group.  A group is folded by one task because its
result depends on every earlier row; groups themselves are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def truncate_to_int32(s: np.ndarray) -> np.ndarray:
    """float32 values to int64 the way a float-to-int cast does: toward zero, NaN as 0, clamped."""
    wide = s.astype(np.float64)
    out = np.trunc(np.clip(wide, INT32_MIN, INT32_MAX))
    out[np.isnan(wide)] = 0
    return out.astype(np.int64)


def running_truncated_total(start: int, m: np.ndarray) -> int:
    """Fold ``t = int(float32(t) + m_i)`` over the float32 array ``m``, from ``t = start``.

    Vectorized by guessing that each row adds floor(m_i) (true while the
    running sum is non-negative and float32 keeps its fraction), checking
    every guessed step with the exact float32 arithmetic, and restarting
    after the first step that differs.  The checked window grows on success
    and shrinks after a restart, so long stretches of negative or very large
    sums fall back to short windows instead of repeated full passes.
    """
    t = int(start)
    i, n, window = 0, len(m), 4096
    wide = np.nan_to_num(m.astype(np.float64), nan=0.0, posinf=2.0**31, neginf=-(2.0**31))
    floors = np.floor(wide)
    while i < n:
        seg = m[i:i + window]
        steps = floors[i:i + window].astype(np.int64)
        before = t + np.concatenate(([0], np.cumsum(steps[:-1])))
        before = np.clip(before, INT32_MIN, INT32_MAX)
        after = truncate_to_int32(before.astype(np.float32) + seg)
        wrong = np.flatnonzero(after[:-1] != before[1:])
        if wrong.size == 0:
            t = int(after[-1])
            i += len(seg)
            window = min(window * 2, 1 << 16)
        else:
            k = int(wrong[0])
            t = int(after[k])
            i += k + 1
            window = max(window // 2, 16)
    return t


def _segments(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end indexes of runs of equal group values."""
    if len(groups) == 0:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    change = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    starts = np.concatenate(([0], change))
    ends = np.concatenate((change, [len(groups)]))
    return starts, ends


def _fold_sorted(
    batches: Iterator[pd.DataFrame],
    group: str,
    value: str,
    init,
    step,
    emit,
) -> Iterator[pd.DataFrame]:
    """Stream a fold over batches sorted by ``group``; one output row per group."""
    current, state = None, None
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf[group].to_numpy(dtype=object)
        values = pdf[value].to_numpy(dtype=np.float32)
        starts, ends = _segments(keys)
        done = []
        for s, e in zip(starts, ends):
            k = keys[s]
            if current is None or k != current:
                if current is not None:
                    done.append(emit(current, state))
                current, state = k, init()
            state = step(state, values[s:e])
        if done:
            yield pd.DataFrame(done)
    if current is not None:
        yield pd.DataFrame([emit(current, state)])


def _sorted_by_group(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    return df.repartition(group).sortWithinPartitions(group, *order)


def float32_running_totals(df: DataFrame, group: str, value: str, order: Sequence[str]) -> DataFrame:
    """``[group, total INT]``: the running truncated float32 total of ``value`` per group.

    ``value`` must be FLOAT (the measure rounded once to float32); rows are
    folded in ``order`` within each group.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _fold_sorted(
            batches,
            group,
            value,
            init=lambda: 0,
            step=running_truncated_total,
            emit=lambda k, t: {group: k, "total": np.int32(t)},
        )

    rows = _sorted_by_group(df.select(group, *order, value), group, order).select(group, value)
    return rows.mapInPandas(fold, f"{group} string, total int")


def float32_sums(df: DataFrame, group: str, value: str, order: Sequence[str]) -> DataFrame:
    """``[group, sum FLOAT, n BIGINT]``: float32 running sum and row count of ``value`` per group."""

    def step(state, seg):
        total, n = state
        running = np.add.accumulate(np.concatenate(([total], seg)).astype(np.float32), dtype=np.float32)
        return np.float32(running[-1]), n + len(seg)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _fold_sorted(
            batches,
            group,
            value,
            init=lambda: (np.float32(0), 0),
            step=step,
            emit=lambda k, st: {group: k, "sum": np.float32(st[0]), "n": np.int64(st[1])},
        )

    rows = _sorted_by_group(df.select(group, *order, value), group, order).select(group, value)
    return rows.mapInPandas(fold, f"{group} string, sum float, n bigint")
