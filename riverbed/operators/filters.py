"""Row predicates used by the jobs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_in_range(time_col: str, kind_col: str, kind: str, start, end,
                   id_col: str | None = None, sentinel: int | None = -1) -> Column:
    """One event kind in [start, end); optionally without null or sentinel ids."""
    cond = ((F.col(time_col) >= F.lit(start).cast("timestamp")) & (F.col(time_col) < F.lit(end).cast("timestamp"))
            & (F.col(kind_col) == kind))
    if id_col:
        cond = cond & F.col(id_col).isNotNull()
        if sentinel is not None:
            cond = cond & (F.col(id_col) != sentinel)
    return cond


def null_safe_equal(a: Column, b: Column) -> Column:
    """Equal, case-sensitive; two nulls count as equal."""
    return a.eqNullSafe(b)


def within(col: Column, low, high) -> Column:
    """low <= col <= high; null is out of range."""
    return F.coalesce(col.between(low, high), F.lit(False))


def non_empty_map(col: Column) -> Column:
    return F.coalesce(F.size(col) > 0, F.lit(False))
