"""Per-row calls to an external lookup service, overlapped within each task.

Each task keeps at most ``max_in_flight`` calls running on threads of its own.
Every call has ``timeout_s`` from its start; an error or a missed deadline fails
the task at once, without waiting for the other calls, and Spark's task retry
then re-runs the partition (lookups are at-least-once). Results leave in input
order (``ordered=True``) or as calls finish. The lookup returns one value or
None; None drops the row.
"""

from __future__ import annotations

import threading
from queue import Empty, SimpleQueue
from time import monotonic
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from riverbed.operators.shipping import ship_by_value

MAX_IN_FLIGHT = 20
TIMEOUT_S = 10.0


class LookupTimeout(RuntimeError):
    pass


class Callers:
    """Threads that call the lookup. They are daemons, so a call that never returns holds nothing up."""

    def __init__(self, lookup: Callable, count: int):
        self.lookup, self.count = lookup, count
        self.asked: SimpleQueue = SimpleQueue()
        self.answered: SimpleQueue = SimpleQueue()
        for _ in range(count):
            threading.Thread(target=self._work, daemon=True).start()

    def _work(self) -> None:
        while (task := self.asked.get()) is not None:
            row, key = task
            try:
                answer = row, self.lookup(key), None, monotonic()
            except Exception as error:
                answer = row, None, error, monotonic()
            self.answered.put(answer)

    def stop(self) -> None:
        for _ in range(self.count):
            self.asked.put(None)


def call_all(keys: list, callers: Callers, timeout_s: float, ordered: bool) -> list[tuple[int, object]]:
    """(row index, result) pairs in the order they leave."""
    out: list[tuple[int, object]] = []
    deadlines: dict[int, float] = {}    # of the running calls, the earliest first
    rows = iter(enumerate(keys))
    more = True
    while more or deadlines:
        earliest = next(iter(deadlines.values()), None)
        # Once a deadline has passed no call starts, so its result is found or missed.
        while more and len(deadlines) < callers.count and (earliest is None or monotonic() < earliest):
            task = next(rows, None)
            if task is None:
                more = False
                break
            deadlines[task[0]] = monotonic() + timeout_s
            callers.asked.put(task)
        if not deadlines:
            break
        late = next(iter(deadlines))
        try:
            row, result, error, ended = callers.answered.get(timeout=max(0.0, deadlines[late] - monotonic()))
        except Empty:
            raise LookupTimeout(f"lookup of row {late} took longer than {timeout_s}s") from None
        if error is not None:
            raise error
        if ended > deadlines.pop(row):
            raise LookupTimeout(f"lookup of row {row} took longer than {timeout_s}s")
        out.append((row, result))
    return sorted(out, key=lambda pair: pair[0]) if ordered else out


def async_lookup(df: DataFrame, key_col: str, lookup: Callable, out_col: str, out_type,
                 max_in_flight: int = MAX_IN_FLIGHT, timeout_s: float = TIMEOUT_S,
                 ordered: bool = True) -> DataFrame:
    """Add ``out_col`` = lookup(key) to every row, dropping rows with no answer."""
    ship_by_value()
    schema = StructType(df.schema.fields + [StructField(out_col, out_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        callers = Callers(lookup, max_in_flight)
        try:
            for pdf in batches:
                keys = [None if pd.isna(k) else k for k in pdf[key_col].tolist()]
                pairs = call_all(keys, callers, timeout_s, ordered)
                order = [i for i, r in pairs if r is not None]
                values = [r for _, r in pairs if r is not None]
                part = pdf.iloc[order].copy()
                part[out_col] = values
                yield part
        finally:
            callers.stop()

    return df.mapInPandas(run, schema)
