"""Bulk delivery of rows to an external receiver, with retries and failure routing.

Each task groups its rows into batches bounded by a row count and a byte
size, hands every batch to ``send`` and retries the rows the receiver
refused for overload, waiting a constant or exponentially growing delay. The
result is one status row per input row, computed once and stored by the
caller before anything branches on it: a re-run task would send again, so
delivery is at-least-once and receivers should key documents by a stable id.

``send(payloads: list[str]) -> list[str]`` returns one status per payload:
'ok', 'overload', 'parse_error' or any other text for a hard failure.
"""

from __future__ import annotations

import time
from itertools import chain
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.shipping import ship_by_value

OK = "ok"
OVERLOAD = "overload"
PARSE_ERROR = "parse_error"

# ``payload`` is kept for refused rows only, so that they can be sent again or looked into.
STATUS_SCHEMA = "id string, batch_no int, attempts int, status string, payload string"

# Bounds of a bulk client: 1,000 rows or 50 MB per batch, 3 retries, exponential back-off from 100 ms.
CLIENT_BOUNDS = dict(max_rows=1000, max_bytes=50 * 1024 * 1024, max_retries=3,
                     base_delay_s=0.1, backoff="exponential")
# Bounds of a streaming index sink: 40 rows or 10 MB, 3 retries 2 ms apart.
STREAM_BOUNDS = dict(max_rows=40, max_bytes=10 * 1024 * 1024, max_retries=3,
                     base_delay_s=0.002, backoff="constant")


def plan_batches(sizes: list[int], max_rows: int, max_bytes: int) -> list[list[int]]:
    """Split row indexes into consecutive batches within both bounds.

    A row larger than ``max_bytes`` goes alone, and the receiver decides on it.
    """
    batches: list[list[int]] = []
    cur: list[int] = []
    cur_bytes = 0
    for i, size in enumerate(sizes):
        if cur and (len(cur) >= max_rows or cur_bytes + size > max_bytes):
            batches.append(cur)
            cur, cur_bytes = [], 0
        cur.append(i)
        cur_bytes += size
    if cur:
        batches.append(cur)
    return batches


def retry_delay(attempt: int, base_delay_s: float, backoff: str) -> float:
    """Delay before retry number ``attempt`` (1-based)."""
    if backoff == "constant":
        return base_delay_s
    if backoff == "exponential":
        return base_delay_s * (2 ** (attempt - 1))
    raise ValueError(f"unknown backoff {backoff!r}")


def deliver_partition(ids: list[str], payloads: list[str], send: Callable, max_rows: int, max_bytes: int,
                      max_retries: int, base_delay_s: float, backoff: str,
                      sleep: Callable[[float], None] = time.sleep) -> list[tuple[str, int, int, str]]:
    """Deliver one task's rows; returns (id, batch_no, attempts, status) per row."""
    sizes = [len(p.encode("utf-8")) for p in payloads]
    result: dict[int, tuple[int, int, str]] = {}
    for batch_no, batch in enumerate(plan_batches(sizes, max_rows, max_bytes)):
        todo = batch
        attempt = 0
        while todo:
            attempt += 1
            statuses = send([payloads[i] for i in todo])
            if len(statuses) != len(todo):
                raise RuntimeError("receiver returned a status count that does not match the batch")
            retry = []
            for i, status in zip(todo, statuses):
                if status == OVERLOAD and attempt <= max_retries:
                    retry.append(i)
                else:
                    result[i] = (batch_no, attempt, status)
            todo = retry
            if todo:
                sleep(retry_delay(attempt, base_delay_s, backoff))
    return [(ids[i], *result[i]) for i in range(len(ids))]


def deliver(df: DataFrame, id_col: str, payload_col: str, send_factory: Callable[[], Callable],
            max_rows: int = 1000, max_bytes: int = 50 * 1024 * 1024, max_retries: int = 3,
            base_delay_s: float = 0.1, backoff: str = "exponential") -> DataFrame:
    """Deliver every row's payload; one row of ``STATUS_SCHEMA`` per input row.

    ``send_factory`` runs once per task on the executor and returns the sender,
    so clients and connections are opened where they are used. All batches of a
    task are full but the last one.
    """
    ship_by_value()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send, sent = send_factory(), 0
        ids: list[str] = []
        payloads: list[str] = []
        for pdf in chain(batches, [None]):
            if pdf is not None:
                ids += pdf[id_col].astype(str).tolist()
                payloads += pdf[payload_col].fillna("").tolist()
            planned = plan_batches([len(p.encode("utf-8")) for p in payloads], max_rows, max_bytes)
            # The last batch may still grow, until the input ends.
            full = planned if pdf is None else planned[:-1]
            if not full:
                continue
            count = full[-1][-1] + 1
            rows = deliver_partition(ids[:count], payloads[:count], send, max_rows, max_bytes, max_retries, base_delay_s, backoff)
            statuses = pd.DataFrame(rows, columns=["id", "batch_no", "attempts", "status"])
            refused = pd.Series(payloads[:count], dtype=object).where(statuses["status"] != OK, None)
            yield statuses.assign(batch_no=statuses["batch_no"] + sent, payload=refused)
            ids, payloads, sent = ids[count:], payloads[count:], sent + len(full)

    return df.select(F.col(id_col).cast("string").alias(id_col), payload_col).mapInPandas(run, STATUS_SCHEMA)


def route_failures(statuses: DataFrame) -> DataFrame:
    """Refused rows with their route: overload -> 'requeue', parse errors -> 'dead_letter'.

    Any other status fails the job from inside the same pass, whatever columns
    the caller reads, so delivery is not repeated by a separate check.
    """
    status = F.col("status")
    hard = F.raise_error(F.concat(F.lit("receiver failed row "), F.col("id"), F.lit(": "), status))
    refused = F.when(status == OK, False).when(status.isin(OVERLOAD, PARSE_ERROR), True).otherwise(hard.cast("boolean"))
    return statuses.where(refused).withColumn(
        "route", F.when(status == OVERLOAD, "requeue").otherwise("dead_letter"))
