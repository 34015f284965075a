"""State that micro-batches leave to later ones, written as what each of them changed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class StateLog:
    """A keyed table kept as one small folder per micro-batch.

    A batch writes only its own rows, so a small one stays cheap however large the state has grown.
    ``merge`` turns rows of several batches into one row per key; every ``merge_every`` batches the
    merged table is written, and reading starts there. A batch that is replayed after a failure writes
    its own folders again, and no batch reads folders of later ones.
    """

    def __init__(self, spark: SparkSession, folder: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = 50):
        self.spark, self.folder, self.merge, self.merge_every = spark, folder, merge, merge_every

    def _path(self, kind: str, batch_id: int) -> str:
        return os.path.join(self.folder, kind, f"batch={batch_id}")

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame | None:
        """Rows of all earlier batches, several per key; None for the first batch. With ``keys``, only the rows of those."""
        if not batch_id:
            return None
        start = (batch_id - 1) // self.merge_every * self.merge_every
        paths = [self._path("changes", number) for number in range(start, batch_id)]
        rows = self.spark.read.parquet(*([self._path("merged", start)] if start else []), *paths)
        return rows if keys is None else rows.join(keys.distinct(), keys.columns, "left_semi")

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows and return them as written."""
        rows.write.mode("overwrite").parquet(self._path("changes", batch_id))
        if batch_id and batch_id % self.merge_every == 0:
            # What came before this batch; its own rows are read from its own folder.
            self.merge(self.before(batch_id)).write.mode("overwrite").parquet(self._path("merged", batch_id))
        return self.spark.read.schema(rows.schema).parquet(self._path("changes", batch_id))

    def known(self, batch_id: int, rows: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Rows of all earlier batches together with this batch's. With ``keys``, the earlier rows are only those of these
        keys, so a small batch doesn't gather a large state."""
        earlier = self.before(batch_id, keys)
        return rows if earlier is None else earlier.unionByName(rows)
