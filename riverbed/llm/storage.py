"""Intermediate tables on shared storage, bounded samples and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's code to the executors of an application once, for workers that lack it."""
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="riverbed-code-")), "riverbed_code.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(package):
            for name in sorted(names):
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    archive.write(file, os.path.relpath(file, os.path.dirname(package)))
    spark.sparkContext.addPyFile(path)
    _shipped.add(application)


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: `spark.checkpoint.dir`, or a new local one where it is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="riverbed-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession) -> str:
    """The path of a folder that does not exist yet, on shared storage."""
    return f"{shared_folder(spark).rstrip('/')}/riverbed-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return the written table.

    Later steps then neither recompute it nor depend on the executors that made it. The files stay
    with the other checkpoints, since results may be read at any later time.
    """
    folder = new_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Mark a written table for broadcast if it has at most `most_rows` rows; else leave the join to Spark.

    Meant for narrow rows (ids and short values), so a million of them take tens of megabytes.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def sample_ids(df: DataFrame, group: str, id_col: str, per_group: int, slices: int = 64) -> DataFrame:
    """At most `per_group` rows of each group, the same ones on every run: those with the smallest hash.

    Each slice of a group first finds its own smallest ones, so a group of any size spreads over tasks.
    """
    ranked = df.select(id_col, group).withColumn("_hash", F.xxhash64(id_col))
    for keys in ([group, F.pmod("_hash", F.lit(slices))], [group]):
        order = Window.partitionBy(*keys).orderBy("_hash", id_col)
        ranked = ranked.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_group)
    return ranked.drop("_place", "_hash")
