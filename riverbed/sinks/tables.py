"""Keyed table upserts on plain files.

Parquet has no atomic merge, and an overwrite would remove other keys. ``upsert`` builds the merged
table, for the caller to write to a new location. ``upsert_partitions`` keeps a table in one place and
rewrites only the partitions that new rows fall into: they go to a new version folder, and a row in the
table's commit list then makes readers see them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def upsert(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new``, plus the rows of ``old`` whose key is not in ``new``.

    Running it again with the same ``new`` changes nothing. The anti join
    shuffles both sides on the key; the adaptive planner broadcasts ``new``
    when it is measured small.
    """
    survivors = old.join(new.select(*keys), keys, "left_anti")
    return new.unionByName(survivors)


def _folder(version: str, part: str) -> Column:
    return F.concat_ws("/", version, F.coalesce(F.col(part).cast("string"), F.lit("")))


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table kept by ``upsert_partitions``; files of replaced partitions aren't opened."""
    commits = spark.read.parquet(f"{path}/commits")
    part = next(field for field in commits.schema if field.name != "_version")
    # One row per partition of the table, as in a listing of its folders.
    latest = commits.groupBy(part.name).agg(F.max("_version").alias("_version")).select(_folder("_version", part.name)).collect()
    # Without the type of the commit list, a text such as 007 would come back from its folder name as a number.
    found = spark.read.parquet(f"{path}/data").schema
    schema = StructType([StructField(f.name, part.dataType if f.name == part.name else f.dataType) for f in found])
    return (spark.read.schema(schema).parquet(f"{path}/data")
            .where(_folder("_version", part.name).isin([row[0] for row in latest])).drop("_version"))


def upsert_partitions(new: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Put the rows of ``new`` into the table at ``path``, which is divided by the column ``part``.

    ``part`` must be among ``keys``, so a row never moves to another partition. Only partitions that
    ``new`` has rows of are read and written again. A run that fails before its commit leaves the table as
    it was. One writer at a time; replaced files stay until the storage's own expiry rule removes them.
    """
    if part not in keys:
        raise ValueError(f"the partition column {part!r} must be one of the keys")
    spark, commits = new.sparkSession, _commits(new.sparkSession, path)
    last = commits.agg(F.max("_version")).first()[0] if commits is not None else None
    version = f"{int(last.split('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex}"
    merged = new
    if last:
        touched = [row[0] for row in new.select(part).distinct().collect()]
        old = read_partitions(spark, path).where(F.col(part).isin(touched))
        merged = upsert(old, new, keys).select(new.columns)
    folder = f"{path}/data/_version={version}"
    merged.write.mode("errorifexists").partitionBy(part).parquet(folder)
    written = spark.read.schema(merged.schema).parquet(folder).select(part).distinct()
    written.withColumn("_version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/commits")
