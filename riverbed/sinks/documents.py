"""Search index writers on files: one folder per index, documents keyed by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_index_documents(docs: DataFrame, path: str, index_col: str = "index_name",
                          mode: str = "overwrite") -> None:
    """Write documents under ``path/<index_col>=<index>/``. With the topic offset as the
    document id a replay writes the same ids again; readers keep one row per id."""
    docs.write.mode(mode).partitionBy(index_col).parquet(path)


def write_lookup_documents(docs: DataFrame, path: str, index_col: str = "index_name", id_col: str = "doc_id",
                           row_group_bytes: int = 16 * 1024 * 1024) -> None:
    """Write documents so that one can be read by index and id without scanning the rest.

    Files hold ranges of ids in order, so the bounds of a row group rule out most of them, and a Bloom
    filter on the id rules out those left. Small row groups keep what a read must decode small.
    """
    (docs.repartitionByRange(index_col, id_col).sortWithinPartitions(index_col, id_col)
     .write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{id_col}", "true")
     .option("parquet.block.size", row_group_bytes).partitionBy(index_col).parquet(path))


def lookup_documents(spark: SparkSession, path: str, requests: list[tuple[str, str]], index_col: str = "index_name",
                     id_col: str = "doc_id") -> DataFrame:
    """The stored documents of the requested (index, id) pairs; unknown ones have no row."""
    by_index: dict[str, list[str]] = {}
    for index, doc_id in requests:
        by_index.setdefault(index, []).append(doc_id)
    stored, wanted = spark.read.parquet(path), F.lit(False)
    for index, ids in by_index.items():
        wanted = wanted | ((F.col(index_col) == index) & F.col(id_col).isin(ids))
    return stored.where(wanted)
