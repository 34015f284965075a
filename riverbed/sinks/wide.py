"""Cell-table writers: turn rows into cell frames and append them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def column_cells(df: DataFrame, row_key: Column, family: str, qualifier: str, value: Column) -> DataFrame:
    """One cell per row, under a fixed family and qualifier."""
    return df.select(row_key.cast("string").alias("row_key"), F.lit(family).alias("family"),
                     F.lit(qualifier).alias("qualifier"), value.cast("string").alias("value"))


def map_cells(df: DataFrame, row_key: Column, family: str, entries: Column, version: Column) -> DataFrame:
    """One cell per map entry whose value is not null."""
    return (df.select(row_key.cast("string").alias("row_key"), version.cast("bigint").alias("version"),
                      F.explode(entries).alias("qualifier", "value"))
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value", "version"))


def append_cells(cells: DataFrame, table_path: str, family: str) -> None:
    """Append cells to a cell table folder, creating it with the family partition if absent."""
    cells.where(F.col("family") == family).write.mode("append").partitionBy("family").parquet(table_path)
