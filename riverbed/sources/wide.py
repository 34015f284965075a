"""Wide-column tables stored as cell frames.

A cell frame has one row per stored cell version: row_key, family, qualifier,
cell_value, version. The current cell of (row_key, family, qualifier) is the
one with the highest version. Reads filter the family before anything else so
the filter reaches the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]

# Catalog type names and the Spark types they read as. 'dobule' is a misspelling
# that catalogs carry; it means double.
CATALOG_TYPES = {
    "string": "string",
    "bigint": "bigint",
    "short": "smallint",
    "double": "double",
    "dobule": "double",
    "float": "float",
    "byte": "tinyint",
    "date": "date",
    "boolean": "boolean",
    "timestamp": "timestamp",
}


def latest_cells(cells: DataFrame, family: str | None = None) -> DataFrame:
    """Current cell per (row_key, family, qualifier). ``max_by`` combines map-side."""
    if family is not None:
        cells = cells.where(F.col("family") == family)
    return (cells.groupBy(*CELL_KEY)
            .agg(F.max_by(F.struct("cell_value", "version"), "version").alias("c"))
            .select(*CELL_KEY, F.col("c.cell_value").alias("cell_value"), F.col("c.version").alias("version")))


def family_maps(cells: DataFrame, family: str) -> DataFrame:
    """Each row of a family as a qualifier -> value map, entries in qualifier order.
    A row's map is bounded by the number of qualifiers in the family."""
    return (latest_cells(cells, family).groupBy("row_key")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("qualifier", "cell_value"))))
                 .alias("cells")))


def fixed_columns(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    """Row key plus one text column per named qualifier (null when absent);
    every row with a cell in the family appears."""
    cur = latest_cells(cells, family)
    cols = [F.max(F.when(F.col("qualifier") == q, F.col("cell_value"))).alias(q) for q in qualifiers]
    return cur.groupBy("row_key").agg(*cols)


def cast_cell(value: Column, type_name: str) -> Column:
    """Cast a cell's text by a catalog type name; failures give null."""
    spark_type = CATALOG_TYPES.get(type_name)
    if spark_type is None:
        raise ValueError(f"unknown catalog type {type_name!r}")
    if spark_type == "string":
        return value
    if spark_type in ("bigint", "smallint", "tinyint"):
        return F.when(value.rlike(r"^[+-]?[0-9]+$"), value.try_cast(spark_type))
    if spark_type in ("double", "float"):
        return F.when(value.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), value.try_cast(spark_type))
    if spark_type == "date":
        return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
    if spark_type == "boolean":
        low = F.lower(value)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return F.when(value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")))


def typed_columns(cells: DataFrame, family: str, schema: list[tuple[str, str]]) -> DataFrame:
    """Row key plus one typed column per (qualifier, type name), in the given order."""
    for _, type_name in schema:
        if type_name not in CATALOG_TYPES:
            raise ValueError(f"unknown catalog type {type_name!r}")
    text = fixed_columns(cells, family, [q for q, _ in schema])
    return text.select("row_key", *[cast_cell(F.col(q), t).alias(q) for q, t in schema])
