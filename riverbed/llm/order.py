"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.storage import saved


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add `place`, a row's position from 0 among the rows of its non-null group, and `group_rows`, their number.

    Rows are dealt out by ranges of (group, order), so a group that holds most of the rows lies in
    many ranges. Each range is numbered by itself, from where the group's earlier ranges end.
    """
    ranged = saved(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    ranges = ranged.groupBy(group, "_range").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                           F.sum("_rows").over(whole).alias("group_rows"))
    within = Window.partitionBy(group, "_range").orderBy(*order)
    return (ranged.withColumn("_row", F.row_number().over(within)).join(starts, [group, "_range"])
            .withColumn("place", F.col("_start") + F.col("_row") - 1).drop("_range", "_row", "_start"))
