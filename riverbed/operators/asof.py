"""As-of lookup: the record of a changing table that held when an event happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(events: DataFrame, records: DataFrame, key: str, time: str, order: str, out_col: str,
          slice_by: str = "hour") -> DataFrame:
    """Add ``out_col``: the latest record with the event's ``key`` at or before its ``time``, as a struct.

    Of records with equal times the one with the highest ``order`` holds. Without such a record, and
    for events without a key or a time, it is null. ``records`` has ``key``, ``time``, ``order`` and any other
    columns; the struct holds them all.

    Each key's time line is cut into slices (``slice_by``: a unit of ``date_trunc``). A slice is read
    once, in order, starting from the record that held when it began. So nothing is paired, and a key
    with most of the events and records still spreads over tasks.
    """
    held = F.struct(*records.columns)
    line = (events.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_event"))
            .unionByName(records.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.col(order).alias("_order"),
                                        held.alias("_record")), allowMissingColumns=True)
            .withColumn("_slice", F.date_trunc(slice_by, "_time")))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    begun = (line.groupBy("_key", "_slice")
             .agg(F.max_by("_record", F.when(F.col("_record").isNotNull(), F.struct("_time", "_order"))).alias("_last"))
             .select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_begun"))
             .where(F.col("_begun").isNotNull()))
    # Records come before events of the same time.
    so_far = (Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_event").isNotNull(), "_order")
              .rowsBetween(Window.unboundedPreceding, 0))
    found = (line.withColumn("_held", F.last("_record", ignorenulls=True).over(so_far)).where(F.col("_event").isNotNull())
             .join(begun, ["_key", "_slice"], "left"))
    known = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    return found.select("_event.*", F.when(known, F.coalesce("_held", "_begun")).alias(out_col))
