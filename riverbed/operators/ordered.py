"""Order-dependent computations without a single-task window.

A window with no PARTITION BY, or one partitioned by a key that holds a third
of all rows, runs in one task. These operators cut the ordering column into
ranges of about equally many rows (at approximate quantiles), compute inside
each range, and add a small per-range prefix computed from per-range totals
(one row per range, or per key and range). The range of a row depends only on
its value, so equal values share a range and every branch of the plan agrees
on it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def with_ranges(df: DataFrame, order_col: str, num_ranges: int, ranges_of: DataFrame | None = None) -> DataFrame:
    """Add ``_range``, the number of each row's range of ``order_col``, rising with it.

    One pass over the column of ``ranges_of`` (by default ``df`` itself) finds the cuts.
    """
    shares = [i / num_ranges for i in range(1, num_ranges)]
    cuts = (ranges_of or df).select(F.col(order_col).cast("double").alias("o")).approxQuantile(
        "o", shares, 0.25 / num_ranges) if shares else []
    if not cuts:
        return df.withColumn("_range", F.lit(0))
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    cutter = Bucketizer(splits=splits, inputCol="_order", outputCol="_range", handleInvalid="keep")
    ranged = cutter.transform(df.withColumn("_order", F.col(order_col).cast("double"))).drop("_order")
    return ranged.withColumn("_range", F.col("_range").cast("int"))


def global_rank(df: DataFrame, order_col: str, out_col: str = "position",
                num_ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = number of rows whose ``order_col`` is smaller (ties share it).

    Rows leave in that order: partitions hold ascending ranges, sorted inside.
    """
    n = _num_ranges(df, num_ranges)
    ranged = with_ranges(df, order_col, n)
    # The window needs the rows of a range together, which dealing out whole ranges gives it.
    local = (ranged.repartitionByRange(n, "_range")
             .withColumn("_local", F.rank().over(Window.partitionBy("_range").orderBy(order_col)) - 1))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    # ``before`` has one row per range, at most ``n``: a broadcast by construction.
    return (local.join(F.broadcast(before), "_range")
            .withColumn(out_col, (F.col("_local") + F.col("_before")).cast("bigint"))
            .drop("_range", "_local", "_before"))


def text_rank(df: DataFrame, text_col: str, out_col: str, some_texts: DataFrame,
              num_ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = number of rows whose text is smaller by code point (no text may repeat).

    ``some_texts``, a small sample of the same texts in one column, gives the cuts between ranges; it
    only decides how even they are.
    """
    n = _num_ranges(df, num_ranges)
    texts = sorted(r[0] for r in some_texts.distinct().collect())
    cuts = sorted({texts[len(texts) * i // n] for i in range(1, n)}) if texts else []
    below = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(text_col))) if cuts else F.lit(0)
    ranged = df.withColumn("_range", below)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(text_col)) - 1)
    before = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)).alias("_before"))
    # One row per range: a broadcast by construction.
    return (local.join(F.broadcast(before), "_range")
            .withColumn(out_col, F.col("_local") + F.col("_before")).drop("_range", "_local", "_before"))


def running_count_by_key(df: DataFrame, keys: list[str], order_col: str, out_col: str,
                         num_ranges: int | None = None, counted: Column | None = None) -> DataFrame:
    """Add ``out_col`` = rows of the same key with ``order_col`` at or before this one.
    With ``counted``, only the rows where it is true count.

    A hot key is split across the value ranges of ``order_col``, and each
    (key, range) part is counted on its own. The prefix table has one row per
    (key, range) holding rows.
    """
    n = _num_ranges(df, num_ranges)
    ranged = with_ranges(df, order_col, n)
    rows = F.count(F.lit(1) if counted is None else F.when(counted, 1))
    local = ranged.withColumn(
        "_local", rows.over(
            Window.partitionBy(*keys, "_range").orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    chunk = ranged.groupBy(*keys, "_range").agg(rows.alias("_n"))
    prefix = chunk.select(
        *keys, "_range",
        F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy("_range")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    return (local.join(prefix, [*keys, "_range"])
            .withColumn(out_col, (F.col("_local") + F.col("_before")).cast("bigint"))
            .drop("_range", "_local", "_before"))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               num_ranges: int | None = None, ranges_of: DataFrame | None = None) -> DataFrame:
    """Add ``out_col`` = highest ``value_col`` among rows with a smaller integer
    ``order_col`` (null when there is none). Rows with equal order do not see each other.
    ``ranges_of`` may name a cheaper frame with the same order column to cut the ranges by."""
    n = _num_ranges(df, num_ranges)
    ranged = with_ranges(df, order_col, n, ranges_of)
    local = ranged.withColumn(
        "_local", F.max(value_col).over(
            Window.partitionBy("_range").orderBy(order_col)
            .rangeBetween(Window.unboundedPreceding, -1)))
    tops = ranged.groupBy("_range").agg(F.max(value_col).alias("_top"))
    before = tops.select(
        "_range",
        F.max("_top").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"))
    # One row per range: a broadcast by construction.
    return (local.join(F.broadcast(before), "_range")
            .withColumn(out_col, F.greatest("_local", "_before"))
            .drop("_range", "_local", "_before"))
