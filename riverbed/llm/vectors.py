"""What the vector operators share: which vectors take part, and packs of them for matrix products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or zero and has only finite components."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < infinite))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that take part. Those of different lengths never compare with each other."""
    return df.where(usable(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))


def packed(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key with `ids` and `vectors` (the vectors end to end), in the same order."""
    return (rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias("_rows"))
            .select(*keys, F.col("_rows.id").alias("ids"), F.flatten("_rows.vector").alias("vectors")))
