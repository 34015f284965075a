"""Mix the documents of several sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   most_copies: float) -> DataFrame:
    """Words to take from each source: (source, source_size, target, rate).

    `sizes` has one row per source: (source, source_size). Together the sources give `share` times
    their total size, split by weight; weights repeat over the sources in code-point order, null
    last. No source gives more than `most_copies` times its size: what is left over is split again
    by weight among the others. That is a common water level per unit of weight, the largest of the
    levels reached when sources are filled up in order of their capacity per weight.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source")))
    fullest = (everything.orderBy(F.col("capacity") / F.col("weight"), F.asc_nulls_last("source"))
               .rowsBetween(Window.unboundedPreceding, -1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("capacity", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.coalesce(F.sum("capacity").over(fullest), F.lit(0.0)))
        .withColumn("filled", F.coalesce(F.sum("weight").over(fullest), F.lit(0.0)))
        .withColumn("level", F.max((F.col("wanted") - F.col("full"))
                                   / (F.sum("weight").over(everything) - F.col("filled"))).over(everything))
        .withColumn("target", F.least("capacity", F.col("level") * F.col("weight")))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(0.0))
        .select("source", "source_size", "target", "rate"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[int, ...] = (5, 2, 1),
                share: float = 1.5, most_copies: float = 2.0, seed: int = 17,
                slices: int = 16) -> DataFrame:
    """Decide how many copies of each document a mixture takes.

    `docs` has doc_id and source. Returns its rows with mix_size, source_size, target (words wanted
    from the source), rate and copies. Within a source every document has the same expected number
    of copies, its source's rate. Documents stand in a fixed order; their expected copies are summed
    along it from one random offset, and a document is taken once for each whole number passed. So a
    document gets its rate rounded down or up, and since the order goes by size, the words taken stay
    close to the target. Reruns with the same seed agree.

    A source of any size spreads over tasks: documents are ranked within (source, size class, slice)
    and each such group starts where the groups before it end.

    Columns of `docs` with the name of a result column are replaced.
    Null sources form one source of their own. Null and empty texts have size 0 and add nothing.
    Repeated rows count each. An empty table gives an empty result.
    """
    group = ["_source", "_class", "_slice"]
    sized = (docs.withColumn("mix_size", size).drop("source_size", "target", "rate", "copies")
             # Grouping keys: a text that tells null from every name, a power step of the size, a hash.
             .withColumn("_source", F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"),
                                             F.coalesce("source", F.lit(""))))
             .withColumn("_class", F.floor(F.log2(F.col("mix_size") + 1) * 16).cast("int"))
             .withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int")))
    counted = sized.groupBy(*group).agg(F.count("*").alias("_rows"), F.sum("mix_size").alias("_words"),
                                        F.first("source").alias("source"))
    targets = source_targets(counted.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("_words").alias("source_size")).drop("_source"),
        weights, share, most_copies)
    before = (Window.partitionBy("_source").orderBy("_class", "_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (counted.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name")))
              .select(*group, "_start", "source_size", "target", "rate"))
    # A multiple of 2^-20, so that offset plus a whole number is exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    return (sized.withColumn("_row", F.row_number().over(Window.partitionBy(*group)
                                                         .orderBy("mix_size", "doc_id")))
            .join(starts, group)
            .withColumn("_place", F.col("_start") + F.col("_row"))
            .withColumn("copies", F.floor(offset + F.col("rate") * F.col("_place"))
                        - F.floor(offset + F.col("rate") * (F.col("_place") - 1)))
            .drop(*group, "_start", "_row", "_place"))
