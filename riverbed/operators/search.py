"""Full-text match scoring with BM25 over one text field.

score(d) = sum over distinct query tokens t in d of
    ln(1 + (N - n_t + 0.5) / (n_t + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg_len))
with N documents, n_t documents holding t, tf the count of t in d, len the
token count of d and avg_len the mean over the corpus (Robertson and Zaragoza,
2009). Statistics are exact and corpus-wide.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import search_tokens

K1 = 1.2
B = 0.75


def query_terms(query: str) -> list[str]:
    """Distinct tokens of a query, tokenised like the documents."""
    return list(dict.fromkeys(re.findall(r"[^\W_]+", query.lower())))


def with_scores(docs: DataFrame, text_col: str, query: str, k1: float = K1, b: float = B) -> DataFrame:
    """Every document holding at least one query token, with its ``score``.

    Query tokens are counted inside each row, so nothing is exploded or joined;
    corpus size, mean length and document counts come from one global aggregate.
    """
    terms = query_terms(query)
    if not terms:
        return docs.withColumn("score", F.lit(0.0)).where(F.lit(False))

    def occurrences(term: str) -> Column:
        return F.size(F.filter("_tokens", lambda token: token == term))

    counted = (docs.withColumn("_tokens", search_tokens(F.col(text_col)))
               .withColumn("_len", F.size("_tokens")).withColumn("_tf", F.array(*map(occurrences, terms))))
    stats = counted.select("_len", "_tf")
    n_docs = stats.agg(F.count(F.lit(1))).scalar()
    avg_len = stats.agg(F.avg("_len")).scalar()
    found = F.exists("_tf", lambda tf: tf > 0)

    def part(i: int) -> Column:
        holding = stats.agg(F.count_if(F.get("_tf", F.lit(i)) > 0)).scalar()
        tf = F.get("_tf", F.lit(i))
        return F.log(1 + (n_docs - holding + 0.5) / (holding + 0.5)) * tf * (k1 + 1) / (
            tf + k1 * (1 - b + b * F.col("_len") / avg_len))

    return (counted.where(found).withColumn("score", reduce(add, map(part, range(len(terms)))))
            .drop("_tokens", "_len", "_tf"))


def bm25_scores(docs: DataFrame, id_col: str, text_col: str, query: str, k1: float = K1, b: float = B) -> DataFrame:
    """(id, score) for every document holding at least one query token."""
    return with_scores(docs, text_col, query, k1, b).select(id_col, "score")


# ---------------------------------------------------------------- stored postings

def _bucket(term: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def write_index(docs: DataFrame, id_col: str, text_col: str, path: str, buckets: int = 64) -> None:
    """Write a field's postings: one row per term and document, with how often it occurs and the document's length.

    They lie in ``buckets`` folders by a hash of the term, sorted by term, so a search opens the folders of its
    own terms and skips the rest of their files. The corpus statistics are a table of one row.
    """
    lengths = docs.select(F.size(search_tokens(F.col(text_col))).alias("len"))
    (lengths.agg(F.count(F.lit(1)).alias("docs"), F.avg("len").alias("avg_len"), F.lit(buckets).alias("buckets"))
     .write.parquet(f"{path}/statistics"))
    tokens = docs.select(F.col(id_col), search_tokens(F.col(text_col)).alias("_tokens"))
    (tokens.select(id_col, F.size("_tokens").alias("len"), F.explode("_tokens").alias("term"))
     .groupBy("term", id_col, "len").agg(F.count(F.lit(1)).alias("tf"))
     .withColumn("bucket", _bucket(F.col("term"), buckets))
     # Ranges of (bucket, term, id) spread a frequent term over several files.
     .repartitionByRange("bucket", "term", id_col).sortWithinPartitions("bucket", "term", id_col)
     .write.partitionBy("bucket").parquet(f"{path}/postings"))


def search_index(spark: SparkSession, path: str, queries: list[str], k1: float = K1, b: float = B) -> DataFrame:
    """(query, id, score) for every document that holds a token of a query, as ``bm25_scores`` gives.

    Only the postings of the queries' own terms are read.
    """
    statistics = spark.read.parquet(f"{path}/statistics").first()
    wanted = spark.createDataFrame([(query, term) for query in dict.fromkeys(queries) for term in query_terms(query)],
                                   "query string, term string")
    terms = sorted({term for query in queries for term in query_terms(query)})
    buckets = [row[0] for row in wanted.select(_bucket(F.col("term"), statistics["buckets"])).distinct().collect()]
    found = spark.read.parquet(f"{path}/postings").where(F.col("bucket").isin(buckets) & F.col("term").isin(terms)).drop("bucket")
    # One row per query term: a broadcast by construction.
    holding = F.broadcast(found.groupBy("term").agg(F.count(F.lit(1)).alias("_holding")))
    weight = F.log(1 + (statistics["docs"] - F.col("_holding") + 0.5) / (F.col("_holding") + 0.5))
    part = weight * F.col("tf") * (k1 + 1) / (F.col("tf") + k1 * (1 - b + b * F.col("len") / F.lit(statistics["avg_len"])))
    id_col = next(name for name in found.columns if name not in ("term", "len", "tf"))
    return (found.join(holding, "term").join(F.broadcast(wanted), "term")
            .groupBy("query", id_col).agg(F.sum(part).alias("score")))
