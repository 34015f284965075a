"""From raw documents to training tokens: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, data_dir) and returns its result; `run` writes every result to shared
storage and hands the written table to the next stage, so a lost executor costs at most one stage's
tasks. All stages but the last keep the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import bpe, mixing, ngram_join, pii
from riverbed.llm import toxicity as toxic_texts
from riverbed.llm.queries import default_ranks, table
from riverbed.llm.storage import broadcast_if_small, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are toxic more likely than not, judged by all labelled ones."""
    model = toxic_texts.train(docs, table(spark, data_dir, "labels"))
    return docs.where(toxic_texts.toxicity(spark, model, F.col("text"))["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most runs of five words."""
    groups = ngram_join.jaccard_components(docs, width=5, threshold=0.8)
    dropped = saved(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"))
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str, key: str = "riverbed") -> DataFrame:
    """Put surrogates for personal data. Give a secret key for real use."""
    clean = pii.replace_pii(docs, key)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.char_length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return clean.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks: no, one or two rows."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_document"))
    mixed = mixing.mix_sources(rows, mixing.word_count(F.col("text"))).where(F.col("copies") > 0)
    return mixed.select("_document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to exactly that text."""
    tokens = bpe.encode_and_decode(spark, F.col("text"), default_ranks())
    return docs.select("doc_id", "source", "text", tokens.alias("tokens")).select(
        "doc_id", "source", F.size("tokens.ids").alias("n_tokens"), F.col("tokens.ids").alias("token_ids"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the written tokens."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
