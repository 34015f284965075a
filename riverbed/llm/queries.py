"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm import (bpe, conversations, embedding_dedup, html_text, language, mixing, neighbours, ngram_join, packing,
                          pii, warc)
from riverbed.llm import toxicity as toxic_texts
from riverbed.llm.storage import new_folder, saved, ship_package


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder.

    Whole texts and pages are long, so Python workers get them in batches of fewer rows than usual.
    """
    ship_package(spark)
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def part_of(doc_id: str, parts: int) -> Column:
    """A fixed part (0 to parts - 1) for each document, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = part_of("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language.predict(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes."""
    docs = table(spark, data_dir, "documents")
    mixed = mixing.mix_sources(docs.select("doc_id", "source", "text"), mixing.word_count(F.col("text")))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), "source_size", "target",
                        (F.col("copies") * F.col("mix_size")).alias("taken"), "source", "copies")


def default_ranks() -> str:
    """The rank file of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = ranks_path or default_ranks()
    tokens = bpe.encode_and_decode(spark, F.col("text"), path)
    return (table(spark, data_dir, "documents").select("doc_id", tokens.alias("tokens"))
            .select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("tokens.ids", ","), 256).alias("ids_sha256"),
                    F.sha2("tokens.decoded", 256).alias("decoded_sha256")))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4,096 tokens, with a checksum of its ids."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (packing.pack_documents(table(spark, data_dir, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = part_of("doc_id", 5) == 0
    model = toxic_texts.train(docs, table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxic_texts.toxicity(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, "vec_id", "embedding")
    return neighbours.search(index, vectors.where(F.col("vec_id") % 20 == 0), "vec_id", "embedding", k=20)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all vectors at a cosine of 0.9."""
    return embedding_dedup.near_duplicates(table(spark, data_dir, "embeddings"), "vec_id", "embedding", 0.9)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their runs of three words."""
    return ngram_join.jaccard_components(table(spark, data_dir, "documents"), width=3, threshold=0.9)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation, with a digest of its repaired text."""
    plans, repaired = conversations.repair(turns)
    digests = conversations.text_digests(repaired).withColumnRenamed("conv_id", "_conv_id")
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left")
            .select(*plans.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def documents_without_pii(spark: SparkSession, data_dir: str, key: str = "riverbed") -> DataFrame:
    """All documents with personal data replaced by surrogates. Give a secret key for real use."""
    return pii.replace_pii(table(spark, data_dir, "documents"), key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.main_text(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with what its record says of the payload."""
    folder = new_folder(spark)
    warc.write_archives(table(spark, data_dir, "pages"), folder, date="2026-01-01T00:00:00Z")
    captures = saved(warc.assemble(saved(warc.read_records(spark, folder, payloads=False)))
                     .select(F.regexp_extract("metadata.block", r"pageId: (-?\d+)", 1).cast("long").alias("page_id"),
                             "response.record_id", "response.record_type", "response.refers_to",
                             "response.payload_bytes", "response.payload_digest"))
    originals = captures.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("payload_bytes").alias("bytes"))
    return (captures.join(originals, "refers_to", "left")
            .select("page_id", F.coalesce("payload_bytes", "bytes").alias("payload_bytes"), "payload_digest",
                    "record_type", F.col("original").alias("refers_to")))
