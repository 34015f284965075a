"""Every stage of the corpus pipeline on documents that are made up for the test."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "_at"]


@pytest.fixture(scope="module")
def documents(spark):
    story = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"Plain words number {i} about the weather.", "en", "abc"[i % 3]) for i in range(40)]
    rows += [(100, story, "en", "a"), (101, story + " more", None, "b"), (102, None, None, None), (103, "", "en", None),
             (104, "Mail eva@mail.example now.", "en", "c"), (105, "villain " * 9, "en", "a"), (104, "Mail eva@mail.example now.", "en", "c")]
    return (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
            .withColumn("n_chars", F.length("text").cast("long")).withColumn("_at", F.lit(1)).repartition(3).persist())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, 0, 1) for i in range(40)] + [(105, 1, None), (102, None, 0)]
    spark.createDataFrame(rows, "doc_id long, toxic int, quality int").write.parquet(os.path.join(path, "labels.parquet"))
    corpus_pipeline.table(spark, path, "labels")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, documents, folder, name, stage):
    got = stage(spark, documents, folder)
    ids = [row.doc_id for row in got.collect()]
    if name != "tokens":
        assert got.columns == COLUMNS
    expected = {"near_duplicates": {101}, "source_mix": None}.get(name, set())
    if expected is not None:
        assert set(range(106)) - set(range(40, 100)) - set(ids) == expected and ids.count(104) == 2
    empty = stage(spark, documents.limit(0), folder)
    assert empty.columns == got.columns and empty.count() == 0
