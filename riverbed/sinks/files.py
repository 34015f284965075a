"""Text file sinks: gzip text, and text under one folder per time bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROLL_BYTES = 4 * 1024 * 1024


def write_gzip_text(lines: DataFrame, path: str, column: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row, gzip-compressed."""
    lines.select(column).write.mode(mode).option("compression", "gzip").text(path)


def write_bucketed_text(lines: DataFrame, path: str, bucket: str = "bucket", column: str = "line",
                        roll_bytes: int = ROLL_BYTES, line_bytes: int = 100, mode: str = "errorifexists") -> None:
    """Write lines as text under ``path/bucket=<value>/``, rolling files at about ``roll_bytes``.

    Spark rolls files by row count, so the byte target becomes a row count from
    ``line_bytes``, the mean size of a line, which the caller knows best. There
    is no shuffle: each task sorts its own rows by bucket and writes one run of
    files per bucket it holds. A bucket with a large share of the rows is
    therefore written by every task that holds part of it, never by one task;
    time-ordered input keeps the file count near one per task and bucket boundary.
    """
    (lines.select(bucket, column).sortWithinPartitions(bucket)
     .write.mode(mode).option("maxRecordsPerFile", max(1, roll_bytes // line_bytes))
     .partitionBy(bucket).text(path))
