"""Web archives: write pages as WARC records, read archives back and assemble their transactions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.storage import broadcast_if_small, saved

END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Record fields that the reader returns as columns.
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "date": "WARC-Date", "concurrent_to": "WARC-Concurrent-To", "refers_to": "WARC-Refers-To",
          "payload_digest": "WARC-Payload-Digest"}
RECORDS = ", ".join(f"{name} string" for name in FIELDS) + ", block string, payload_bytes bigint, payload binary"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def digests(html: Column) -> Column:
    """Payload digest of a text column; null counts as empty."""
    @F.pandas_udf("string")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: payload_digest((text or "").encode()))

    return of_texts(html)


def record(kind: str, fields: dict[str, Column], block: Column) -> Column:
    """A WARC record as text: fields (left out if null), an empty line, the block."""
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"),
             *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()],
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(END, *lines), F.lit(END * 2), block)


def record_id(kind: str, page_id: Column) -> Column:
    """The id of a page's record of some kind, the same whenever the page is written."""
    digest = F.md5(F.concat_ws(":", F.lit(kind), page_id.cast("string")))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, folder: str, date: str, least_revisit_bytes: int = 0) -> None:
    """Write a capture of each page (page_id, url, html) to gzip archives in a new folder.

    A capture has a request, a response and a metadata record; the last two name the first as
    concurrent. Of the pages with equal payloads of at least `least_revisit_bytes` bytes, the one
    with the smallest page_id keeps its response; the others get a revisit record that refers to it
    and holds no payload. A null html is an empty payload; a null url leaves out its field. Rows
    that repeat a page_id repeat its record ids.
    """
    payload = F.coalesce("html", F.lit(""))
    known = saved(pages.select("page_id", F.octet_length(payload).alias("bytes"), digests(F.col("html")).alias("digest")))
    same = (known.where(F.col("bytes") >= least_revisit_bytes).groupBy("digest", "bytes")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = saved(known.join(same, ["digest", "bytes"]).where(F.col("page_id") != F.col("original"))
                    .select("page_id", "original").distinct())
    # No field may break its line.
    url = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    request, response = record_id("request", F.col("page_id")), record_id("response", F.col("page_id"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": url}
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                      F.octet_length(payload).cast("string"), F.lit(END * 2))
    described = {**common, "WARC-Record-ID": response, "WARC-Concurrent-To": request,
                 "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest"))}
    revisit = {**described, "WARC-Profile": F.lit(SAME_PAYLOAD),
               "WARC-Refers-To": record_id("response", F.col("original"))}
    kind = "Content-Type"
    http = {kind: F.lit("application/http")}
    records = F.array(
        record("request", {**common, "WARC-Record-ID": request, **http},
               F.concat(F.lit("GET "), F.coalesce(url, F.lit("/")), F.lit(f" HTTP/1.1{END * 2}"))),
        F.when(F.col("original").isNull(), record("response", {**described, **http}, F.concat(answer, payload)))
        .otherwise(record("revisit", {**revisit, **http}, answer)),
        record("metadata", {**common, "WARC-Record-ID": record_id("metadata", F.col("page_id")), "WARC-Concurrent-To": request,
                            kind: F.lit("application/warc-fields")},
               F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit(END))))
    (pages.select("page_id", "url", "html", digests(F.col("html")).alias("digest"))
     .join(broadcast_if_small(repeats), "page_id", "left").select(F.explode(records).alias("value"))
     .write.option("lineSep", END * 2).option("compression", "gzip").text(folder))


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of an archive, gzipped or not, as dictionaries of the reader's columns."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
        block = stream.read(int(fields.get("content-length", 0)))
        row = {name: fields.get(field.lower()) for name, field in FIELDS.items()}
        if fields.get("content-type", "").startswith("application/http"):
            _, _, payload = block.partition(b"\r\n\r\n")
            if row["record_type"] == "response":
                row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": payload_digest(payload)}
            elif row["payload_digest"]:
                row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
        else:
            row["block"] = block.decode("utf-8", "replace")
        yield row


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder; without payloads, only their sizes and digests.

    The digest of a response is computed from the payload read. Each archive is read by one task, so
    keep archives at a size that fits there (a gigabyte, as is usual).
    """
    def rows(batches):
        for batch in batches:
            for archive in batch["content"]:
                part, size = [], 0
                for row in parse_records(archive):
                    part.append(row if payloads else row | {"payload": None})
                    size += row.get("payload_bytes") or 0
                    if len(part) == 2000 or size > 16 << 20:
                        yield pd.DataFrame(part, columns=columns).astype(object).where(lambda x: x.notna(), None)
                        part, size = [], 0
                if part:
                    yield pd.DataFrame(part, columns=columns).astype(object).where(lambda x: x.notna(), None)

    columns = [*FIELDS, "block", "payload_bytes", "payload"]
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
            .mapInPandas(rows, RECORDS))


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: request, response (or revisit) and metadata.

    Responses, revisits and metadata are joined to the request that they name as concurrent; a part
    that an archive lacks is null, and a response without a request stands alone. Repeated records
    count once, by their record id.
    """
    def part(name: str, *kinds: str) -> DataFrame:
        own = records.where(F.col("record_type").isin(*kinds)).dropDuplicates(["record_id"])
        key = "record_id" if name == "request" else F.coalesce("concurrent_to", "record_id")
        return own.select(F.col(key).alias("capture") if isinstance(key, str) else key.alias("capture"),
                          F.struct(*records.columns).alias(name))

    return (part("request", "request").join(part("response", "response", "revisit"), "capture", "full")
            .join(part("metadata", "metadata"), "capture", "left"))
