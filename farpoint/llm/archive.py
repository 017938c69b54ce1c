"""Web pages in WARC archives that store every payload once.

A payload's digest is its address.  The page with the smallest id of each digest is
written as a ``response`` with the payload; the others are ``revisit`` records, which
hold headers only and name that response.  Reading parts the records into exact headers
and payloads, checks every digest against the bytes, and joins them again on the digest.

Archives are gzipped files of a bounded size, written and read by Spark in parallel.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes in one archive file, on average.
ARCHIVE_BYTES = 32_000_000
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers have it."""
    text = F.sha1(payload)
    quads = [F.lpad(F.conv(F.substring(text, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page into ``folder``, which must not exist.

    Payloads of fewer than ``least_bytes`` bytes are always stored with their record.  A
    null payload is empty; a null address becomes a ``urn`` of the page.  A repeated page
    is written each time; every copy of the response is one.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"))
    # Copies are found on digests alone, so the payloads of a common page never meet in one task.
    digests = rows.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes")).distinct()
    shared = digests.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    revisits = (digests.join(shared.where("first != last"), "digest").where("id != first and bytes >= " + str(int(least_bytes)))
                .select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "first"))
    known = (rows.join(revisits, (F.col("id") == F.col("_id")) & (F.sha2("payload", 256) == F.col("_digest")), "left"))

    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END))
    again = F.col("first").isNotNull()
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), name),
             F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\r\n]", "%0A"), name)),
             F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), payload_digest(F.col("payload"))),
             F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
             F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.lit("Content-Type: application/http; msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(_END), block)
    mean = rows.agg(F.avg(F.octet_length("payload"))).first()[0] or 1
    (known.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / mean))).text(folder))


def _records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Headers and block of each record of one archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        size = int(re.search(rb"\r\nContent-Length: (\d+)$", data[at:end])[1])
        yield data[at:end], data[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            out: dict[str, list] = {name: [] for name in ("header", "record_id", "record_type", "refers_to", "digest", "payload")}
            for head, block in _records(zlib.decompress(content.as_py(), 31)):
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = block.partition(b"\r\n\r\n")
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                stored = fields["WARC-Type"] == "response"
                if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                for column, value in zip(out, (head + b"\r\n\r\n" + http, fields["WARC-Record-ID"], fields["WARC-Type"],
                                               fields.get("WARC-Refers-To"), digest, payload if stored else None), strict=True):
                    out[column].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("header", pa.binary()), *[(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "digest")],
                 ("payload", pa.binary())]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives: exact ``header`` bytes, ``record_id``, ``record_type``, ``refers_to``, ``digest``
    and the ``payload`` of responses.  A payload that doesn't match its digest stops the job."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(
        _parse, "header binary, record_id string, record_type string, refers_to string, digest string, payload binary")


def restore(records: DataFrame) -> DataFrame:
    """Give every revisit the payload of the response that it names, so that each record is whole again."""
    stored = records.where("record_type = 'response'").select(F.col("record_id").alias("_from"), F.col("digest").alias("_digest"),
                                                              F.col("payload").alias("_payload")).dropDuplicates(["_from", "_digest"])
    whole = records.where("record_type = 'response'")
    again = (records.where("record_type = 'revisit'")
             .join(stored, (F.col("refers_to") == F.col("_from")) & (F.col("digest") == F.col("_digest")), "left")
             .withColumn("payload", F.col("_payload")).select(whole.columns))
    return whole.unionByName(again)


def page_id(name: Column) -> Column:
    """The page's id in a record's name; null for a page without id."""
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
