"""Web archives (WARC 1.1) in which each payload is stored once.

Records are first reduced to headers: an id, the payload's digest and its size.
The headers are shuffled by digest; the record with the smallest id of each
digest is the original.  The others become revisit records, which point to it
instead of repeating its payload.  Payloads meet their verdict by record id, so
many copies of one payload don't meet in one task.

An archive is written as text with the WARC record end as its line separator,
so Spark's own writer does it on any storage, and gzip compresses it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rdfloom.llm.tables import saved, shared_folder, table

#: Payloads of fewer bytes are stored each time.
LEAST_BYTES = 0
#: Most records in one archive file.
RECORDS = 2_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"
_RECORD = ("record_id string, record_type string, target_uri string, payload_digest string,"
           " payload_bytes bigint, refers_to string, payload binary")


@F.arrow_udf(StringType())
def _digest(payloads: pa.Array) -> pa.Array:
    """SHA-1 in base32, as WARC headers have it."""
    return pa.array([base64.b32encode(hashlib.sha1(x.as_buffer() if x.is_valid else b"").digest()).decode() for x in payloads], pa.string())


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Decide which of ``records(record_id, payload_digest, payload_bytes)`` are stored in full.

    Adds ``refers_to``, the smallest id with the same digest, to all other
    records of it; it is null for originals and for payloads of fewer than
    ``least_bytes`` bytes.
    """
    originals = (records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest", "payload_bytes")
                 .agg(F.min("record_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = records.join(originals, ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("refers_to", F.when(F.col("record_id") != F.col("original"), F.col("original"))).drop("original")


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = LEAST_BYTES, records: int = RECORDS) -> None:
    """Write ``pages(record_id, target_uri, payload)`` as deduplicated archives to the new folder ``path``.

    A null payload is empty, a null address ``about:blank``; line ends in an
    address become spaces.  Repeated ids are records of their own.  Other
    columns are not stored.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    uri = F.coalesce(F.regexp_replace("target_uri", r"[\r\n]+", " "), F.lit("about:blank"))
    found = pages.select("record_id", uri.alias("target_uri"), payload.alias("payload"), _digest(payload).alias("payload_digest"),
                         F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    headers = saved(found.select("record_id", "payload_digest", "payload_bytes"), "warc-headers")
    revisits = resolve_revisits(headers, least_bytes).where("refers_to is not null")
    marked = found.join(revisits.select("record_id", "payload_digest", "refers_to").distinct(), ["record_id", "payload_digest"], "left")
    again = F.col("refers_to").isNotNull()
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(again, F.concat(
            _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
            _header("WARC-Profile", F.lit(PROFILE)),
            _header("X-Payload-Length", F.col("payload_bytes").cast("string")))).otherwise(F.lit("")),
        _header("Content-Type", F.lit("text/html")),
        _header("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    lines = marked.select(F.concat(head.cast("binary"), body).cast("string").alias("value"))
    lines.write.option("lineSep", _END).option("maxRecordsPerFile", records).option("compression", "gzip").text(path)


def _records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, in order."""
    at = 0
    while at < len(data):
        end = data.index(_END.encode(), at)
        fields = dict(x.split(": ", 1) for x in data[at:end].decode().split("\r\n")[1:])
        start, size = end + len(_END), int(fields["Content-Length"])
        name = fields["WARC-Record-ID"][len("<urn:page:"):-1]
        refers = fields.get("WARC-Refers-To")
        yield {
            "record_id": name or None, "record_type": fields["WARC-Type"], "target_uri": fields["WARC-Target-URI"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(fields.get("X-Payload-Length", size)),
            "refers_to": refers and refers[len("<urn:page:"):-1], "payload": data[start:start + size]}
        at = start + size + len(_END)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; a revisit's payload is empty, its size the original's."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string())
                           for c in ("record_id", "record_type", "target_uri", "payload_digest", "payload_bytes", "refers_to", "payload")])
        for batch in batches:
            for content in batch.column(0):
                rows = [x if payloads else x | {"payload": None} for x in _records(gzip.decompress(content.as_py()))]
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, each payload once, and read the archives back."""
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.col("html").cast("binary").alias("payload"))
    path = f"{shared_folder(spark)}/corpus/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    return read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))
