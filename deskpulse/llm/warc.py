"""Web archives: write pages as WARC records, and read archives back as one
nested row per capture."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.shared import has_own_keys, with_row_numbers

_END = "\r\n\r\n"
_RECORD = "kind string, record_id string, concurrent_to string, refers_to string, uri string, digest string, payload_bytes long, payload string, fields string"


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a string's UTF-8 bytes."""
    digest = F.sha1(payload)
    pieces = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*pieces), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, date: str, headers: list[Column], content_type: str, block: Column) -> Column:
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Date: {date}\r\nWARC-Record-ID: "), record_id, F.lit("\r\n"), *headers]
    return F.concat(*lines, F.lit(f"Content-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html", dedup_bytes: int = 0, file_bytes: int = 256 << 20) -> None:
    """Write a request, a response and a metadata record for each page to
    gzipped WARC files in the new folder ``path``.

    Of the pages with equal payloads of at least ``dedup_bytes`` bytes the one
    with the largest id is written as a response; the others become revisit
    records that refer to it and carry no payload. A null payload is empty, a
    null address is written as ``about:blank``, and line breaks and spaces in
    addresses are percent-encoded. Every row is a capture of its own, also if
    it shares its id with others or has none; record ids then carry a number
    besides. A file ends after ``file_bytes`` bytes of records (before
    compression) or one record, if that is longer. Files are written by Spark's
    text writer, so ``path`` may lie in any store that Spark reaches.
    """
    captures = pages.select(F.col(page_id).cast("long").alias("id"), F.coalesce(F.col(url), F.lit("about:blank")).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    captures = captures.withColumn("number", F.lit(0)) if has_own_keys(captures, "id", all_rows=True) else with_row_numbers(captures, "id", "html", "number")
    captures = captures.withColumn("digest", payload_digest(F.col("html"))).withColumn("own", F.struct("id", "number"))
    latest = captures.groupBy("digest").agg(F.max("own").alias("latest"), F.count("*").alias("n")).where("n > 1").select("digest", "latest")
    repeats = F.coalesce(F.col("latest") != F.col("own"), F.lit(False)) & (F.octet_length("html") >= dedup_bytes)

    def record_id(kind: str, key: str = "own") -> Column:
        number = F.when(F.col(f"{key}.number") > 0, F.concat(F.lit(":"), F.col(f"{key}.number"))).otherwise("")
        return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(f"{key}.id").cast("string"), F.lit("")), number, F.lit(f":{kind}>"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    for char, code in (("%0D", "\r"), ("%0A", "\n"), ("%20", " ")):
        captures = captures.withColumn("url", F.replace("url", F.lit(code), F.lit(char)))
    target, to = header("WARC-Target-URI", F.col("url")), header("WARC-Concurrent-To", record_id("response"))
    digest = header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), F.col("html"))
    response = _record("response", record_id("response"), date, [target, digest], "application/http; msgtype=response", http)
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    revisit = _record("revisit", record_id("response"), date, [target, digest, profile, header("WARC-Refers-To", record_id("response", "latest"))], "application/http; msgtype=response", F.lit("HTTP/1.1 200 OK\r\n\r\n"))
    request = _record("request", record_id("request"), date, [target, to], "application/http; msgtype=request", F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = _record("metadata", record_id("metadata"), date, [target, to], "application/warc-fields", F.concat(F.lit("page-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n")))
    records = captures.join(latest, "digest", "left").select(F.concat_ws(_END, request, F.when(repeats, revisit).otherwise(response), metadata).alias("value"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the file that each record of a task goes to."""
        written = 0
        for batch in batches:
            until = np.cumsum(np.append(written, pc.binary_length(batch.column(0)).to_numpy()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((until[:-1] // file_bytes).astype(np.int32))], names=["value", "file"])
            written = until[-1]

    records = records.mapInArrow(fill, "value string, file int")
    records.write.partitionBy("file").option("lineSep", _END).option("compression", "gzip").text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and content block of each record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the WARC files below ``path``, plain or gzipped.

    Each file is read by one task, record by record. Length and digest are
    taken from the payload itself (for HTTP records what follows the HTTP
    header); records that carry none have the digest of their header only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split(" ")[0] for f in _RECORD.split(", ")]
        kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        rows, held = [], 0
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(memoryview(content.as_buffer()))
                if raw.getbuffer()[:2] == b"\x1f\x8b":
                    raw = gzip.open(raw)
                for fields, block in parse_archive(raw):
                    kind = fields["warc-type"]
                    body = block.partition(b"\r\n\r\n")[2] if kind == "response" and "application/http" in fields.get("content-type", "") else b""
                    known = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    digest = base64.b32encode(hashlib.sha1(body).digest()).decode() if kind == "response" else known
                    payload = body.decode("utf-8", "replace") if with_payload and kind == "response" else None
                    plain = block.decode("utf-8", "replace") if kind == "metadata" else None
                    rows.append((kind, fields["warc-record-id"], fields.get("warc-concurrent-to"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), digest, len(body) if kind == "response" else None, payload, plain))
                    held += len(payload or "") + 200
                    if held > 8 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").option("recursiveFileLookup", "true").load(path).select("content").mapInArrow(run, _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit record with the nested
    request and metadata records that name it in ``WARC-Concurrent-To``.

    Records meet by that identifier, wherever they lie in the archives. A
    capture without request or metadata has null there; of several, the one
    with the smallest record id counts. A revisit takes length and digest from
    the response that it refers to, or has a null length if that is missing.
    """
    main = F.col("kind").isin("response", "revisit")
    group = F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to"))
    part = F.struct("record_id", "uri", "fields")
    captures = (
        records.where(main | F.col("kind").isin("request", "metadata"))
        .withColumn("capture_id", group)
        .where("capture_id is not null")
        .groupBy("capture_id")
        .agg(
            F.min(F.when(main, F.struct("kind", "uri", "digest", "payload_bytes", "refers_to", "payload"))).alias("capture"),
            F.min(F.when(F.col("kind") == "request", part)).alias("request"),
            F.min(F.when(F.col("kind") == "metadata", part)).alias("metadata"),
        )
        .where("capture is not null")
    )
    originals = captures.where("capture.kind = 'response'").select(F.col("capture_id").alias("original"), F.col("capture.payload_bytes").alias("original_bytes"))
    # Responses refer to nothing; names that no record has spread them over all tasks.
    wanted = F.coalesce("capture.refers_to", F.concat(F.lit("none for "), "capture_id"))
    return captures.join(originals, wanted == F.col("original"), "left").select(
        "capture_id", F.col("capture.kind").alias("record_type"), "capture.uri", "capture.digest", F.coalesce("capture.payload_bytes", "original_bytes").alias("payload_bytes"), "capture.refers_to", "capture.payload", "request", "metadata"
    )
