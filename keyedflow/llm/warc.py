"""Web captures as WARC archives: writing pages and assembling what was read back.

A capture is a request, a response (or a revisit of an equal payload stored
elsewhere) and a metadata record; the request and the metadata name the
response in ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import stored

#: Smaller payloads are stored again instead of referred to.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 6_000
_CRLF = "\r\n"
RECORD = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
    "payload_length long, payload_digest string, content binary"
)


def _record(kind: str, record_id: Column, uri: Column, more: list[Column], content: Column) -> Column:
    """Text of one record but for the blank lines that end it."""
    head = [F.lit(f"WARC/1.1{_CRLF}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit("WARC-Date: 2025-01-01T00:00:00Z")]
    head += [F.concat(F.lit("WARC-Target-URI: "), uri), *more, F.concat(F.lit("Content-Length: "), F.octet_length(content))]
    return F.concat(F.concat_ws(_CRLF, *head), F.lit(_CRLF * 2), content)


def write_archives(pages: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write every page (``page_id``, ``url``, ``html``) as a capture into gzipped WARC files below ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the
    largest page_id is stored and the others revisit it.  A null html is an
    empty payload, a null url an empty one; line breaks in a url become spaces.
    Pages without page_id are stored as they are and never revisited.
    """
    rows = pages.select("page_id", F.translate(F.coalesce("url", F.lit("")), _CRLF, "  ").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("bytes", F.octet_length("html"))
    # Written first, so that its true size decides whether the pages need a shuffle.
    first = rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("page_id").alias("n"))
    rows = rows.join(stored(first.where("n > 1").drop("n"), "warc-repeats"), "digest", "left")
    revisit = F.col("stored") > F.col("page_id")

    def name(kind: str, page: Column) -> Column:
        return F.concat(F.lit(f"<urn:capture:{kind}:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("digest"), F.lit(">"))

    response = name("response", F.col("page_id"))
    uri, concurrent = F.col("url"), F.concat(F.lit("WARC-Concurrent-To: "), response)
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.col("bytes"), F.lit(_CRLF * 2))
    kind = F.lit("Content-Type: application/http; msgtype=response")
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    refers = F.concat(F.lit("WARC-Refers-To: "), name("response", F.col("stored")))
    records = F.array(
        _record("request", name("request", F.col("page_id")), uri, [concurrent, F.lit("Content-Type: application/http; msgtype=request")], F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{_CRLF * 2}"))),
        F.when(revisit, _record("revisit", response, uri, [digest, refers, profile, kind], http)).otherwise(_record("response", response, uri, [digest, kind], F.concat(http, F.col("html")))),
        _record("metadata", name("metadata", F.col("page_id")), uri, [concurrent, F.lit("Content-Type: application/warc-fields")], F.concat(F.lit("charset: utf-8"), F.lit(_CRLF))),
    )
    lines = rows.select(F.explode(records).alias("value"))
    lines.write.option("lineSep", _CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse_archive(data: bytes) -> Iterator[dict]:
    """Records of one WARC file, plain or gzipped in one or many members, read by their Content-Length."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data))
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record starts with {version[:40]!r}")
        fields: dict[str, str] = {}
        while line := stream.readline().strip():
            key, _, value = line.decode().partition(":")
            fields[key.lower()] = value.strip()
        content = stream.read(int(fields["content-length"]))
        kind, payload, length = fields.get("warc-type"), content, len(content)
        if "application/http" in fields.get("content-type", ""):
            head, _, payload = content.partition(b"\r\n\r\n")
            sizes = [int(x.partition(b":")[2]) for x in head.split(b"\r\n")[1:] if x.lower().startswith(b"content-length:")]
            length = sizes[0] if kind == "revisit" and sizes else len(payload)
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        yield {
            "record_type": kind,
            "record_id": fields.get("warc-record-id"),
            "concurrent_to": fields.get("warc-concurrent-to"),
            "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_length": length,
            "payload_digest": digest if kind == "revisit" else hashlib.sha1(payload).hexdigest(),
            "content": payload,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files below ``path``, with the columns of ``RECORD``.

    Length and digest are those of the payload as it was read; a revisit has no
    payload of its own and gives those of the payload that it stands for.
    """

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD.split(", ")]
        for batch in batches:
            for data in batch["content"]:
                records = parse_archive(data)
                while part := [r for _, r in zip(range(1000), records)]:
                    yield pd.DataFrame(part, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parsed, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, ``request`` and ``metadata``.

    Requests and metadata are joined to the response or revisit that they are
    concurrent to; either is null where the archives hold none.  Records that
    are concurrent to nothing in the archives are left out; of several for one
    capture, one is taken.
    """
    fields = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    responses = records.where("record_type in ('response', 'revisit')").select(F.col("record_id").alias("capture"), fields.alias("response"))
    for kind in ("request", "metadata"):
        side = records.where(F.col("record_type") == kind).select(F.col("concurrent_to").alias("capture"), fields.alias(kind))
        responses = responses.join(side.groupBy("capture").agg(F.any_value(kind).alias(kind)), "capture", "left")
    return responses.drop("capture")
