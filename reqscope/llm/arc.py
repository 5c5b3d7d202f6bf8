"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file starts with a version block that names the fields of all later header
lines; version 1 has five, version 2 ten. Every record is a header line, as many bytes
as its last field declares, and a line end. The converter follows the declared lengths,
so a payload may hold anything, and makes what WARC asks for and ARC lacks: record
identifiers, timestamps, types, and SHA-1 digests of block and payload.

Of responses with equal payloads one is kept whole; the others become *revisit*
records that hold their HTTP headers only and refer to it. Spark finds them by grouping
digests, so a payload that very many pages share is reduced before it travels.

Identifiers follow from a record's content, so a task that runs again writes the same
record; rows that repeat a record stay, with equal identifiers. Archives are written, compressed,
to a fresh folder in the shared directory. Each ends with the record that takes it past
``ARCHIVE_BYTES``, so that a task can read it whole, however long the pages are.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqscope.llm.code import share_code
from reqscope.session import new_run_dir

VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"
ARCHIVE_BYTES = 16_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {1: 5, 2: 10}

RECORDS = "number long, uri string, date string, media_type string, head binary, payload binary, digest string"


def sha1(data: bytes) -> str:
    """A SHA-1 digest as web archives write it: upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and content of every record after the version block.

    A header line with too few fields, or one that declares more bytes than are left,
    ends the reading with an error: nothing after it could be trusted.
    """
    at, fields = 0, None
    while at < len(archive):
        if archive[at : at + 1] == b"\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        end = len(archive) if end < 0 else end
        values = archive[at:end].decode("utf-8", errors="replace").strip("\r").split(" ")
        if not values[-1].isdigit() or end + 1 + int(values[-1]) > len(archive):
            raise ValueError(f"ARC header without a usable length at byte {at}")
        content = archive[end + 1 : end + 1 + int(values[-1])]
        at = end + 1 + int(values[-1])
        if fields is None:
            lines = content.decode("utf-8", errors="replace").split("\n")
            version = int(lines[0].split(" ")[0])
            fields = lines[1].split(" ")
            if FIELDS.get(version) != len(fields):
                raise ValueError(f"ARC version {version} with {len(fields)} fields")
            continue
        if len(values) < len(fields):
            raise ValueError(f"ARC header with {len(values)} of {len(fields)} fields")
        # A URL may hold spaces; all other fields don't.
        extra = len(values) - len(fields) + 1
        yield dict(zip(fields, [" ".join(values[:extra]), *values[extra:]])), content


def split_response(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a response, with the empty line, and its payload."""
    end = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -1
    return (content[: end + 4], content[end + 4 :]) if end >= 0 else (b"", content)


def http_header(head: bytes, name: str) -> str | None:
    m = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head)
    return m[1].decode("utf-8", errors="replace").strip() if m else None


def read_arc(archives: DataFrame, number_header: str) -> DataFrame:
    """Every record of ARC files (``content``), parsed.

    ``number`` is the whole number in the response header ``number_header``; null where absent.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for header, content in arc_records(archive.as_py() or b""):
                    head, payload = split_response(content)
                    number = http_header(head, number_header)
                    when = header["Archive-date"].ljust(14, "0")
                    date = f"{when[:4]}-{when[4:6]}-{when[6:8]}T{when[8:10]}:{when[10:12]}:{when[12:14]}Z"
                    rows.append((int(number) if number else None, header["URL"], date, header["Content-type"], head, payload, sha1(payload)))
                kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.binary(), pa.string()]
                columns = list(zip(*rows)) or [()] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["number", "uri", "date", "media_type", "head", "payload", "digest"])

    return archives.select("content").mapInArrow(parse, RECORDS)


def record_id(digest: str, number: int | None, uri: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {number} {uri}')}>"


def warc_record(number: int | None, uri: str, date: str, media_type: str, head: bytes, payload: bytes, digest: str,
                original: int | None, original_uri: str | None) -> bytes:
    """A WARC record without its end; a revisit if another record is the ``original``."""
    revisit = bool(head) and (original, original_uri) != (number, uri)
    block = head if revisit else head + payload
    lines = [VERSION, f"WARC-Type: {'revisit' if revisit else 'response' if head else 'resource'}", f"WARC-Record-ID: {record_id(digest, number, uri)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: {record_id(digest, original, original_uri)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += [f"Content-Type: {'application/http; msgtype=response' if head else media_type}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def convert(archives: DataFrame, number_header: str, least_bytes: int = 0) -> str:
    """Write ARC files (``content``) as WARC archives; returns their folder.

    Of responses with equal payloads of at least ``least_bytes``, the one with the
    smallest number in ``number_header`` stays whole (of equal numbers: the smallest URI).
    """
    share_code(archives.sparkSession)
    records = read_arc(archives, number_header)
    small = records.where((F.length("payload") >= least_bytes) & (F.length("head") > 0)).groupBy("digest").agg(
        F.min(F.struct(F.col("number").alias("number"), F.col("uri").alias("uri"))).alias("original"))
    joined = records.join(small, "digest", "left").select(
        "number", "uri", "date", "media_type", "head", "payload", "digest",
        F.when(F.length("payload") >= least_bytes, F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([RECORD_END.encode().join(records)], pa.binary())], ["archive"])

        for batch in batches:
            for row in zip(*batch.columns):
                r = [value.as_py() for value in row]
                records.append(warc_record(*r[:7], *((r[7]["number"], r[7]["uri"]) if r[7] else r[:2])))
                size += len(records[-1])
                if size > ARCHIVE_BYTES:
                    yield archive()
                    records, size = [], 0
        if records:
            yield archive()

    folder = new_run_dir(archives.sparkSession, "warc")
    written = joined.mapInArrow(write, "archive binary").select(F.col("archive").cast("string"))
    # Every line that Spark writes is an archive in a file of its own, and its line end is the end of the last record.
    written.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", 1).text(folder, compression="gzip")
    return folder


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of every WARC record, by declared lengths; gzip is undone first."""
    if archive.startswith(b"\x1f\x8b"):
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield headers, archive[end + 4 : end + 4 + size]
        at = end + 4 + size + len(RECORD_END)


def read_warc(spark, folder: str, number_header: str) -> DataFrame:
    """``number, record_id, record_type, refers_to_id, uri, payload_digest, payload_bytes`` of every record."""
    share_code(spark)
    names = ["number", "record_id", "record_type", "refers_to_id", "uri", "payload_digest", "payload_bytes"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for h, block in warc_records(archive.as_py()):
                    head, payload = split_response(block)
                    number = http_header(head, number_header)
                    size = int(http_header(head, "Content-Length")) if h["WARC-Type"] == "revisit" else len(payload)
                    rows.append((int(number) if number else None, h["WARC-Record-ID"], h["WARC-Type"], h.get("WARC-Refers-To"),
                                 h["WARC-Target-URI"], h["WARC-Payload-Digest"].removeprefix("sha1:"), size))
                kinds = [pa.int64(), *[pa.string()] * 5, pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, "number long, record_id string, record_type string, refers_to_id string, uri string, payload_digest string, payload_bytes long")


def originals_named(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the number of the record that a revisit refers to."""
    kept = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"))
    return records.join(kept.distinct(), "refers_to_id", "left")
