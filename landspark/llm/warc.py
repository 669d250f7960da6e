"""Web archives: write pages as WARC records in ZIP packages, and range-read the records back.

A package holds ``archive/data.warc.gz``, each record compressed on its own, and
``indexes/index.cdxj``, which says where each record lies. Both are stored without
further compression, so a reader takes any record from the package in place.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.llm.zip_reader import members, read_at
from landspark.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def record(kind: str, record_id: str, url: str | None, refers_to: str | None, digest: str, payload: bytes, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP headers of the response, with its payload's length, but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if kind == "response":
        block += payload
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": None if kind == "response" else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record as :data:`RECORDS` names them. A payload that doesn't match its digest raises."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "target_uri": headers.get("WARC-Target-URI"),
        "refers_to": headers.get("WARC-Refers-To", "").strip("<>") or None,
        "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if response else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id, url, html`` as packages under ``folder`` and return their ``path, size``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the least ``page_id``
    is a response, the others revisit it. A null html is an empty payload, a null url leaves the header out;
    pages without an id, and repeated rows of the least one, are responses. No pages give no package.

    ``folder`` must be reachable from every executor. Tasks name their packages at random and the list
    of packages is written last, so what a lost task leaves behind is never read.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    long_enough = F.octet_length("payload") >= least_bytes
    copies = pages.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("source"), F.count("*").alias("n"))
    linked = pages.join(copies.where("n > 1").select("digest", "source"), "digest", "left")
    source = F.when(long_enough & (F.col("source") != F.col("page_id")), F.col("source")).alias("source")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for part in range(0, batch.num_rows, 500) for r in batch.slice(part, 500).to_pylist())
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        row = next(rows, None)
        while row:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out:
                with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                    with package.open(DATA, "w", force_zip64=True) as data:
                        while row and at < PACKAGE_BYTES:
                            name = f"urn:page:{'' if row['page_id'] is None else row['page_id']}"
                            kind = "response" if row["source"] is None else "revisit"
                            refers_to = None if row["source"] is None else f"urn:page:{row['source']}"
                            digest = base64.b32encode(row["digest"]).decode()
                            packed = gzip.compress(record(kind, name, row["url"], refers_to, digest, row["payload"], date), 1, mtime=0)
                            data.write(packed)
                            index.append(f"{name} {json.dumps({'offset': at, 'length': len(packed)})}\n")
                            at += len(packed)
                            row = next(rows, None)
                    package.writestr(INDEX, "".join(index))
            size = store.get_file_info(path).size
            yield pa.RecordBatch.from_pydict({"path": [folder.rstrip("/") + path[len(root.rstrip("/")) :]], "size": [size]})

    written = linked.select("page_id", "url", "payload", "digest", source).mapInArrow(write, "path string, size long")
    written.write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.parquet(f"{folder}/packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """The WARC records of packages (``path, size``), as :data:`RECORDS`; a revisit has no payload.

    The directories and indexes give the place of every record. Neighbouring records form ranges of
    some megabytes, which are dealt over all tasks, so one large package is read by many. A damaged package raises.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    found = members(file, row["size"])
                    index = read_at(file, found[INDEX].start, found[INDEX].size).decode()
                places = [json.loads(line.split(" ", 1)[1]) for line in index.splitlines()]
                ranges, end = [], 0
                for place in places:
                    if place["offset"] >= end:
                        start, end = found[DATA].start + place["offset"], place["offset"] + RANGE_BYTES
                        ranges.append({"path": row["path"], "start": start, "lengths": []})
                    ranges[-1]["lengths"].append(place["length"])
                schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
                yield pa.RecordBatch.from_pylist(ranges, schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        kinds = [{"long": pa.int64(), "binary": pa.binary()}.get(c.split()[1], pa.string()) for c in RECORDS.split(", ")]
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    data = read_at(file, row["start"], sum(row["lengths"]))
                found, at = [], 0
                for length in row["lengths"]:
                    found.append(parse_record(gzip.decompress(data[at : at + length])))
                    at += length
                    if len(found) == 500 or at == len(data):
                        yield pa.RecordBatch.from_pylist(found, pa.schema(list(zip(names, kinds, strict=True))))
                        found = []

    ranges = packages.select("path", "size").mapInArrow(locate, "path string, start long, lengths array<long>")
    size = packages.agg(F.sum("size")).first()[0] or 0
    return ranges.repartition(1 + size // RANGE_BYTES, "path", "start").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: each page's payload size and digest, and which page it revisits."""
    packages = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "warc"))
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archives(packages).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
