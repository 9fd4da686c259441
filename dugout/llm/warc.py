"""Web archives as seekable Zstandard bundles.

Pages are written as WARC records.  Records are grouped into frames that are
compressed independently, and each bundle ends with a seek table (a skippable
frame in Zstandard's seekable format), so a reader can fetch any frame alone.
An index maps each record to its frame and its offset within the frame.  Of
pages with the same payload only one keeps it; the others are ``revisit``
records that refer to it.

Workers write the bundles themselves, through Arrow's file systems, so the
target may be any shared store that Arrow reaches.  A worker that is tried
again writes a bundle of a new name, and the index names only the bundles of
tasks that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import ship_package

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# Bytes of records, unpacked, that one task reads back.
READ_BYTES = 1 << 25

# The names that Arrow gives to the stores that Spark reaches under these.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
SEEK_HEADER = struct.Struct("<II")
SEEK_ENTRY = struct.Struct("<II")
SEEK_FOOTER = struct.Struct("<IBI")

INDEX = "record string, bundle string, frame int, offset int, length int"


def arrow_folder(spark: SparkSession, folder: str) -> str:
    """The folder's full address as Arrow reads it, in the same store in which Spark finds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.toUri().getScheme() is None:
        path = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path)
    scheme, _, rest = path.toString().partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"archives can't be kept in {folder}: Arrow has no store for {scheme}")
    # Arrow takes a local path as it is; in an address, spaces and the like would have to be escaped.
    return "/" + rest.lstrip("/") if scheme == "file" else f"{ARROW_SCHEMES[scheme]}://{rest.removeprefix('//')}"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(number: int | None) -> str:
    return f"<urn:page:{number}>"


def warc_record(page: int, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that keeps only the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_name(page)}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if url:
        # A line end in a URL would end the header.
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_name(refers_to)}",
        ]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class BundleWriter:
    """Writes one bundle, frame by frame."""

    def __init__(self, folder: str):
        store, root = pafs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = store.open_output_stream(f"{root}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.filled = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame and its offset there."""
        if self.filled and self.filled + len(record) > FRAME_BYTES:
            self._end_frame()
        place = len(self.frames), self.filled
        self.records.append(record)
        self.filled += len(record)
        return place

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(b"".join(self.records))
        self.file.write(frame)
        self.frames.append((len(frame), self.filled))
        self.written += len(frame)
        self.records, self.filled = [], 0

    def close(self) -> None:
        if self.records:
            self._end_frame()
        table = b"".join(SEEK_ENTRY.pack(*f) for f in self.frames) + SEEK_FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.file.write(SEEK_HEADER.pack(SKIPPABLE, len(table)) + table)
        self.file.close()


def read_seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame of an open bundle."""
    size = file.size()
    file.seek(size - SEEK_FOOTER.size)
    count, _, magic = SEEK_FOOTER.unpack(file.read(SEEK_FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - SEEK_FOOTER.size - count * SEEK_ENTRY.size)
    frames, at = [], 0
    for compressed, _ in SEEK_ENTRY.iter_unpack(file.read(count * SEEK_ENTRY.size)):
        frames.append((at, compressed))
        at += compressed
    return frames


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page into bundles in ``folder``; the index of all records.

    The payload is the page's text in UTF-8, empty if null.  The page with the
    smallest id among those with equal payloads is the response, the others
    revisit it.  The index (``record, bundle, frame, offset, length``) is
    stored beside the bundles, in ``index``.  Ids must be whole numbers;
    repeated rows of one id are written once each, all as the response if
    their id is the smallest.  An empty table gives an empty index.
    """
    ship_package(pages.sparkSession)
    store = arrow_folder(pages.sparkSession, folder)
    rows = pages.select(
        F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    )
    rows = rows.withColumn("digest", F.sha1("html"))
    first = rows.groupBy("digest").agg(F.min("page").alias("first"))
    # Dealt anew, so that adaptive execution may split the join at a payload that very many pages have.
    first = first.hint("rebalance")
    rows = rows.join(first, "digest")
    repeats = F.col("first") < F.col("page")
    rows = rows.select(
        "page",
        "url",
        "digest",
        F.octet_length("html").alias("size"),
        F.when(~F.coalesce(repeats, F.lit(False)), F.col("html")).otherwise("").alias("html"),
        F.when(repeats, F.col("first")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            places = []
            for page, url, digest, size, html, refers_to in batch.itertuples(index=False, name=None):
                bundle = bundle or BundleWriter(store)
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                record = warc_record(page, url, html.encode(), digest, size, None if refers_to is None else int(refers_to))
                places.append((record_name(page), bundle.name, *bundle.add(record), len(record)))
                if bundle.written > BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            yield pd.DataFrame(places, columns=["record", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    rows.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def parse_record(record: bytes) -> tuple:
    """Page, payload size, payload digest, record type and the page referred to."""
    head, _, block = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(name.removeprefix("<urn:page:").removesuffix(">"))
    kind = headers["WARC-Type"]
    if kind == "response":
        return page(headers["WARC-Record-ID"]), len(payload), base32_sha1(payload), kind, None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    return page(headers["WARC-Record-ID"]), size, digest, kind, page(headers["WARC-Refers-To"])


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Every record of an archive: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Each frame is found by its bundle's seek table and read once, on its own.
    Size and digest of a response are taken from its payload; a revisit
    carries those of the payload that it stands for.  The number of tasks
    follows the size of the records, not that of the index.
    """
    ship_package(index.sparkSession)
    address = arrow_folder(index.sparkSession, folder)
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("records"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pafs.FileSystem.from_uri(address)
        for batch in batches:
            for name, wanted in batch.groupby("bundle"):
                with store.open_input_file(f"{root}/{name}") as file:
                    table = read_seek_table(file)
                    for frame, records in zip(wanted["frame"], wanted["records"], strict=True):
                        start, size = table[frame]
                        file.seek(start)
                        data = zstandard.ZstdDecompressor().decompress(file.read(size))
                        rows = [parse_record(data[r["offset"] : r["offset"] + r["length"]]) for r in records]
                        made = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                        yield made.astype({"refers_to": "Int64"})

    return frames.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
