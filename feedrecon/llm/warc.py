"""WARC archives with a two-level capture index.

Captures are sorted by their address with the host reversed (``org,example)/page``) and dealt to
one archive for each task. Beside each archive lies its index: the sorted entries in compressed
blocks, then a sparse directory with the first key of every block. A reader finds the archive by
the first keys of all archives, the block by the directory, the entry in the block, each by binary
search, and then reads just that record's bytes. Archives and indexes go to any file system that
pyarrow can open by its address.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.shared import in_small_batches, stored
from feedrecon.session import new_run_dir

BLOCK_ENTRIES = 1000
#: Payloads below this size are stored in full even where another record holds the same.
LEAST_REVISIT_BYTES = 1000
GZIP = 31  # zlib's window setting for gzip members
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def capture_key(url: Column, capture_id: Column) -> Column:
    """Sort key of a capture: reversed host, path and query, then the capture's id.

    The id keeps keys of a much-captured address apart, so they can spread over archives.
    """
    text = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_replace(text, r"(?s)^.*?://[^/?#]*", "")
    turned = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.encode(F.concat(turned, F.lit(")"), rest, F.lit("\n"), F.coalesce(capture_id, F.lit(""))), "utf-8")


def _header(lines: list[tuple[str, str]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode() + b"\r\n"


def _record(capture_id: str, url: str, date: str, digest: str, size: int, refers_to: str | None, payload: bytes) -> bytes:
    """One record; a revisit keeps the HTTP header, which tells the payload's size, but no payload."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html"), ("Content-Length", str(size))])
    block = http + (payload if refers_to is None else b"")
    named = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:capture:{capture_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        named[3:3] = [("WARC-Refers-To", f"<urn:capture:{refers_to}>"), ("WARC-Profile", PROFILE)]
    return b"WARC/1.1\r\n" + _header(named) + block + b"\r\n\r\n"


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's own header, its HTTP header, and the payload."""
    head, _, rest = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(named["Content-Length"])].partition(b"\r\n\r\n")
    return named, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured: dt.datetime | None = None,
) -> DataFrame:
    """Write one record for each row below ``folder``; return the archives with their first keys.

    ``captured`` is when the pages were fetched (UTC), by default now.

    Payloads are the column's text in UTF-8, null as empty. Of equal payloads of at least
    ``LEAST_REVISIT_BYTES``, the record with the largest id holds it and the others refer to it.
    Null addresses are stored as empty ones. A repeated row becomes a record of its own. A task
    that is run again writes new files; only those of the run that counted are returned.
    """
    date = (captured or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "utf-8")
    captures = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), payload.alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = captures.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
    originals = shared.agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Stored first, so that Spark knows their size and moves the payloads for this join only if it must.
    linked = captures.join(stored(originals, "repeated-payloads"), "digest", "left")
    keyed = linked.select(
        capture_key(F.col("url"), F.col("id").cast("string")).alias("key"),
        F.col("id").cast("string").alias("id"),
        "url",
        "digest",
        "size",
        F.when(F.col("original") != F.col("id"), F.col("original").cast("string")).alias("refers_to"),
        "payload",
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}"
        files, base = fs.FileSystem.from_uri(folder)
        archive = index = first = None
        block, directory = [], []

        def close_block() -> None:
            data = zlib.compress("\n".join(json.dumps(entry) for entry in block).encode())
            directory.append((block[0][0], index.tell(), len(data)))
            index.write(data)
            block.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if archive is None:
                    files.create_dir(base, recursive=True)
                    archive = files.open_output_stream(f"{base}/{name}.warc.gz", compression=None)
                    index = files.open_output_stream(f"{base}/{name}.index", compression=None)
                    first = row["key"]
                data = _gzip(
                    _record(row["id"] or "", row["url"], date, row["digest"], row["size"], row["refers_to"], row["payload"])
                )
                block.append((row["key"].hex(), archive.tell(), len(data)))
                archive.write(data)
                if len(block) == BLOCK_ENTRIES:
                    close_block()
        if archive is not None:
            if block:
                close_block()
            data = zlib.compress(json.dumps(directory).encode())
            index.write(data + len(data).to_bytes(8, "little"))
            archive.close()
            index.close()
            yield pa.RecordBatch.from_pydict({"first_key": [first], "archive": [f"{folder}/{name}"]})

    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(slices, "key").sortWithinPartitions("key")
    return stored(in_small_batches(ordered).mapInArrow(write, "first_key binary, archive string"), "archives")


class ArchiveReader:
    """Looks captures up in one archive, keeping its directory and the last block that was read."""

    def __init__(self, archive: str):
        files, path = fs.FileSystem.from_uri(archive)
        self.records = files.open_input_file(f"{path}.warc.gz")
        self.index = files.open_input_file(f"{path}.index")
        end = self.index.size() - 8
        size = int.from_bytes(self.index.read_at(8, end), "little")
        self.directory = json.loads(zlib.decompress(self.index.read_at(size, end - size)))
        self.first_keys = [first for first, _, _ in self.directory]
        self.at, self.block, self.keys = -1, [], []

    def _open(self, at: int) -> None:
        if at != self.at:
            _, start, size = self.directory[at]
            entries = zlib.decompress(self.index.read_at(size, start)).decode().split("\n")
            self.at, self.block = at, [json.loads(entry) for entry in entries]
            self.keys = [entry[0] for entry in self.block]

    def read(self, key: str) -> Iterator[bytes]:
        """The compressed records under a key in hexadecimal; entries with one key may fill several blocks."""
        for at in range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key)):
            self._open(at)
            for _, start, size in self.block[bisect_left(self.keys, key) : bisect_right(self.keys, key)]:
                yield self.records.read_at(size, start)


def read_captures(
    wanted: DataFrame, archives: DataFrame, id_col: str = "page_id", url_col: str = "url", payloads: bool = False
) -> DataFrame:
    """Look up the captures that ``wanted`` names by id and address, and describe their records.

    Columns: ``id_col``, ``payload_bytes``, ``payload_digest`` (hexadecimal SHA-1), ``record_type``,
    ``refers_to``, and ``payload`` if asked for (null in revisits). Unknown captures give no row. Where
    several records share id and address, each gives a row, however often they are asked for.
    The driver holds one key for each archive.
    """
    shelves = sorted((bytes(row["first_key"]), row["archive"]) for row in archives.collect())
    starts = [first for first, _ in shelves]
    id_type = wanted.schema[id_col].dataType.simpleString()

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shelf = [bisect_right(starts, key) - 1 for key in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shelf, pa.int32())], names=["key", "shelf"])

    def described(data: bytes) -> tuple:
        named, http, payload = read_record(data)
        digest = base64.b32decode(named["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        own, other = (
            named.get(name, "").removeprefix("<urn:capture:").removesuffix(">") or None for name in ("WARC-Record-ID", "WARC-Refers-To")
        )
        shown = payload if payloads and named["WARC-Type"] == "response" else None
        return own, int(http["Content-Length"]), digest, named["WARC-Type"], other, shown

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shelf, reader, last = None, None, None
        for batch in batches:
            rows = []
            for key, shelf in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if shelf != open_shelf:
                    open_shelf, reader = shelf, ArchiveReader(shelves[shelf][1])
                # Keys come sorted, so repeated ones follow each other.
                if key != last:
                    rows += map(described, reader.read(key.hex()))
                last = key
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list("abcdef"))

    keys = wanted.select(capture_key(F.col(url_col), F.col(id_col).cast("string")).alias("key"))
    routed = keys.mapInArrow(route, "key binary, shelf int").where("shelf >= 0")
    slices = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    together = routed.repartitionByRange(slices, "shelf", "key").sortWithinPartitions("shelf", "key")
    found = together.mapInArrow(read, "a string, b long, c string, d string, e string, f binary")
    return found.select(
        F.col("a").cast(id_type).alias(id_col),
        F.col("b").alias("payload_bytes"),
        F.col("c").alias("payload_digest"),
        F.col("d").alias("record_type"),
        F.col("e").cast(id_type).alias("refers_to"),
        *([F.col("f").alias("payload")] if payloads else []),
    )


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Archive all pages in a new folder, then look every one of them up again."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_captures(pages, write_archives(pages, folder, id_col, url_col, payload_col), id_col, url_col)
