"""Web pages as WARC records in ZIP archives, written and range-read by Spark tasks.

An archive is a ZIP file with two members, both stored without further compression:
``archive/data.warc.gz``, whose records are gzipped one by one, and ``indexes/index.csv``, which
lists where in that member each record lies. A record is read by its byte range alone.
"""

from __future__ import annotations

import gzip
import re
import struct
import zipfile
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.session import materialize, shared_dir
from feedsmith.sources.tables import read_table

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.csv"
#: Equal payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Bytes of an archive that one task reads, about.
READ_BYTES = 64 << 20
#: Bytes of an archive that lie together in one task, and of payloads that a task holds at once, about.
STRETCH_BYTES = 8 << 20

_RECORD_ID = "<urn:page:{}>"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def located(address: str) -> tuple[FileSystem, str]:
    """The file system and path of an address, which Hadoop may write as ``file:/folder``."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", address))


class Member(NamedTuple):
    """Where a member's own bytes lie in the archive."""

    start: int
    size: int


def _zip64(extra: bytes, size: int, packed: int, offset: int) -> tuple[int, int, int]:
    """Replace the 32-bit values that are marked as too large by those of the ZIP64 field."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
            return tuple(next(values) if value == 0xFFFFFFFF else value for value in (size, packed, offset))
        extra = extra[4 + length :]
    return size, packed, offset


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP archive by name, from its central directory (ZIP64 if it has one)."""
    end = file.size()
    tail_start = max(0, end - 65_557)
    tail = file.read_at(end - tail_start, tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":
        (record,) = struct.unpack_from("<Q", tail, at - 12)
        count, size, start = struct.unpack("<QQQ", file.read_at(24, record + 32))
    directory, members, at = file.read_at(size, start), {}, 0
    for _ in range(count):
        method, packed, size, names, extras, comment, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        size, packed, offset = _zip64(extra, size, packed, offset)
        if method == 0:
            local_names, local_extras = struct.unpack("<HH", file.read_at(4, offset + 26))
            members[name] = Member(offset + 30 + local_names + local_extras, size)
        at += 46 + names + extras + comment
    return members


def _record(page: dict) -> bytes:
    """A WARC record of an HTTP response; a revisit has the response's head but not its payload."""
    payload = (page["html"] or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {"WARC-Record-ID": _RECORD_ID.format("" if page["page_id"] is None else page["page_id"])}
    if page["refers_to"] is not None:
        fields |= {
            "WARC-Type": "revisit", "WARC-Refers-To": _RECORD_ID.format(page["refers_to"]),
            "WARC-Profile": _IDENTICAL_PAYLOAD,
        }
        payload = b""
    else:
        fields["WARC-Type"] = "response"
    if page["url"]:
        fields["WARC-Target-URI"] = quote(page["url"], safe="/:?#[]@!$&'()*+,;=%~")
    fields |= {
        "WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(head) + len(payload),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n{head}".encode() + payload + b"\r\n\r\n"


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> tuple:
    """Page id, type, page id referred to, URL, payload length, digest and payload of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    revisit = fields["WARC-Type"] == "revisit"
    return (
        _page_id(fields["WARC-Record-ID"]), fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")),
        fields.get("WARC-Target-URI"), length, fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        None if revisit else payload,
    )


def _as_batch(records: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*records), kinds)],
        names=["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"],
    )


def _referring(pages: DataFrame) -> DataFrame:
    """``pages`` with the digest of each payload and, in ``refers_to``, the smallest page id with the
    same payload if that is another page's."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.col("html").cast("string").alias("html"), F.sha2(payload, 256).alias("digest"),
    )
    long_enough = pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = long_enough.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    revisits = (
        long_enough.join(first.where("n > 1").drop("n"), "digest")
        .where("page_id <> refers_to").distinct()
    )
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``, one per partition, and
    return their addresses in the column ``archive``. ``folder`` is a URI that all executors reach.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id is stored and
    the others refer to it. A null html is an empty payload; an empty table gives no archive. An
    attempt of a task that is lost leaves a file that no address names.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, rows = f"{folder}/{uuid4().hex}.zip", (row for batch in batches for row in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        system, path = located(archive)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as target:
            index, at = [], 0
            with target.open(DATA_MEMBER, "w", force_zip64=True) as data:
                for row in (one for part in ((first,), rows) for one in part):
                    packed = gzip.compress(_record(row), 4, mtime=0)
                    data.write(packed)
                    index.append(f"{at},{len(packed)}\n")
                    at += len(packed)
            target.writestr(INDEX_MEMBER, "".join(index))
        yield pa.RecordBatch.from_pydict({"archive": [archive]})

    return materialize(_referring(pages).mapInArrow(write, "archive string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (column ``archive``): page_id, record_type, refers_to, url,
    payload_bytes and payload_digest of the full payload, and payload, which is null for revisits.

    The indexes are read first; then tasks read byte ranges of the archives, so a large archive is
    shared out among several.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            system, path = located(archive)
            with system.open_input_file(path) as file:
                members = stored_members(file)
                data, index = members[DATA_MEMBER], members[INDEX_MEMBER]
                lines = file.read_at(index.size, index.start).decode().split("\n")[:-1]
            places = [tuple(map(int, line.split(","))) for line in lines]
            yield pa.RecordBatch.from_pydict({
                "archive": [archive] * len(places),
                "start": [data.start + start for start, _ in places],
                "size": [size for _, size in places],
            })

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = (place for batch in batches for place in zip(*(column.to_pylist() for column in batch.columns)))
        for archive, own in groupby(places, key=lambda place: place[0]):
            system, path = located(archive)
            with system.open_input_file(path) as file:
                records, held = [], 0
                for _, start, size in own:
                    record = gzip.decompress(file.read_at(size, start))
                    records.append(_parsed(record))
                    held += len(record)
                    if held >= STRETCH_BYTES:
                        yield _as_batch(records)
                        records, held = [], 0
                if records:
                    yield _as_batch(records)

    places = materialize(archives.select("archive").mapInArrow(locate, "archive string, start long, size long"), "places")
    total = places.agg(F.sum("size")).first()[0] or 0
    # The places are small and the records behind them are not, so Spark can't choose the number of tasks.
    tasks = max(-(-total // READ_BYTES), archives.sparkSession.sparkContext.defaultParallelism)
    stretch = F.floor(F.col("start") / STRETCH_BYTES)
    return places.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "start").mapInArrow(
        read, "page_id long, record_type string, refers_to long, url string, payload_bytes long,"
        " payload_digest string, payload binary"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as archives and read back. Lengths and digests of stored payloads are taken
    from the payloads that were read."""
    folder = shared_dir(spark, "warc")
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder))
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type", "refers_to",
    )
