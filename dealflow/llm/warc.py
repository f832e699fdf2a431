"""Web archives packaged as ZIP files.

An archive holds two stored (uncompressed) members: `archive/data.warc.gz`, one gzip member per
WARC record, and `indexes/index.jsonl`, one line per record with its offset and length. The
reader parses the central directory, in ZIP64 form too, finds both members and reads records by
their byte ranges, without extracting the package.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.common import attach, file_system, materialize, text_blocks

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.jsonl"
LEAST_SHARED_BYTES = 100
READ_BYTES = 4 << 20
MAX_32, MAX_16 = 0xFFFFFFFF, 0xFFFF

END = struct.Struct("<4s4H2LH")
END_64_LOCATOR = struct.Struct("<4sLQL")
END_64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")


@dataclass(frozen=True)
class Member:
    """A file in a ZIP package: where its local header starts, its size, and how it is stored."""

    header: int
    size: int
    stored: bool


def zip_directory(file, size: int) -> dict[str, Member]:
    """Members of the ZIP package in an open file, from its central directory."""
    tail_start = max(size - END.size - MAX_16 - END_64_LOCATOR.size, 0)
    tail = _read(file, tail_start, size - tail_start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no central directory: not a ZIP package")
    *_, count, length, start, _ = END.unpack_from(tail, at)
    locator = at - END_64_LOCATOR.size
    if locator >= 0 and tail[locator : locator + 4] == b"PK\6\7":
        _, _, end_64, _ = END_64_LOCATOR.unpack_from(tail, locator)
        *_, count, length, start = END_64.unpack(_read(file, end_64, END_64.size))
    data = _read(file, start, length)
    members, place = {}, 0
    for _ in range(count):
        _, _, _, _, method, _, _, _, packed, plain, name_size, extra_size, note_size, _, _, _, header = (
            ENTRY.unpack_from(data, place)
        )
        name_end = place + ENTRY.size + name_size
        extra = data[name_end : name_end + extra_size]
        plain, packed, header = _wide_values(extra, plain, packed, header)
        members[data[place + ENTRY.size : name_end].decode()] = Member(header, packed, method == 0)
        place = name_end + extra_size + note_size
    return members


def _wide_values(extra: bytes, *values: int) -> list[int]:
    """Replace values that a ZIP64 extra field holds because they don't fit 32 bits."""
    place = 0
    while place + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, place)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, place + 4))
            return [next(wide) if v == MAX_32 else v for v in values]
        place += 4 + size
    return list(values)


def member_start(file, member: Member) -> int:
    """Offset of a stored member's first byte in the package."""
    if not member.stored:
        raise ValueError("a compressed member can't be read by byte range")
    *_, name_size, extra_size = LOCAL.unpack(_read(file, member.header, LOCAL.size))
    return member.header + LOCAL.size + name_size + extra_size


def _read(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def format_record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None
) -> bytes:
    """A response record, or a revisit record without payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url:
        fields.insert(2, ("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields.append(("WARC-Refers-To", f"<urn:page:{refers_to}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one WARC record of an HTTP response; a response's payload is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "refers_to": _page(fields.get("WARC-Refers-To", "<urn:page:>")),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Write one WARC record per page to ZIP packages in `folder` (a path or address that Arrow
    can open from every task), one package per partition, and return their path and bytes.

    Of pages with equal payloads of at least 100 bytes, that with the smallest id becomes a
    response (as does every row that repeats this id), the others revisit it. Null html is an
    empty payload. Packages of failed attempts are not in the returned table.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("rows"))
        .where("rows > 1")
    )
    rows = attach(rows, materialize(shared, "warc-shared"), "digest", "rows", F.col("page_id")).withColumn(
        "refers_to", F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = file_system(folder)
        files.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        index, place = [], 0
        with files.open_output_stream(f"{base}/{name}") as stream, zipfile.ZipFile(stream, "w") as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for block in text_blocks(batches, "payload"):
                    for row in block.to_pylist():
                        record = gzip.compress(format_record(**row), 4, mtime=0)
                        records.write(record)
                        index.append(json.dumps({"page_id": row["page_id"], "offset": place, "length": len(record)}))
                        place += len(record)
            package.writestr(INDEX, "\n".join(index))
        size = files.get_file_info(f"{base}/{name}").size
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    ready = rows.select("page_id", "url", "payload", "digest", "refers_to")
    return materialize(ready.mapInArrow(write, "path string, bytes long"), "warc-packages")


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages in `packages` (path, bytes), read by its byte range.

    Columns: page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload
    (null in revisits). A payload that doesn't match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for package in batch.to_pylist():
                files, path = file_system(package["path"])
                with files.open_input_file(path) as file:
                    yield from _record_batches(file, package["bytes"])

    schema = (
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary"
    )
    return packages.repartition(packages.count() or 1).mapInArrow(read, schema)


def _record_batches(file, size: int) -> Iterator[pa.RecordBatch]:
    members = zip_directory(file, size)
    start = member_start(file, members[RECORDS])
    lines = _read(file, member_start(file, members[INDEX]), members[INDEX].size).splitlines()
    rows, held = [], 0
    for entry in map(json.loads, lines):
        rows.append(parse_record(gzip.decompress(_read(file, start + entry["offset"], entry["length"]))))
        held += len(rows[-1]["payload"] or b"")
        if held > READ_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, held = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
