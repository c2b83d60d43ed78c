"""Web archives (WARC): written with one record for each page, read back even when damaged.

Pages with equal payloads are stored once; the others become revisit records
that refer to the first. Each record is a gzip member of its own. The reader
checks every member, and after a damaged one searches for the next that is
whole, so damage costs only the records it touches. What it had to skip is
reported.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.scratch import make_folder
from adlens.session import ship_package

ARCHIVE_BYTES = 32 << 20  # an archive is closed once it has so many
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
STARTS = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
DATE = "1970-01-01T00:00:00Z"
CONTROL = re.compile(r"[\x00-\x20\x7f]")
RECORDS = "file string, offset long, headers map<string,string>, http map<string,string>, payload binary, digest string, problem string, length long"


def digest_of(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A compressed record: a response, or a revisit if ``first`` names the page whose payload is stored."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + CONTROL.sub(lambda found: f"%{ord(found[0]):02X}", url))
    if first is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write each row of ``pages`` (page_id, url, html) as a record into archives in ``path``; return the number of records.

    Of records with equal payloads of ``least_bytes`` or more, that with the
    smallest page_id is a response and the others are revisits of it. A null
    html is an empty payload, a null url has no target line. Rows without a
    page_id are responses that nothing refers to; repeated rows give a
    response and revisits of it. A task that is run again writes the same
    archives under the same names, each in one move.
    """
    ship_package(pages.sparkSession)
    make_folder(pages.sparkSession, path)
    payload = F.coalesce("html", F.lit(""))
    size, key = F.octet_length(payload), F.sha2(payload, 256)
    marked = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), key.alias("key"))
    firsts = pages.where(size >= least_bytes).where("page_id is not null").groupBy(key.alias("key")).agg(F.min("page_id").cast("long").alias("first"), F.count("*").alias("copies"))
    placed = marked.join(firsts.where("copies > 1"), "key", "left").drop("key", "copies").sortWithinPartitions("page_id", "url")
    folder = path if "://" in path or ":/" not in path else path.replace(":/", ":///", 1)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        parts, held, number, records, last = [], 0, 0, 0, None

        def close() -> None:
            nonlocal parts, held, number
            name = f"{root}/pages-{task.partitionId():06d}-{number:04d}.warc.gz"
            draft = f"{name}.{task.taskAttemptId()}.part"
            with store.open_output_stream(draft, compression=None) as out:
                for part in parts:
                    out.write(part)
            store.move(draft, name)
            parts, held, number = [], 0, number + 1

        for batch in batches:
            for page_id, url, html, first in zip(*(column.to_pylist() for column in (batch.column("page_id"), batch.column("url"), batch.column("html").cast(pa.binary()), batch.column("first")))):
                is_first = first is None or page_id is None or page_id == first != last
                last = first if page_id == first else last
                parts.append(record(page_id, url, html, None if is_first else first))
                held += len(parts[-1])
                records += 1
                if held >= archive_bytes:
                    close()
        if parts:
            close()
        yield pa.record_batch([pa.array([records], pa.int64())], ["records"])

    return placed.mapInArrow(of, "records long").agg(F.sum("records")).first()[0] or 0


def salvage(data: bytes) -> Iterator[tuple[int, int, bytes | None, str | None]]:
    """(offset, length, record, problem) of each record in an archive, and of each gap between sound ones.

    Members are checked by their checksum and length. Records that are not
    compressed are read too, from a version line on. Records that share one
    member, as in a file that was compressed as a whole, share its offset and
    length; so do gaps between them.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            end, found = _member(data, at) if data.startswith(MEMBER, at) else _plain(data, at)
        except (zlib.error, ValueError) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = STARTS.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, problem
            gap = None
        for record_bytes, fault in found:
            yield at, end - at, record_bytes, fault
        at = end
    if gap is not None:
        yield gap, at - gap, None, problem


Found = list[tuple[bytes | None, str | None]]  # records, and problems of gaps between them


def _member(data: bytes, at: int) -> tuple[int, Found]:
    reader = zlib.decompressobj(31)
    view, parts, end = memoryview(data), [], at
    while not reader.eof:
        if end >= len(data):
            raise ValueError("a member is cut short")
        parts.append(reader.decompress(view[end : end + (1 << 16)]))
        end += 1 << 16
    found = [(own, problem) for _, _, own, problem in salvage(b"".join(parts))]
    if all(own is None for own, _ in found):
        raise ValueError(found[0][1] if found else "a member is empty")
    return min(end, len(data)) - len(reader.unused_data), found


def _plain(data: bytes, at: int) -> tuple[int, Found]:
    if not data.startswith(VERSION, at):
        raise ValueError("no record starts here")
    head = data.find(b"\r\n\r\n", at)
    size = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)[ \t]*(?=\r\n|$)", data[at:head]) if head >= 0 else None
    if not size:
        raise ValueError("a record has no length")
    end = head + 4 + int(size[1])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("a record does not end where it should")
    return end + 4, [(data[at : end + 4], None)]


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _altered(headers: dict[str, str], http: dict[str, str], digest: str) -> bool:
    """Whether a response's payload differs from the SHA-1 in its headers.

    Payloads sent in chunks are not judged, as some writers digest them
    before and others after joining the chunks.
    """
    kind, _, stated = headers.get("warc-payload-digest", "").partition(":")
    return headers.get("warc-type") == "response" and "transfer-encoding" not in http and kind.lower() == "sha1" and len(stated) == len(digest) and stated.upper() != digest


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in ``path``, and for each gap.

    A record has its ``headers`` and, if it is a response, its ``http``
    headers and ``payload``; names are in lower case. ``digest`` is the SHA-1
    of the payload as read. A response whose headers state another one is
    returned with a ``problem``. A gap has no headers, the ``problem`` that
    began it and, as ``length``, the bytes skipped. An empty archive has no
    rows.
    """
    ship_package(spark)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name, rows, held = batch.column(0)[row].as_py(), [], 0
                for offset, length, found, problem in salvage(batch.column(1)[row].as_py()):
                    head, _, block = found[:-4].partition(b"\r\n\r\n") if found else (b"", b"", b"")
                    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    named, sent, digest = _headers(head), _headers(http), digest_of(payload) if found else None
                    if found and _altered(named, sent, digest):
                        problem = "a payload does not match its digest"
                    rows.append({"file": name, "offset": offset, "headers": list(named.items()), "http": list(sent.items()), "payload": payload if found else None, "digest": digest, "problem": problem, "length": length})
                    held += len(block)
                    if held > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ROWS)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ROWS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path).where("path not like '%.part'")
    return files.select("path", "content").mapInArrow(of, RECORDS)


ROWS = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("headers", pa.map_(pa.string(), pa.string())), ("http", pa.map_(pa.string(), pa.string())),
    ("payload", pa.binary()), ("digest", pa.string()), ("problem", pa.string()), ("length", pa.int64()),
])
