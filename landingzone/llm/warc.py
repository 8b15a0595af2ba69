"""WARC archives of web pages with an index, and reads of selected records through it.

Each record is a compressed member of its own, so it can be read alone. Writing an archive also gives its index: file,
offset, length, URL and payload digest of each record. Reading sorts the wanted entries by place and fetches
neighbours in one request. A page whose payload another page has too is stored as a revisit of that page.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 16 << 20
INDEX = "archive string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, given as a path or an address, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, when: str) -> bytes:
    """One compressed record; ``refers_to`` makes it a revisit, which has the headers of the answer but no payload."""
    revisit = refers_to is not None
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if revisit else answer + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": when,
        "WARC-Target-URI": url and _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": _SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """What a record says of its page. A response's size and digest come from its payload itself."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][10:-1]
    row = {"page_id": int(page) if page else None, "record_type": fields["WARC-Type"]}
    if row["record_type"] == "revisit":
        size = re.search(rb"Content-Length: (\d+)", answer)[1]
        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
        return row | {"payload_bytes": int(size), "payload_digest": digest, "refers_to": int(fields["WARC-Refers-To"][10:-1])}
    return row | {
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "refers_to": None,
        "payload": payload.decode(),
    }


def mark_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """Give each page the ``digest`` of its payload and, if it only revisits another page, that page as ``refers_to``.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the largest id has the response (each row, if that
    id is repeated); a page without an id revisits it too. The repeated digests are written below ``folder`` first:
    read from there, Spark sees their size, sends them to all executors only if they are few, and can split a digest
    that very many pages share.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    repeated = (
        pages.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
        .where("n > 1 and latest is not null")
    )
    repeated.select("digest", "latest").write.parquet(f"{folder}/repeated")
    repeated = pages.sparkSession.read.parquet(f"{folder}/repeated")
    older = F.coalesce(F.col("page_id") < F.col("latest"), F.col("latest").isNotNull())
    return pages.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", F.when(older, F.col("latest")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write marked pages to archives below ``folder`` and return their index.

    A task that runs twice writes other files, and the index only names those of the run that counted.
    """
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(f"{folder}/archives")
        store.create_dir(path, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            entries: list[tuple] = []
            for row in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], when)
                out.write(member)
                kind = "response" if row["refers_to"] is None else "revisit"
                entries.append((name, offset, len(member), row["page_id"], row["url"], row["digest"], kind))
                offset += len(member)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            names = [part.split()[0] for part in INDEX.split(", ")]
            columns = zip(*entries, strict=True) if entries else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        if out:
            out.close()

    pages.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def ranges(entries: Iterable[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted ``(archive, offset, length)`` entries into reads ``(archive, begin, end, entries)`` over small gaps."""
    name, begin, end, held = None, 0, 0, []
    for archive, offset, length in entries:
        if archive != name or offset - end > GAP_BYTES or offset + length - begin > READ_BYTES:
            if held:
                yield name, begin, end, held
            name, begin, held = archive, offset, []
        end = offset + length
        held.append((offset, length))
    if held:
        yield name, begin, end, held


def read_records(selected: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records of ``selected``, any rows of the index, from the archives below ``folder``."""
    size = selected.agg(F.sum("length")).first()[0] or 0
    spread = selected.select("archive", "offset", "length").repartitionByRange(1 + size // TASK_BYTES, "archive", "offset")
    schema = RECORD if with_payload else RECORD.removesuffix(", payload string")
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(f"{folder}/archives")
        entries = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for archive, begin, end, held in ranges(entries):
            with store.open_input_file(f"{path}/{archive}") as file:
                data = file.read_at(end - begin, begin)
            rows = [parse_record(data[offset - begin : offset - begin + length]) for offset, length in held]
            columns = [pa.array([row.get(n) for row in rows], k) for n, k in zip(names, kinds, strict=False)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return spread.sortWithinPartitions("archive", "offset").mapInArrow(read, schema)
