"""Writing tables to WARC archives and reading them back.

Every record is a gzip member of its own, so a reader can stream an archive,
framing records by their content length and checking each payload's digest,
without holding more than one record.  Equal payloads are stored once: the
other records revisit the stored one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.llm.tables import staged
from docmirror.session import scratch_dir

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long"


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _record_uri(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def encode_record(record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit that holds only the response's header."""
    revisit = refers_to is not None
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    safe = None if url is None else re.sub(r"[\x00-\x20\x7f-\x9f  %]", lambda m: "".join(
        f"%{b:02X}" for b in m[0].encode()), url)
    record = _head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_uri(record_id),
        "WARC-Date": date, "WARC-Target-URI": safe,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Profile": SAME_PAYLOAD if revisit else None, "WARC-Refers-To": _record_uri(refers_to) if revisit else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of ``stream``, each as its decompressed pieces; read one to its end before the next."""
    rest = stream.read(CHUNK)

    def member() -> Iterator[bytes]:
        nonlocal rest
        inflate = zlib.decompressobj(31)
        while not inflate.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            piece = inflate.decompress(rest, CHUNK)
            rest = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
            if piece:
                yield piece

    while rest or (rest := stream.read(CHUNK)):
        yield member()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v for k, _, v in (x.partition(": ") for x in lines if x)}


def _split_head(buffer: bytearray, pieces: Iterator[bytes]) -> bytes:
    """Take the bytes up to the first empty line from ``buffer``, filled from ``pieces``."""
    while (end := buffer.find(b"\r\n\r\n")) < 0:
        buffer += next(pieces)
    head = bytes(buffer[:end])
    del buffer[: end + 4]
    return head


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Read an archive in order: (record fields, HTTP fields, payload), names in lower case.

    Raises ``ValueError`` when a record's length or a payload's digest is wrong.
    """
    for pieces in _members(stream):
        buffer = bytearray()
        record = _fields(_split_head(buffer, pieces))
        for piece in pieces:
            buffer += piece
        if len(buffer) != int(record["content-length"]) + 4 or buffer[-4:] != b"\r\n\r\n":
            raise ValueError(f"wrong length of record {record['warc-record-id']}")
        del buffer[-4:]
        http = _fields(_split_head(buffer, iter(())))
        payload = bytes(buffer)
        digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
        if record["warc-type"] == "response" and digest != record["warc-payload-digest"]:
            raise ValueError(f"wrong payload digest of record {record['warc-record-id']}")
        yield record, http, payload


def write_archives(pages: DataFrame, record_id: str, url: str, payload: str, folder: str, least_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row to archives in ``folder``; returns the archives, a row each.

    Of rows with equal payloads of at least ``least_bytes`` bytes the one with the
    smallest id is a response and the others revisit it.  A null payload is
    empty.  ``folder`` must be one that all executors share.  A task that runs
    twice leaves an archive that is in no list and is never read.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(record_id).alias("_id"), F.col(url).alias("_url"), body.alias("_payload"))
    key = F.when(F.octet_length("_payload") >= least_bytes, F.sha2("_payload", 256))
    stored = staged(rows.select(key.alias("_key"), "_id").where(F.col("_key").isNotNull())
                    .groupBy("_key").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                    .where("_n > 1 and _first is not null").drop("_n"), "equal-payloads")
    rows = rows.withColumn("_key", key).join(stored, "_key", "left").select(
        "_id", "_url", "_payload", F.when(~F.col("_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("_refers"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, size, count, done = None, "", 0, 0, []
        for batch in batches:
            for i, link, data, refers in zip(*(batch.column(k) for k in range(4))):
                if out is None:
                    name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = encode_record(i.as_py(), link.as_py(), data.as_py(), refers.as_py(), date)
                out.write(member)
                size, count = size + len(member), count + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((name, count))
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                                          "records": pa.array([c for _, c in done], pa.int64())})

    return staged(rows.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the archives named in ``archive``: a row per record, each archive from start to end in one task."""
    columns = RECORDS + ", payload binary" * with_payload

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def number(uri: str | None) -> int | None:
            return int(uri[12:-1]) if uri and uri != _record_uri(None) else None

        for batch in batches:
            for name in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(name)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for record, http, payload in read_records(stream):
                        rows.append((number(record["warc-record-id"]), record.get("warc-target-uri"),
                                     record["warc-type"], number(record.get("warc-refers-to")),
                                     record["warc-payload-digest"].removeprefix("sha256:"),
                                     int(http["content-length"]), *[payload] * with_payload))
                        held += 200 + len(payload) * with_payload
                        if held > 8 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = [c.split()[0] for c in columns.split(", ")]
    of = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = [of[c.split()[1]] for c in columns.split(", ")]
    count = max(1, archives.count())
    return archives.select("archive").repartitionByRange(count, "archive").mapInArrow(read, columns)


def round_trip(pages: DataFrame, record_id: str, url: str, payload: str) -> DataFrame:
    """Write the rows to archives in the shared work folder and read them all back."""
    folder = scratch_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, record_id, url, payload, folder))
