"""WARC archives: a writer with revisit records and a splittable reader.

Every record is a gzip member of its own. A reading task takes a byte range of a file,
looks for the gzip magic number from the range's start, takes a candidate for a member only
if it decodes to a WARC header, and owns all records that start inside the range, also one
that ends beyond it. So one large archive is read by many tasks, and each record once.
(A record whose payload is itself a stored WARC archive could be taken for a member; text
pages, which deflate packs, cannot.)

Files go to the cluster's shared folder through Arrow's file systems (local or mounted
paths, HDFS, S3, GCS). A task that is run again writes a new file; only the files of
finished tasks are listed and read.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsentry.session import run_folder

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SPLIT_BYTES = 32 << 20
LEAST_REVISIT_BYTES = 100
ID = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "path string, bytes bigint"
RECORDS = ("record_id bigint, record_type string, target_uri string, refers_to bigint, "
           "payload_digest string, payload_bytes bigint, payload binary")


def with_revisits(pages: DataFrame, id_column: str, payload_column: str) -> DataFrame:
    """(id, url, payload, digest, refers_to) with ``refers_to`` null for pages to store in full.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the smallest
    id is stored and the others refer to it. A null payload counts as empty."""
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    url = F.col("url") if "url" in pages.columns else F.lit(None).cast("string")
    rows = pages.select(F.col(id_column).cast("bigint").alias("id"), url.alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    return rows.join(first, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to"))


def _member(page: dict, date: str) -> bytes:
    size, refers = len(page["payload"]), page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers is not None else http + page["payload"]
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}",
            f"WARC-Record-ID: <{ID}{'' if page['id'] is None else page['id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if page["url"]:
        head.append("WARC-Target-URI: " + quote(page["url"], safe=":/?#[]@!$&'()*+,;=%-._~"))
    if refers is not None:
        head += [f"WARC-Refers-To: <{ID}{refers}>", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str | None = None) -> list[tuple[str, int]]:
    """Write the rows of ``with_revisits``, one archive per task, and list (path, bytes) of each."""
    spark = pages.sparkSession
    folder = folder or run_folder(spark, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task, size = TaskContext.get(), 0
        path = f"{root}/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                columns = [batch.column(i) for i in range(batch.num_columns)]
                for i in range(batch.num_rows):
                    member = _member({n: c[i].as_py() for n, c in zip(batch.schema.names, columns)}, date)
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    return [(row.path, row.bytes) for row in pages.mapInArrow(write, FILES).collect() if row.bytes]


def read_archives(spark: SparkSession, folder: str, files: list[tuple[str, int]], split_bytes: int = SPLIT_BYTES,
                  with_payload: bool = True) -> DataFrame:
    """Every record of the listed files, in tasks of ``split_bytes``.

    Digest and size of a response are those of the payload read. A revisit holds no payload;
    its digest and size are those that its headers state for the page."""
    splits = [(path, at, min(at + split_bytes, size)) for path, size in files for at in range(0, size, split_bytes)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for number in batch.column(0).to_pylist():
                path, start, end = splits[number]
                rows, held = [], 0
                for record in members(store, path, start, end):
                    rows.append(_parse(record, with_payload))
                    held += len(record)
                    if held > 32 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return spark.range(0, len(splits), 1, max(len(splits), 1)).mapInArrow(read, RECORDS)


_SCHEMA = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def members(store: fs.FileSystem, path: str, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start in bytes [start, end) of a file."""
    with store.open_input_file(path) as file:
        file.seek(start)
        held, at = file.read(READ_BYTES), start
        while held and at < end:
            found = held.find(MAGIC)
            if found < 0:  # keep the last bytes: the magic number may go on in the next read
                keep = held[-2:]
                more = file.read(READ_BYTES)
                at, held = at + len(held) - len(keep), keep + more if more else b""
                continue
            at, held = at + found, held[found:]
            if at >= end:
                return
            record, rest = _decode(held, file)
            if record is None:
                at, held = at + 1, rest[1:]
            else:
                at, held = file.tell() - len(rest), rest
                yield record


def _decode(held: bytes, file) -> tuple[bytes | None, bytes]:
    """Decode the member at the start of ``held``, reading on as needed: its content and the
    bytes after it, or None and all bytes read if this is no WARC record."""
    unpack, parts, size, taken = zlib.decompressobj(wbits=31), [], 0, held
    data = held
    while True:
        try:
            part = unpack.decompress(data)
        except zlib.error:
            return None, taken
        parts.append(part)
        size += len(part)
        if size >= 5 and taken:
            if not b"".join(parts)[:5] == b"WARC/":
                return None, taken
            taken = b""  # a record for certain: no need to go back
        if unpack.eof:
            return (b"".join(parts), unpack.unused_data) if size >= 5 else (None, taken)
        data = file.read(READ_BYTES)
        if not data:
            return None, taken
        if taken:
            taken += data


def _number(value: str | None) -> int | None:
    text = (value or "").strip("<>").removeprefix(ID)
    return int(text) if text else None


def _parse(record: bytes, with_payload: bool) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {"record_id": _number(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"), "refers_to": _number(fields.get("WARC-Refers-To")),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
            "payload_bytes": int(stated["Content-Length"]) if revisit else len(payload),
            "payload": payload if with_payload and not revisit else None}
