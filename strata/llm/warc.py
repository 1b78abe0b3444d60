"""Web archives: write WARC records, read them back, and assemble captures.

One capture leaves several records: the request, the response (or a revisit
that points to an earlier, equal response) and metadata.  They name each other
in ``WARC-Concurrent-To``; :func:`assemble` follows these names, also through
one more record, and returns one nested row per capture.

Archives are written and read by tasks, record by record.  The table of written
files lists those of finished tasks only, so files left by a lost executor are
never read.  Each record is a gzip member of its own, as the format asks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import one_task_each, stored

#: Bytes after which a task starts another archive.
ARCHIVE_BYTES = 1 << 30
CAPTURES = ("response", "revisit", "resource")
RECORD = (
    "record_id string, type string, uri string, date string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
_SCHEMA = pa.schema(
    [
        *[(n, pa.string()) for n in ("record_id", "type", "uri", "date")],
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def _record(row: dict) -> bytes:
    """One record; responses and revisits carry HTTP headers, and a revisit nothing more."""
    payload = row["payload"] or b""
    block, kind = payload, "application/warc-fields"
    headers = [("WARC-Type", row["type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"])]
    if row["uri"]:
        headers.append(("WARC-Target-URI", "".join(row["uri"].split())))
    headers += [("WARC-Concurrent-To", f"<{other}>") for other in row["concurrent_to"] or ()]
    if row["type"] in ("response", "revisit"):
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        block, kind = http.encode() + (payload if row["type"] == "response" else b""), "application/http;msgtype=response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        headers.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if row["type"] == "revisit":
        headers.append(("WARC-Refers-To", f"<{row['refers_to']}>"))
        headers.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    if row["type"] == "request":
        kind = "application/http;msgtype=request"
    headers += [("Content-Type", kind), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write (record_id, type, uri, date, concurrent_to, refers_to, payload) rows.

    ``folder`` is a path that all executors share.  Returns (path, records).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, written, count = None, 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                for row in batch.slice(start, 64).to_pylist():
                    if out is None:
                        name = f"{uuid4().hex}.warc.gz"
                        out, written, count = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                    data = _record(row)
                    out.write(data)
                    written, count = written + len(data), count + 1
                    if written >= ARCHIVE_BYTES:
                        out.close()
                        out = None
                        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return stored(records.mapInArrow(write, "path string, records long"), "archives")


def _parse(stream) -> Iterator[dict]:
    """The records of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, list[str]] = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.lower(), []).append(value.strip())
        one = lambda name: headers.get(name, [None])[0]
        payload = stream.read(int(one("content-length") or 0))
        length = len(payload)
        if (one("content-type") or "").startswith("application/http") and b"\r\n\r\n" in payload:
            http, payload = payload.split(b"\r\n\r\n", 1)
            stated = [h.split(b":")[1] for h in http.lower().split(b"\r\n") if h.startswith(b"content-length:")]
            length = int(stated[0]) if stated and one("warc-type") == "revisit" else len(payload)
        bare = lambda uri: uri.strip("<>") if uri else None
        yield {
            "record_id": bare(one("warc-record-id")),
            "type": one("warc-type"),
            "uri": one("warc-target-uri"),
            "date": one("warc-date"),
            "concurrent_to": [bare(x) for x in headers.get("warc-concurrent-to", [])],
            "refers_to": bare(one("warc-refers-to")),
            "payload_digest": (one("warc-payload-digest") or "").rpartition(":")[2] or None,
            "payload_bytes": length,
            "payload": payload,
        }


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the archives in the column ``path``; one task reads a file as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for record in _parse(stream):
                        held.append(record)
                        size += len(record["payload"])
                        if size > 4 << 20 or len(held) == 1000:
                            yield pa.RecordBatch.from_pylist(held, schema=_SCHEMA)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema=_SCHEMA)

    return one_task_each(files.select("path"), "path").mapInArrow(read, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: (capture_id, capture, requests, metadata, others).

    A record belongs to the capture that it names, that names it, or that the
    record it names belongs to.  A record without a capture gets a row of its
    own, with a null capture.  Repeated records are kept once.

    Names are matched first, without payloads.  A capture's own record, which is
    the large one, then moves once: it already lies where its id puts it.
    """
    records = records.where("record_id is not null")
    main = F.col("type").isin(*CAPTURES)
    links = stored(records.select("record_id", F.coalesce(main, F.lit(False)).alias("main"), "concurrent_to"), "links")
    named = links.select("record_id", "main", F.explode("concurrent_to").alias("other"))
    mains = links.where("main").select(F.col("record_id").alias("capture_id"))
    direct = (
        named.where("not main")
        .join(mains, F.col("other") == F.col("capture_id"), "left_semi")
        .select("record_id", F.col("other").alias("capture_id"))
        .union(named.where("main").select(F.col("other").alias("record_id"), F.col("record_id").alias("capture_id")))
    )
    direct = direct.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
    through = (
        named.where("not main")
        .join(direct.select(F.col("record_id").alias("other"), "capture_id"), "other")
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("second"))
    )
    once = records.dropDuplicates(["record_id"])
    record = F.struct(*[f.split()[0] for f in RECORD.split(", ")])
    captures = once.where(main).select(F.col("record_id").alias("capture_id"), record.alias("capture"))
    placed = (
        once.where(~F.coalesce(main, F.lit(False)))
        .join(direct, "record_id", "left")
        .join(through, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "second", "record_id"))
    )
    of = lambda condition: F.sort_array(F.collect_list(F.when(condition, record)))
    kind = F.col("type")
    beside = placed.groupBy("capture_id").agg(
        of(kind == "request").alias("requests"),
        of(kind == "metadata").alias("metadata"),
        of(~F.coalesce(kind.isin("request", "metadata"), F.lit(False))).alias("others"),
    )
    none = F.array().cast(beside.schema["requests"].dataType)
    lists = [F.coalesce(name, none).alias(name) for name in ("requests", "metadata", "others")]
    return captures.join(beside, "capture_id", "full").select("capture_id", "capture", *lists)


def mark_revisits(pages: DataFrame, id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``first_id``: the smallest id among rows with an equal payload, null for that row itself.

    Payloads of fewer than ``least_bytes`` bytes are never compared.
    """
    body = F.coalesce(F.col(payload), F.lit("").cast("binary"))
    hashed = pages.withColumn("_digest", F.when(F.octet_length(body) >= least_bytes, F.sha2(body, 256)))
    first = hashed.groupBy("_digest").agg(F.min(id).alias("first_id")).where("_digest is not null")
    joined = hashed.join(first, "_digest", "left").drop("_digest")
    return joined.withColumn("first_id", F.when(F.col("first_id") != F.col(id), F.col("first_id")))
