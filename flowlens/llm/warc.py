"""Web pages as WARC archives: a deterministic, sharded writer and its reader.

Records are sorted by page id over all files.  A page whose payload another page
has too becomes a revisit record that refers to the smallest such id.  Files roll
over at a compressed size, take their final names only when complete, and are
listed with their digests in a manifest, so a task that runs twice changes nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.common import as_uri, new_file, open_file, range_bounds, range_of, shuffle_parts, stored

NAMESPACE = uuid.UUID("6b1f4c1e-5a43-5f0e-9d5c-0f6f6c5a7e10")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 by which archives name a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, str(page_id))}>"


def _record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member of its own, the same bytes for the same content."""
    fields = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", f"sha1:{payload_digest(block)}")]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def page_record(page_id: int, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A page as a response, or as a revisit of page ``first``."""
    # White space and control characters would end the header line.
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or "about:blank"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("X-Page-Id", str(page_id)),
    ]
    if first is None:
        return _record("response", fields, http + payload)
    fields += [
        ("WARC-Profile", REVISIT_PROFILE),
        ("WARC-Refers-To", record_id(first)),
        ("X-Refers-To-Page-Id", str(first)),
    ]
    return _record("revisit", fields, http)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_bytes: int = 0,
    max_file_bytes: int = 256 << 20,
    date: str = "1970-01-01T00:00:00Z",
    shards: int | None = None,
) -> DataFrame:
    """Writes (page_id, url, html) to WARC files in ``folder`` and returns the stored manifest.

    Payloads of at least ``min_bytes`` are kept once; a null page is an empty payload.
    Pages without an id have no place in the order and are left out.
    ``date`` is the capture time that all records carry.  The manifest has a row per
    file: file, n_records, n_bytes, sha256, first_id, last_id.
    """
    spark = pages.sparkSession
    folder = as_uri(folder)
    bounds = range_bounds(pages.select("page_id"), shards or shuffle_parts(spark))
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("id"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.where("id is not null")

    # Only digests and ids are shuffled to find copies; their marks then sort in before the pages.
    digests = rows.where(F.octet_length("payload") >= min_bytes).select(F.sha1("payload").alias("digest"), "id")
    copied = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marks = digests.join(copied, "digest").where("id > first")
    marks = marks.select("id", "first", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"))
    both = marks.union(rows.select("id", F.lit(None).cast("long").alias("first"), "url", "payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, part, file = None, 0, None
        with ExitStack() as stack:

            def closed() -> pa.RecordBatch:
                stack.close()
                row = {**file["row"], "sha256": file["hash"].hexdigest()}
                return pa.RecordBatch.from_pylist([row])

            for batch in batches:
                for shard, page_id, refers, url, payload in zip(*batch.columns):
                    if refers.is_valid:
                        first = refers.as_py()
                        continue
                    page_id = page_id.as_py()
                    data = page_record(page_id, url.as_py(), payload.as_py(), first, date)
                    first = None
                    if file and file["row"]["n_bytes"] + len(data) > max_file_bytes:
                        yield closed()
                        file = None
                    if not file:
                        name = f"pages-{shard.as_py():05d}-{part:05d}.warc.gz"
                        part += 1
                        out = stack.enter_context(new_file(folder, name))
                        file = {"out": out, "hash": hashlib.sha256()}
                        file["row"] = {"file": name, "n_records": 0, "n_bytes": 0, "first_id": page_id, "last_id": page_id}
                        info = [("WARC-Record-ID", record_id(-1 - page_id)), ("WARC-Date", date), ("WARC-Filename", name)]
                        info.append(("Content-Type", "application/warc-fields"))
                        data = _record("warcinfo", info, b"format: WARC File Format 1.1\r\n") + data
                    out.write(data)
                    file["hash"].update(data)
                    row = file["row"]
                    row["n_records"] += 1
                    row["n_bytes"] += len(data)
                    row["last_id"] = page_id
            if file:
                yield closed()

    schema = "file string, n_records long, n_bytes long, first_id long, last_id long, sha256 string"
    written = (
        both.select(range_of(F.col("id"), bounds).alias("shard"), "*")
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("id", F.col("first").asc_nulls_last())
        .mapInArrow(write, schema)
    )
    return stored(written, "warc-manifest")


def members(folder: str, name: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    unzip, parts = zlib.decompressobj(31), []
    with open_file(folder, name) as source:
        while block := source.read(1 << 20):
            while block:
                parts.append(unzip.decompress(block))
                block = unzip.unused_data
                if unzip.eof:
                    yield b"".join(parts)
                    unzip, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError(f"{name} ends within a record")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields, by lower-case name, and its block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    return fields, rest[: int(fields["content-length"])]


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """The pages in the files of a manifest.

    Returns page_id, url, payload (null for revisits), payload_bytes, payload_digest,
    record_type and refers_to.  A payload that doesn't match its digest is an error.
    """
    folder = as_uri(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            for record in members(folder, name):
                fields, block = parse_record(record)
                if fields["warc-type"] == "warcinfo":
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                    raise ValueError(f"page {fields['x-page-id']} in {name} doesn't match its digest")
                refers = fields.get("x-refers-to-page-id")
                rows.append(
                    {
                        "page_id": int(fields["x-page-id"]),
                        "url": fields["warc-target-uri"],
                        "payload": payload if kind == "response" else None,
                        "payload_bytes": size,
                        "payload_digest": digest,
                        "record_type": kind,
                        "refers_to": int(refers) if refers else None,
                    }
                )
                held += len(payload)
                if held > 16 << 20 or len(rows) == 1_000:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    parts = shuffle_parts(manifest.sparkSession)
    spread = F.expr(f"cast(pmod(xxhash64(file), {parts}) as int)")
    schema = (
        "page_id long, url string, payload binary, payload_bytes long, "
        "payload_digest string, record_type string, refers_to long"
    )
    return manifest.select("file").repartitionById(parts, spread).mapInArrow(run, schema)


SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
