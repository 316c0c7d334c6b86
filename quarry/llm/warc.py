"""Web archives: writing, normalising and reading WARC files.

Tasks write whole archives as one gzip stream each, the way many crawlers do.
Such a file can only be read from its start. The normaliser inflates it once,
rewrites every record as a gzip member of its own and puts an index of offsets
beside it, so that any record can be read alone afterwards.

Files are named anew in every task attempt and only those of finished tasks are
listed, so a repeated task never mixes with its first attempt. They lie in the
folder given, which all executors must reach; any file system that Arrow knows
will do.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import load, slices
from quarry.session import ensure_checkpoint_dir, new_output_dir

REVISIT_BYTES = 1000
DATE = "2000-01-01T00:00:00Z"
PAGE = "urn:page:"


def record(page: str, url: str, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One response record, or a revisit record without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{PAGE}{page}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def headers(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes]:
    """Header fields up to the blank line, by lower-cased name, and their bytes."""
    lines = list(iter(stream.readline, b"\r\n"))
    if b"" in lines[-1:]:
        raise ValueError("the archive ends inside a record")
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in lines[1:])}, b"".join(lines) + b"\r\n"


def records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and all bytes of each record of an inflated archive."""
    while stream.peek(1):
        fields, raw = headers(stream)
        yield fields, raw + stream.read(int(fields["content-length"]) + 4)


def _page(name: str | None) -> str | None:
    return name[len(PAGE) + 1:-1] or None if name else None


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Writes each partition as one archive; lists the files in ``archive``.

    Of rows with equal payloads of REVISIT_BYTES or more the one with the
    largest key is a response, the others revisit it. A null payload is empty, a
    null URL too, and a row with a null key is a response without a name. Other
    columns are not read.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    large = (pages.where((F.octet_length(html) >= REVISIT_BYTES) & F.col(key).isNotNull())
             .select(F.col(key).alias("_page"), F.sha2(html, 256).alias("_digest")))
    groups = large.groupBy("_digest").agg(F.max("_page").alias("_first"), F.min("_page").alias("_last")).where("_first != _last")
    revisits = (large.join(groups, "_digest").where("_page != _first")
                .groupBy("_page", "_digest").agg(F.max("_first").cast("string").alias("_refers")))
    rows = (pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(html).alias("_html"))
            .join(revisits, (F.col("_key") == F.col("_page")) & (F.sha2("_html", 256) == F.col("_digest")), "left")
            .select(F.col("_key").cast("string"), "_url", "_html", "_refers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, "_html")
        if (part := next(parts, None)) is None:
            return
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as file, gzip.GzipFile(fileobj=file, mode="wb", mtime=0, compresslevel=6) as archive:
            while part:
                batch, texts = part
                for page, address, text, refers in zip(batch["_key"].to_pylist(), batch["_url"].to_pylist(), texts.to_pylist(), batch["_refers"].to_pylist()):
                    archive.write(record(page or "", address or "", text.encode(), refers))
                part = next(parts, None)
        yield pa.RecordBatch.from_arrays([pa.array([name])], names=["archive"])

    return rows.mapInArrow(run, "archive string").checkpoint()


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives record by record, each file with a sidecar index
    (``.index``, one JSON line a record), and returns all index entries:
    ``archive``, ``offset`` and ``length``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for source in batch["archive"].to_pylist():
                name, offset, entries = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with (system.open_input_stream(f"{path}/{source}", compression=None) as file, system.open_output_stream(f"{path}/{name}", compression=None) as out,
                      system.open_output_stream(f"{path}/{name}.index") as index):
                    for fields, raw in records(io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20)):
                        member = gzip.compress(raw, 6, mtime=0)
                        out.write(member)
                        index.write((json.dumps({"id": fields["warc-record-id"], "offset": offset, "length": len(member)}) + "\n").encode())
                        entries.append((offset, len(member)))
                        offset += len(member)
                        if len(entries) == 100_000:
                            yield _entries(name, entries)
                            entries = []
                yield _entries(name, entries)

    return archives.mapInArrow(run, "archive string, offset bigint, length bigint").checkpoint()


def _entries(name: str, entries: list[tuple[int, int]]) -> pa.RecordBatch:
    offsets, lengths = zip(*entries) if entries else ((), ())
    return pa.RecordBatch.from_arrays([pa.array([name] * len(entries), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                                      names=["archive", "offset", "length"])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records of the index entries: ``page``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` (null for revisits)."""
    schema = "page string,url string,payload_bytes bigint,payload_digest string,record_type string,refers_to string,payload binary"
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, file, rows, size = None, None, [], 0

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in schema.split(",")])

        for batch in batches:
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    name, file = archive, system.open_input_file(f"{path}/{archive}")
                stream = io.BytesIO(gzip.decompress(file.read_at(length, offset)))
                fields, _ = headers(stream)
                http, _ = headers(stream)
                revisit = fields["warc-type"] == "revisit"
                payload = None if revisit else stream.read(int(http["content-length"]))
                digest = fields["warc-payload-digest"].removeprefix("sha1:")
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record in {archive} at {offset}")
                rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], int(http["content-length"]), digest,
                             fields["warc-type"], _page(fields.get("warc-refers-to")), payload))
                size += len(payload or b"")
                if size > 4 << 20 or len(rows) == 5000:
                    yield made()
                    rows, size = [], 0
        if rows:
            yield made()

    return index.mapInArrow(run, schema)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives, normalises these and reads every record back."""
    folder = new_output_dir(spark, "archives")
    index = normalise(write_archives(load(spark, data_dir, "pages"), folder), folder)
    return read_records(index, folder).select(F.col("page").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                                              "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))
