"""Web archives: writing them, and turning whole-file gzip into indexed records.

Many archives arrive as one gzip stream per file. Such a file can only be read
from its start. The normaliser inflates the stream once, writes every record as
a gzip member of its own, and lists the members' places in a sidecar index, so
that any record can then be read alone. Records pass through in pieces, so
neither a large archive nor a large record has to fit in memory.

Tasks write to the cluster's shared folder under names of their own. A task that
is run again writes new files; only files that its rows name are ever read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import written
from clicklens.sources.shared import run_folder

PIECE = 1 << 20
# Payloads below this many bytes are always stored whole.
SMALLEST_SHARED = 100
WARC_DATE = "2025-01-01T00:00:00Z"
RECORD_ID = "urn:page:"

INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string"
RECORD_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, payload_bytes long, payload_digest string"
)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def with_originals(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Pages as records: ``page_id, url, payload, digest, refers_to``.

    Of pages with equal payloads of at least 100 bytes, the smallest id stays a
    response and the others refer to it. A NULL payload is empty. Rows that
    repeat the smallest id all stay responses.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        payload.cast("binary").alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    large = rows.where(F.octet_length("payload") >= SMALLEST_SHARED)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (
        large.select("page_id", "digest").join(first, "digest").where("page_id <> first").select("page_id", F.col("first").alias("refers_to"))
    )
    return rows.join(copies.distinct(), "page_id", "left")


def _header(fields: dict[str, str]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8") + b"\r\n\r\n"


def _uri(url: str | None) -> str | None:
    """``url`` without characters that would end its header line."""
    return url and "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in url)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records as archives of one gzip stream each; returns their ``path``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = None, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        pack = zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                page, url, payload, digest, refers_to = (v.as_py() for v in row)
                if out is None:
                    system, place = _open(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                shared = refers_to is not None
                fields = {
                    "WARC-Type": "revisit" if shared else "response",
                    "WARC-Record-ID": f"<{RECORD_ID}{page}>",
                    "WARC-Date": WARC_DATE,
                    "WARC-Target-URI": _uri(url),
                    "WARC-Payload-Digest": f"sha256:{digest}",
                    "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>" if shared else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if shared else None,
                    "X-Payload-Length": str(len(payload)),
                    "Content-Type": "text/html",
                    "Content-Length": "0" if shared else str(len(payload)),
                }
                out.write(pack.compress(_header(fields)))
                out.write(pack.compress((b"" if shared else payload) + b"\r\n\r\n"))
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return records.mapInArrow(write, "path string")


def parse_header(header: bytes) -> dict[str, str]:
    """A record header's fields, names in lower case."""
    first, *lines = header.decode("utf-8", "replace").split("\r\n")
    if not first.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {first[:80]!r}")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def _inflated(read: Callable[[int], bytes]) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members, in pieces."""
    unpack = zlib.decompressobj(31)
    data = read(PIECE)
    while data:
        yield unpack.decompress(data, PIECE)
        data = unpack.unconsumed_tail
        if unpack.eof:
            data = unpack.unused_data or read(PIECE)
            unpack = zlib.decompressobj(31)
        data = data or read(PIECE)
    if rest := unpack.flush():
        yield rest


class _Stream:
    """Reads up to a mark, or a number of bytes, from an iterator of pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, b""

    def more(self) -> bool:
        piece = next(self.pieces, None)
        self.held += piece or b""
        return piece is not None

    def until(self, mark: bytes) -> bytes | None:
        while (at := self.held.find(mark)) < 0:
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record header")
                return None
        found, self.held = self.held[:at], self.held[at + len(mark):]
        return found

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.held and not self.more():
                raise ValueError("the archive ends within a record")
            piece, self.held = self.held[:n], self.held[n:]
            n -= len(piece)
            yield piece


def normalise_stream(read: Callable[[int], bytes], write: Callable[[bytes], object], level: int = 6) -> Iterator[dict]:
    """Copy an archive record by record, each as a gzip member; yields index rows."""
    stream, offset = _Stream(_inflated(read)), 0
    while (header := stream.until(b"\r\n\r\n")) is not None:
        header = header.lstrip(b"\r\n")
        fields = parse_header(header)
        pack, length = zlib.compressobj(level, zlib.DEFLATED, 31), 0
        body = stream.take(int(fields["content-length"]))
        for part in chain([header + b"\r\n\r\n"], body, [b"\r\n\r\n"]):
            length += len(data := pack.compress(part))
            write(data)
        length += len(data := pack.flush())
        write(data)
        for _ in stream.take(4):
            pass
        yield {
            "offset": offset, "length": length,
            "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
        }
        offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive that a row's ``path`` names; returns the index.

    Beside each new archive stands its index, ``.idx``, with a line of offset,
    length, type and record id for every record.
    """

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                system, place = _open(target)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                reads, at = _open(source)
                with (
                    reads.open_input_stream(at, compression=None) as old,
                    system.open_output_stream(place, compression=None) as new,
                    system.open_output_stream(f"{place}.idx", compression=None) as index,
                ):
                    rows = []
                    for row in normalise_stream(old.read, new.write):
                        index.write(f"{row['offset']} {row['length']} {row['record_type']} {row['record_id']}\n".encode())
                        rows.append({"path": target, **row})
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    return archives.mapInArrow(normalise, INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read each record that the index names and digest its payload.

    A response's length and digest are taken from the payload itself. A revisit
    has none, so they come from its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    path = row["path"]
                    system, place = _open(path)
                    file = system.open_input_file(place)
                left = row["length"]
                file.seek(row["offset"])

                def piece(n: int) -> bytes:
                    nonlocal left
                    data = file.read(min(n, left))
                    left -= len(data)
                    return data

                stream = _Stream(_inflated(piece))
                fields = parse_header(stream.until(b"\r\n\r\n"))
                digest, size = hashlib.sha256(), int(fields["content-length"])
                for part in stream.take(size):
                    digest.update(part)
                shared = fields["warc-type"] == "revisit"
                rows.append(
                    {
                        "record_id": fields["warc-record-id"].strip("<>"),
                        "record_type": fields["warc-type"],
                        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                        "target_uri": fields.get("warc-target-uri"),
                        "payload_bytes": int(fields["x-payload-length"]) if shared else size,
                        "payload_digest": fields["warc-payload-digest"].rpartition(":")[2] if shared else digest.hexdigest(),
                    }
                )
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    return index.mapInArrow(read, RECORD_SCHEMA)


_RECORDS = pa.schema(
    [(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in (c.split()[0] for c in RECORD_SCHEMA.split(", "))]
)


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Archive pages, normalise the archives and read every record back."""
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    records = with_originals(pages, id_column, url_column, html_column)
    archives = written(write_archives(records, f"{folder}/streams"), "warc_files")
    # One row per archive: each goes to a task of its own.
    n = max(1, archives.count())
    index = written(normalise_archives(archives.repartition(n), f"{folder}/records"), "warc_index")
    return read_records(index.repartition("path").sortWithinPartitions("path", "offset"))
