"""Write and read WARC archives (ISO 28500) as a table of chunks.

Each record is represented as one row per payload chunk, keyed by ``record_id`` and ``chunk_no``. The writer streams
chunks through the compressor and the reader streams them back with a running digest, so neither buffers a whole record.
Each task processes whole files, accessed through PyArrow filesystems (shared mounts, S3, GCS, HDFS).
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinage.llm.texts import ddl_to_arrow_schema, batch_of, iter_rows
from vicinage.operators.skew import (
    broadcast_or_salted_join,
    checkpoint_with_size,
    filter_by_keys,
)
from vicinage.session import checkpoint
from vicinage.sources.files import Folder

CHUNK_BYTES = 64 << 10

CHUNKS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to string, chunk_no long, data binary,"
    " bytes_so_far long, digest_so_far string, is_last boolean"
)
_ARCHIVES_SCHEMA = "archive string, records long"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BASE32_SHA1 = re.compile("sha1:[A-Z2-7]{32}")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

_BATCH_BYTES = 4 << 20
_MAX_HEADER_BYTES = 16 << 20


class _Chunk(NamedTuple):
    """An input row for the writer. A revisit has a single empty chunk, but still carries its payload size."""

    record_id: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload_bytes: int
    sha1: bytes
    chunk_no: int
    data: bytes


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a scheme-qualified Spark path to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that record IDs are stable across task retries."""
    name_hash = F.md5(F.to_json(F.struct("page_id", "url", "sha1")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) into the chunks of one record for ``write_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID (nulls last)
    becomes a response, and the others become revisits that refer to it. Large payloads span several chunks, and null
    html is treated as empty. Duplicate input rows are written again with the same record ID. Other columns are ignored.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.expr("binary(coalesce(html, '')) as payload"),
    )
    hashed = payloads.selectExpr(
        "*", "bigint(length(payload)) as payload_bytes", "unhex(sha1(payload)) as sha1"
    )
    records = hashed.withColumn("record_id", _record_id())

    groups = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("sha1")
    stats = groups.agg(
        F.expr(
            "min(struct(page_id is null, page_id, record_id)).record_id as original"
        ),
        F.count("*"),
    )
    originals, size = checkpoint_with_size(
        stats.where("`count(1)` > 1").select("sha1", "original")
    )
    deduplicated = broadcast_or_salted_join(
        records, originals, ["sha1"], "left", size
    ).withColumns(
        {
            "refers_to": F.nullif("original", "record_id"),
            "payload": F.expr("if(original != record_id, X'', payload)"),
        }
    )
    chunk_no = F.expr(
        f"explode(sequence(0L, greatest(length(payload) - 1, 0) div {chunk_bytes}))"
    )
    data = F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})")
    return (
        deduplicated.withColumn("chunk_no", chunk_no)
        .withColumn("data", data)
        .select(*_Chunk._fields)
    )


def _build_record_header(chunk: _Chunk, date: str) -> bytes:
    http_header = _HTTP_HEADER.format(chunk.payload_bytes)
    fields = {
        "WARC-Type": "revisit" if chunk.refers_to else "response",
        "WARC-Record-ID": chunk.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), chunk.url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{_base32(chunk.sha1)}",
        "WARC-Profile": chunk.refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": chunk.refers_to,
        "Page-ID": chunk.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (0 if chunk.refers_to else chunk.payload_bytes),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http_header}".encode()


def _write_records(
    chunks: Iterator[_Chunk], file: BinaryIO, date: str, level: int
) -> int:
    """Write each record as a separate gzip member, so that other tools can seek to it. Return the record count."""
    record_count = 0
    for first_chunk in chunks:
        compressor = zlib.compressobj(level, wbits=31)
        file.write(compressor.compress(_build_record_header(first_chunk, date)))
        remaining = 0 if first_chunk.refers_to else first_chunk.payload_bytes
        for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
            if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
                raise ValueError(
                    f"the chunks of {first_chunk.record_id} are not together and in order"
                )
            file.write(compressor.compress(chunk.data))
            if (remaining := remaining - len(chunk.data)) <= 0:
                break
        if remaining:
            raise ValueError(
                f"the chunks of {first_chunk.record_id} do not add up to its payload"
            )
        file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        record_count += 1
    return record_count


def write_archives(
    chunks: DataFrame, folder: str, captured_at: datetime | None = None, level: int = 1
) -> DataFrame:
    """Write one ``.warc.gz`` file per partition, and return a manifest of ``archive`` names and ``records`` counts.

    A record's chunks must be contiguous and in order, as produced by ``chunk_pages``. Each file is written to a
    temporary path and renamed once complete. A retried task overwrites it, so retries never duplicate records.
    The manifest is saved in ``_archives``. The folder must be new or empty. Empty input produces no archives.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.names_in(""):
        raise FileExistsError(f"{target.path} is not empty")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema, folder = ddl_to_arrow_schema(_ARCHIVES_SCHEMA), target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_Chunk(*row) for batch in batches for row in iter_rows(batch))
        if first_chunk := next(rows, None):
            fs, path = _resolve_filesystem(folder)
            filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                record_count = _write_records(
                    chain([first_chunk], rows), file, date, level
                )
            fs.move(temp_path, f"{path}/{filename}")
            yield batch_of([(filename, record_count)], schema)

    chunks.select(*_Chunk._fields).mapInArrow(
        write_partition, _ARCHIVES_SCHEMA
    ).write.parquet(f"{folder}/_archives")
    return chunks.sparkSession.read.schema(_ARCHIVES_SCHEMA).parquet(
        f"{folder}/_archives"
    )


def _read_header(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read header fields up to a blank line. Return them keyed by lowercase name, with the number of bytes read."""
    fields, bytes_read = {}, 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if not line.strip(b"\r\n"):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t\r\n")
    return fields, bytes_read


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    while line := stream.readline(64):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line!r}")
        fields, _ = _read_header(stream, _MAX_HEADER_BYTES)
        record_type = fields.get("warc-type")
        length = int(fields["content-length"])
        page_id = fields.get("page-id")
        if fields.get("content-type", "").startswith("application/http"):
            length -= _read_header(stream, min(length, _MAX_HEADER_BYTES))[1]
        record_id, url, refers_to = (
            fields.get(f"warc-{name}")
            for name in ("record-id", "target-uri", "refers-to")
        )
        metadata = (
            record_id,
            record_type,
            int(page_id) if page_id else None,
            url,
            refers_to,
        )

        hasher = hashlib.sha1(usedforsecurity=False)
        bytes_read = 0
        for chunk_no in range(max(length - 1, 0) // chunk_bytes + 1):
            read_size = min(chunk_bytes, length - bytes_read)
            if read_size < 0 or len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"{record_id} is cut short")
            hasher.update(data)
            bytes_read = bytes_read + read_size
            running_digest = _base32(hasher.digest())
            yield *metadata, chunk_no, data, bytes_read, running_digest, bytes_read == length

        expected_digest = fields.get("warc-payload-digest", "")
        has_full_payload = record_type != "revisit" and "warc-truncated" not in fields
        if (
            has_full_payload
            and expected_digest != f"sha1:{running_digest}"
            and _BASE32_SHA1.fullmatch(expected_digest)
        ):
            raise ValueError(f"the payload of {record_id} does not match its digest")


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read every record in a folder's ``.warc`` and ``.warc.gz`` files as rows of ``CHUNKS_SCHEMA``.

    Each row has the payload's cumulative length and running base32 SHA-1, so the ``is_last`` row describes the full
    payload. An empty payload yields one empty chunk. Truncation or a digest mismatch raises an error naming the file.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    schema = ddl_to_arrow_schema(CHUNKS_SCHEMA)
    data_index = schema.get_field_index("data")

    def read_file(uri: str) -> Iterator[tuple]:
        fs, path = _resolve_filesystem(unquote(uri))
        with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as file:
            stream = (
                gzip.GzipFile(fileobj=file, mode="rb")
                if path.endswith(".gz")
                else io.BufferedReader(file)
            )
            try:
                yield from _read_records(stream, chunk_bytes)
            except (
                ValueError,
                KeyError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for (uri,) in iter_rows(batch)
            for row in read_file(uri)
        ):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes + len(row[data_index]) + 512
            ) >= _BATCH_BYTES:
                yield batch_of(rows, schema)
                rows, buffered_bytes = [], 0
        yield batch_of(rows, schema)

    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return archive_files.select("_metadata.file_path").mapInArrow(
        read_partition, CHUNKS_SCHEMA
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record: ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``.

    A revisit takes its size and digest from the response it refers to, whose page ID becomes ``original_page_id``.
    All three are null if that response is missing from ``chunks``.
    """
    payload_cols = ["bytes_so_far as payload_bytes", "digest_so_far as payload_digest"]
    records = checkpoint(chunks.where("is_last").drop("data"))
    non_revisits = records.where("not record_type <=> 'revisit'")
    revisits = records.where("record_type = 'revisit'")

    referenced = filter_by_keys(
        non_revisits, revisits.selectExpr("refers_to as record_id")
    ).dropDuplicates(["record_id"])
    originals, size = checkpoint_with_size(
        referenced.selectExpr(
            "record_id refers_to", "page_id original_page_id", *payload_cols
        )
    )
    base_cols = ["page_id", "url", "record_type"]
    resolved = broadcast_or_salted_join(
        revisits.select(*base_cols, "refers_to"), originals, ["refers_to"], "left", size
    )
    return non_revisits.selectExpr(*base_cols, *payload_cols).unionByName(
        resolved.drop("refers_to"), allowMissingColumns=True
    )
