"""Read and write WARC 1.1 archives using a table of record chunks.

A record consists of the rows sharing a ``record_id``, numbered from 0 by ``chunk_no``, with the
final row flagged ``is_last``. Each row holds one chunk of the ``payload`` and repeats both headers:
``warc_head``, the record's named fields, and ``http_head``, the part of its block before the
payload. The reader and writer stream one chunk at a time, so no task has to buffer a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    lpad,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse.operators.lookups import lookup
from wardhouse.session import materialise
from wardhouse.sources.filesystems import to_arrow_uri
from wardhouse.sources.folders import Folder

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, is_last boolean, warc_head string, http_head binary, "
    "payload binary"
)

_READ_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, bytes_so_far bigint, digest_so_far string, problem string, archive string"
_INDEX_SCHEMA = "record_id string, archive string, offset bigint, length bigint"
_LINE_END, _RECORD_END = "\r\n", b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_LONGEST_WARC_HEAD = 64 << 20
_LONGEST_HTTP_HEAD = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 4096


class _CorruptArchiveError(Exception):
    """Raised when an archive doesn't conform to the WARC format."""


def warc_field(name: str) -> Column:
    """Extract a named field from ``warc_head``, or null if it is missing or empty."""
    value = regexp_extract("warc_head", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_page_records(
    pages: DataFrame,
    captured_at: datetime = datetime(1970, 1, 1),
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per page, using its UTF-8 ``html`` as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is stored as
    a response, and the others become revisit records that refer to it. ``captured_at`` is in UTC,
    and ``page_id`` is written to the ``Page-ID`` field.

    Null html is treated as empty, and a null ``url`` as ``about:blank``. Pages with a null id, or
    tied for the lowest id, are stored as responses. Duplicate rows map to the same record, which is
    written once. Other columns are ignored, and empty input returns no rows.
    """
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), F.length(payload).alias("size")
    ).withColumn("sha1", F.sha1("payload"))
    record_hash = md5(to_json(struct("page_id", "url", "sha1")))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    payloads = payloads.withColumn("record_id", record_id)
    revisits = _find_revisits(payloads.where(col("size") >= min_revisit_bytes))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": "size",
    }
    records = (
        payloads.join(revisits, "record_id", "left")
        .withColumn("stored", when(col("original").isNull(), col("size")).otherwise(0))
        .withColumn(
            "http_head", _build_header("HTTP/1.1 200 OK", http_fields).cast("binary")
        )
        .withColumn(
            "warc_head", _build_header("WARC/1.1", _build_warc_fields(captured_at))
        )
    )
    return _split_into_chunks(records, chunk_bytes)


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = 256 << 20, level: int = 3
) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files into a folder that must be new or empty.

    Each record is a gzip member, and files roll over after the record that reaches
    ``archive_bytes``. Returns each ``record_id`` with its ``archive``, ``offset`` and ``length``.
    Duplicate chunks are written once; missing chunks or a wrong ``Content-Length`` fail the job.

    A file is renamed to its final name only once complete, and its name and content depend only on
    its partition. Task retries are therefore idempotent, replacing files with identical ones.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} isn't empty.")
    write = partial(_write_partition, to_arrow_uri(target.uri), archive_bytes, level)
    target.create()
    sorted_chunks = (
        chunks.select(*StructType.fromDDL(CHUNK_SCHEMA).names)
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
    )
    return materialise(
        _map_partitions(sorted_chunks, write, _INDEX_SCHEMA), "archive-index"
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into a chunk table.

    Each file is streamed by a single task. Every row also has its ``archive`` and the payload's
    running size and base32 SHA-1, ``bytes_so_far`` and ``digest_so_far``. Payloads are returned as
    stored, including any transfer encoding; an empty payload produces one empty chunk. ``problem``
    is set on a record's last chunk if the payload doesn't match its declared SHA-1. Reading a
    corrupt archive stops with a row that has only ``problem`` and ``archive``.
    """
    source = Folder(spark, folder).uri
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.load(source).select(
        substring_index("path", "/", -1).alias("archive")
    )
    return _map_partitions(
        archives,
        partial(_read_partition, to_arrow_uri(source), chunk_bytes),
        _READ_CHUNK_SCHEMA,
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per complete record from ``read_archives``, with revisits resolved.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, ``url``, ``n_chunks`` and ``problem``; a corrupt archive adds a row with only
    ``problem`` set. A revisit takes its size and digest from the payload read for the original
    record, and ``refers_to`` is that record's page id. All three are null if it is missing.
    """
    records = chunks.where("is_last OR problem IS NOT NULL").select(
        "problem",
        "record_id",
        warc_field("Page-ID").try_cast("bigint").alias("page_id"),
        warc_field("WARC-Type").alias("record_type"),
        warc_field("WARC-Refers-To").alias("original"),
        warc_field("WARC-Target-URI").alias("url"),
        (col("chunk_no") + 1).alias("n_chunks"),
        struct("bytes_so_far", "digest_so_far").alias("own"),
    )
    records = materialise(records, "records")
    originals = records.selectExpr(
        "record_id AS original", "own AS found", "page_id AS refers_to"
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    resolved = lookup(records.where(is_revisit), originals, "original").unionByName(
        records.where(~is_revisit).withColumn("found", col("own")),
        allowMissingColumns=True,
    )
    return resolved.selectExpr(
        "page_id",
        "found.bytes_so_far AS payload_bytes",
        "found.digest_so_far AS payload_digest",
        "record_type",
        "refers_to",
        "url",
        "n_chunks",
        "problem",
    )


def _find_revisits(records: DataFrame) -> DataFrame:
    """Map each duplicate payload's ``record_id`` to the ``original`` with the lowest page id."""
    digests = records.where("page_id IS NOT NULL").select(
        "page_id", "record_id", "sha1"
    )
    digests = materialise(digests, "digests")
    originals = digests.groupBy("sha1").agg(
        F.min(struct("page_id", "record_id")).alias("first"),
        F.count("*").alias("copies"),
    )
    originals = materialise(originals.where("copies > 1"), "originals")
    revisits = lookup(digests, originals, "sha1", "inner").where(
        "page_id > first.page_id"
    )
    revisits = revisits.selectExpr(
        "record_id", "first.record_id AS original"
    ).distinct()
    return materialise(revisits, "revisits")


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split the first ``stored`` bytes of each record's payload into chunk rows."""
    starts = sequence(lit(1), greatest("stored", lit(1)), lit(chunk_bytes))
    length = least("stored", lit(chunk_bytes))
    slices = transform(starts, lambda start: substr("payload", start, length))
    header_cols = ["warc_head", "http_head"]
    chunks = records.select(
        "record_id",
        "stored",
        *header_cols,
        posexplode(slices).alias("chunk_no", "payload"),
    )
    is_last = col("stored") - col("chunk_no") * chunk_bytes <= chunk_bytes
    return chunks.select(
        "record_id", "chunk_no", is_last.alias("is_last"), *header_cols, "payload"
    )


def _build_warc_fields(captured_at: datetime) -> dict[str, Column | str]:
    is_revisit = col("original").isNotNull()
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    target_uri = coalesce("url", lit("about:blank"))
    for character in "\t\n\r ":
        target_uri = replace(target_uri, lit(character), lit(f"%{ord(character):02X}"))
    return {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": "record_id",
        "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
        "WARC-Profile": when(is_revisit, profile),
        "WARC-Refers-To": "original",
        "Page-ID": "page_id",
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head") + col("stored").cast("bigint"),
    }


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header from ``first_line``, one line per non-null field and a final blank line."""
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _hex_to_base32(sha1: str) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, 40 bits at a time."""
    parts = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    ]
    return translate(
        concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply a generator over row dicts to each partition, emitting size-limited Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in func(chain.from_iterable(batch.to_pylist() for batch in batches)):
            buffer.append(row)
            size += sum(
                len(value) for value in row.values() if isinstance(value, (bytes, str))
            )
            if size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _write_partition(
    uri: str, archive_bytes: int, level: int, chunks: Iterable[dict]
) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    records = groupby(chunks, itemgetter("record_id"))
    for file_no, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_no:04d}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
            for record_id, record_chunks in chain([first_record], records):
                offset = stream.tell()
                _write_record(stream, record_chunks, level)
                length = stream.tell() - offset
                yield {
                    "record_id": record_id,
                    "archive": name,
                    "offset": offset,
                    "length": length,
                }
                if offset + length >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")


def _write_record(stream: BinaryIO, chunks: Iterable[dict], level: int) -> None:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    for expected, (chunk_no, duplicates) in enumerate(
        groupby(chunks, itemgetter("chunk_no"))
    ):
        chunk = next(duplicates)
        if chunk_no != expected:
            raise ValueError(f"Record {chunk['record_id']} lacks chunk {expected}.")
        block = chunk["payload"] or b""
        if chunk_no == 0:
            stream.write(compressor.compress(chunk["warc_head"].encode()))
            remaining = _parse_content_length(chunk["warc_head"])
            block = (chunk["http_head"] or b"") + block
        stream.write(compressor.compress(block))
        remaining -= len(block)
    if remaining or not chunk["is_last"]:
        raise ValueError(
            f"Record {chunk['record_id']} doesn't have its declared length."
        )
    stream.write(compressor.compress(_RECORD_END) + compressor.flush())


def _read_partition(
    uri: str, chunk_bytes: int, archives: Iterable[dict]
) -> Iterator[dict]:
    fs, folder = FileSystem.from_uri(uri)
    for archive in archives:
        with fs.open_input_stream(f"{folder}/{archive['archive']}", None) as raw:
            is_gzip = archive["archive"].endswith(".gz")
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb")
                if is_gzip
                else io.BufferedReader(raw)
            )
            try:
                while header := _read_header(stream, _LONGEST_WARC_HEAD):
                    for chunk in _read_record(
                        stream, header.decode(errors="replace"), chunk_bytes
                    ):
                        yield chunk | archive
            except (
                _CorruptArchiveError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield {"problem": f"damaged archive: {error}"} | archive


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping at ``limit`` bytes."""
    header = bytearray()
    while line := stream.readline(limit - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _read_record(stream: BinaryIO, header: str, chunk_bytes: int) -> Iterator[dict]:
    content_length = _parse_content_length(header)
    http_header = b""
    if (
        _parse_header_field(header, "Content-Type")
        .lower()
        .startswith("application/http")
    ):
        http_header = _read_header(stream, min(content_length, _LONGEST_HTTP_HEAD))
    size = content_length - len(http_header)
    bytes_read = 0
    sha1 = hashlib.sha1()
    record_id = _parse_header_field(header, "WARC-Record-ID")
    record = {"record_id": record_id, "warc_head": header, "http_head": http_header}
    for chunk_no in count():
        read_size = min(chunk_bytes, size - bytes_read)
        payload = stream.read(read_size)
        bytes_read += read_size
        if (
            len(payload) < read_size
            or bytes_read == size
            and stream.read(len(_RECORD_END)) != _RECORD_END
        ):
            raise _CorruptArchiveError(
                f"record {record_id} doesn't have its declared length"
            )
        sha1.update(payload)
        digest = base64.b32encode(sha1.digest()).decode()
        digest_mismatch = bytes_read == size and _parse_payload_sha1(header) not in (
            "",
            digest,
            sha1.hexdigest().upper(),
        )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": bytes_read == size,
            "payload": payload,
            "bytes_so_far": bytes_read,
            "digest_so_far": digest,
            "problem": "payload doesn't match its digest" if digest_mismatch else None,
        }
        if bytes_read == size:
            return


def _parse_header_field(header: str, name: str) -> str:
    match = re.search(rf"(?i)\n{name}:([^\r\n]*)", header)
    return match[1].strip() if match else ""


def _parse_content_length(header: str) -> int:
    length = _parse_header_field(header, "Content-Length")
    if not header.startswith("WARC/") or not length.isdecimal():
        raise _CorruptArchiveError("expected the head of a record")
    return int(length)


def _parse_payload_sha1(header: str) -> str:
    """Return the declared payload SHA-1, or an empty string for revisits or if there is none."""
    algorithm, _, digest = (
        _parse_header_field(header, "WARC-Payload-Digest").upper().partition(":")
    )
    return (
        digest
        if algorithm == "SHA1" and _parse_header_field(header, "WARC-Type") != "revisit"
        else ""
    )
