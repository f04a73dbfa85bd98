"""Read and write WARC archives with one gzip member per record.

All file I/O goes through Spark, so any file system available to the cluster works, and failed or
duplicate task attempts leave no partial archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    sha1,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import split_batches_by_size
from tallyhouse.llm.tasks import Batches, map_batches, text_or_empty
from tallyhouse.sources.files import Files
from tallyhouse.sources.workspace import workspace

PAGE_ID_HEADER = "page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 8 << 20
_FEED_BYTES = 8 << 10
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 20_000,
    compression_level: int = 3,
) -> None:
    """Write one record per page to ``*.warc.gz`` files in a new ``output_dir``. Times are in UTC.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become response
    records and the rest become revisit records. Null IDs sort lowest. A null URL is written as
    ``about:blank``, and whitespace and control characters in a URL are percent-encoded.
    """
    spark = pages.sparkSession
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string").cast("binary"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns({"payload_bytes": F.length("payload"), "digest": sha1("payload")})
    originals = (
        payloads.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with workspace(spark) as work:
        revisit_target = when(
            ~col("page_id").eqNullSafe(col("original")), col("original")
        )
        records = payloads.join(
            work.store(originals.drop("copies")), "digest", "left"
        ).select(
            "page_id",
            "url",
            "payload",
            "payload_bytes",
            "digest",
            revisit_target.alias("original"),
        )
        members = map_batches(
            records,
            _compress_records,
            "member binary",
            captured_at=captured_at,
            level=compression_level,
        )
        # The text sink writes bytes unchanged, and its line separator supplies each member's last byte.
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", records_per_file).text(
            output_dir, "none", lineSep="\0"
        )
    files = Files(spark, output_dir)
    for path in files.matching(f"{output_dir}/part-*.txt"):
        files.rename(path, path.removesuffix(".txt") + ".warc.gz")


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` (up to 2 GB each), returning one row per record.

    Each row has the file ``path``, byte ``offset``, ``record_type``, ``record_id``, ``refers_to``,
    ``url``, all ``headers`` keyed by lower-case name, and the ``payload`` without the HTTP header.
    ``payload_bytes`` and the hexadecimal ``payload_digest`` describe the full payload. For revisit
    records, they are taken from the headers.

    The gzip checksum, the length and the block and payload digests of each record are verified. A
    corrupt or truncated record has only ``path``, ``offset`` and ``error`` set, and reading resumes
    at the next record.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    chunk_offsets = sequence(lit(0), F.length("content"), lit(_CHUNK_BYTES))
    chunks = files.withColumn("start", explode(chunk_offsets)).select(
        "path", substring("content", col("start") + 1, _CHUNK_BYTES).alias("chunk")
    )
    return map_batches(
        chunks,
        _read_files,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
        with_payload=with_payload,
    )


def _compress_records(batches: Batches, captured_at: datetime, level: int) -> Batches:
    """Compress each record into a gzip member, omitting the trailing zero byte."""
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES):
        members = []
        for page in batch.to_pylist():
            member = zlib.compress(
                _serialise_record(date=date, **page), level, _GZIP_FORMAT
            )
            # A member ends with the high byte of its uncompressed size, which is non-zero from
            # 16 MB up. In that case, append an empty member so that the last byte is still zero.
            members.append(
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            )
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _serialise_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    payload_bytes: int,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    def make_record_id(target_page_id: int | None) -> str:
        return (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{digest}/{target_page_id}')}>"
        )

    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}\r\n\r\n"
    ).encode() + (payload if original is None else b"")
    target_uri = (url or b"about:blank").decode(errors="replace")
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), target_uri
        ),
        "WARC-Refers-To": None if original is None else make_record_id(original),
        "WARC-Profile": None if original is None else _REVISIT_PROFILE,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def _read_files(batches: Batches, with_payload: bool) -> Batches:
    chunks = (
        (path.as_py(), chunk.as_py())
        for batch in batches
        for path, chunk in zip(*batch.columns)
    )
    records, batch_bytes = [], 0
    for path, file_chunks in itertools.groupby(chunks, key=lambda chunk: chunk[0]):
        for offset, content in gzip_members(chunk for _, chunk in file_chunks):
            try:
                record = parse_record(content)
            except ValueError as error:
                record = {"error": str(error)}
            if not with_payload:
                record["payload"] = None
            records.append({"path": path, "offset": offset, **record})
            batch_bytes += 1024 + len(record.get("payload") or b"")
            if batch_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes | None]]:
    """Yield ``(offset, content)`` for each non-empty member of a gzip stream.

    Only the current member is buffered. A corrupt member has None as its content, and reading
    resumes at the next gzip magic number.
    """
    chunks, buffer, offset = iter(chunks), bytearray(), 0

    def fill_buffer_past(size: int) -> bool:
        while len(buffer) <= size and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return len(buffer) > size

    while fill_buffer_past(0):
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        parts = []
        consumed = 0
        try:
            while not decompressor.eof and fill_buffer_past(consumed):
                compressed = buffer[consumed : consumed + _FEED_BYTES]
                parts.append(decompressor.decompress(compressed))
                consumed += len(compressed) - len(decompressor.unused_data)
            content = b"".join(parts) if decompressor.eof else None
        except zlib.error:
            content = None
        if content != b"":
            yield offset, content
        while content is None and (consumed := buffer.find(_GZIP_MAGIC, 1)) < 0:
            skipped = max(len(buffer) - len(_GZIP_MAGIC), 0)
            del buffer[:skipped]
            offset += skipped
            if not fill_buffer_past(len(buffer)):
                return
        del buffer[:consumed]
        offset += consumed


def parse_record(content: bytes | None) -> dict:
    """Parse a decompressed WARC record into its fields. Raise ``ValueError`` if it is invalid."""
    if content is None:
        raise ValueError("the gzip member is damaged or cut off")
    raw_header, _, body = content.partition(_BLANK_LINE)
    headers = _parse_header_fields(raw_header)
    if (
        not raw_header.startswith(b"WARC/1.")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("the member holds no WARC header")
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ValueError("the block doesn't end where Content-Length says")
    block = payload = body[:length]
    _verify_digest(block, headers.get("warc-block-digest"), "block")
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_header_fields(raw_http_header)
    digest_header = headers.get("warc-payload-digest")
    if headers.get("warc-type") == "revisit":
        size = re.fullmatch(r"[0-9]{1,18}", http_headers.get("content-length", ""))
        payload, size = None, size and int(size[0])
        digest = digest_header and _parse_digest(digest_header)[1].hex()
    else:
        size = len(payload)
        digest = _verify_digest(payload, digest_header, "payload")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the fields after the first line, lower-casing names and unfolding continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse an ``algorithm:value`` digest whose value is encoded in base16 or base32."""
    algorithm, _, value = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _verify_digest(data: bytes, digest_header: str | None, part_name: str) -> str:
    algorithm, expected = (
        _parse_digest(digest_header) if digest_header else ("sha1", None)
    )
    actual = hashlib.new(algorithm, data).digest()
    if expected not in (None, actual):
        raise ValueError(f"the {part_name} doesn't match its digest")
    return actual.hex()
