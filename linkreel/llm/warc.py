"""Read and write web archives (WARC 1.1), with one gzip member per record.

An *archive* is a row with a file name (``archive``) and the file's bytes (``content``). A task
loads one whole file at a time, so files should stay well below executor memory, and below 2 GiB.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linkreel.llm.frames import prepare_workers
from linkreel.sources import files

_GZIP_MAGIC = b"\x1f\x8b\x08"
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_INFLATE_CHUNK_BYTES = 1 << 13
_HEADER_BYTES = 1 << 16
_RECORDS_PER_BATCH = 1024
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "block": pa.binary(),
    }
)


def archive_pages(
    pages: DataFrame, captured_at: datetime, archive_bytes: int = 32 << 20
) -> DataFrame:
    """Pack pages into archives of about ``archive_bytes``, with one resource record per row.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``captured_at`` is in UTC. Each task builds
    its own archives, which avoids a shuffle. A null ``html`` becomes an empty block, a null ``url``
    becomes ``about:blank``, and a null id is omitted from the header. Large pages are never split,
    rows are not deduplicated, other columns are ignored, and empty input yields no archives.
    """
    prepare_workers(pages.sparkSession)
    build_archives = partial(
        _build_archives, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", archive_bytes
    )
    encoded_pages = pages.select("page_id", "url", F.col("html").cast("binary"))
    return encoded_pages.mapInArrow(build_archives, "archive string, content binary")


def write_archives(archives: DataFrame, output_dir: str) -> None:
    """Write each archive to a file in ``output_dir``. No file is visible until all are complete.

    Spark's text writer works on any file system but appends a line separator to each row. To keep
    the output valid, the trailing zero byte of the last gzip member is stripped and written back as
    the separator. Members under 16 MiB always end in a zero byte; an empty member is appended
    after a larger one.
    """
    content = F.col("content")
    zero_byte = F.lit(b"\0")
    terminated = F.when(F.endswith(content, zero_byte), content).otherwise(
        F.concat(content, F.lit(_EMPTY_GZIP_MEMBER))
    )
    rows = archives.select(
        "archive", F.substring(terminated, 1, F.length(terminated) - 1).cast("string")
    )
    files.append_once(
        archives.sparkSession,
        output_dir,
        batch=uuid.uuid4().hex,
        write=lambda path: rows.write.partitionBy("archive").text(
            path, "none", lineSep="\0"
        ),
        pattern="archive=*/part-*",
        destination=lambda staged_path: staged_path.split("/")[0].removeprefix(
            "archive="
        ),
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in ``input_dir``, one row per file."""
    warc_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
    )
    return warc_files.select(
        F.substring_index("path", "/", -1).alias("archive"), "content"
    )


def split_records(archives: DataFrame, with_blocks: bool = False) -> DataFrame:
    """Split archives into byte ranges (``offset``, ``length``) that cover every byte exactly once.

    ``digest`` is the SHA-256 of the range's raw bytes. A ``readable`` row is a valid gzip member
    and has its record's ``record_id``, ``target_uri`` and, if ``with_blocks`` is set, ``block``.
    Any other row is a corrupt range that extends to the next valid member. Archives with null or
    empty content yield no rows.
    """
    prepare_workers(archives.sparkSession)
    split_batches = partial(_split, with_blocks)
    records = archives.select("archive", "content").mapInArrow(
        split_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records if with_blocks else records.drop("block")


def _build_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in zip(*batch.columns))
    members = (
        _build_gzip_member(date, *(value.as_py() for value in page)) for page in pages
    )
    for archive_index, first_member in enumerate(members):
        content = bytearray(first_member)
        while len(content) < archive_bytes and (member := next(members, None)):
            content += member
        name = (
            f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
        )
        yield pa.record_batch(
            {"archive": [name], "content": pa.array([content], pa.binary())}
        )


def _build_gzip_member(
    date: str, page_id: int | None, url: str | None, html: bytes | None
) -> bytes:
    block = html or b""
    digest = hashlib.sha256(block).hexdigest()
    uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", wbits=31
    )


def _split(
    with_blocks: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(*batch.columns):
            records = _parse_records(name.as_py(), content.as_py() or b"", with_blocks)
            while rows := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _parse_records(archive: str, content: bytes, with_blocks: bool) -> Iterator[tuple]:
    view = memoryview(content)
    for start, stop, record in _scan_members(
        content, None if with_blocks else _HEADER_BYTES
    ):
        header, _, body = (record or b"").partition(b"\r\n\r\n")
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        block = body.removesuffix(b"\r\n\r\n") if with_blocks and record else None
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        digest = hashlib.sha256(view[start:stop]).digest()
        yield archive, start, stop - start, digest, record is not None, *identifiers, block


def _scan_members(
    content: bytes, prefix_bytes: int | None
) -> Iterator[tuple[int, int, bytes | None]]:
    """Yield ``(start, stop, decompressed_bytes)`` per gzip member, with None for corrupt ranges."""
    view, prev_stop, start = memoryview(content), 0, 0
    while (start := content.find(_GZIP_MAGIC, start)) >= 0:
        if (member := _inflate_member(view, start, prefix_bytes)) is None:
            start += 1
            continue
        if prev_stop < start:
            yield prev_stop, start, None
        yield start, *member
        start = prev_stop = member[0]
    if prev_stop < len(content):
        yield prev_stop, len(content), None


def _inflate_member(
    view: memoryview, start: int, prefix_bytes: int | None
) -> tuple[int, bytes] | None:
    """Return a gzip member's end offset and decompressed bytes, or None if it is corrupt.

    If ``prefix_bytes`` is set, buffering stops once at least that many bytes are decompressed.
    The checksum of the whole member is still verified.
    """
    decompressor = zlib.decompressobj(wbits=31)
    buffer = bytearray()
    for offset in range(start, len(view), _INFLATE_CHUNK_BYTES):
        chunk = view[offset : offset + _INFLATE_CHUNK_BYTES]
        try:
            decompressed = decompressor.decompress(chunk)
        except zlib.error:
            return None
        if prefix_bytes is None or len(buffer) < prefix_bytes:
            buffer += decompressed
        if decompressor.eof:
            return offset + len(chunk) - len(decompressor.unused_data), bytes(buffer)
    return None
