"""Write web pages to WARC archives and read archives in parallel byte-range splits.

Each record is a separate gzip member, as is standard for `.warc.gz`. Tasks access the files through Arrow
file systems, so the folder must be on storage shared by all executors.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playlake.llm.batches import Batches, byte_lengths, slice_by_size
from playlake.llm.frames import materialize_step, text_bytes
from playlake.session import get_shuffle_partitions
from playlake.storage import scratch
from playlake.storage.location import Location, escape_glob

GZIP_MAGIC = b"\x1f\x8b\x08"

# The WARC 1.1 profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION, _BLANK_LINE = b"WARC/1.", b"\r\n\r\n"

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 65_535

_READ_BYTES, _BATCH_BYTES = 8 << 10, 1 << 20

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to new archives in `folder` and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a response
    and the others as revisits that refer to it. `parse_page_id` extracts the page id from a record id.

    A null html becomes an empty payload, and a null url becomes `about:blank`. Null ids sort lowest, and rows tied
    for the largest id are all responses. Other columns are ignored. Empty input produces no archive. Archives are
    written atomically, and a retried task overwrites its previous output.
    """
    location = Location(pages.sparkSession, folder)
    location.make_folder()
    filesystem, root = location.for_tasks()
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit("about:blank")).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", unhex(sha2("payload", 256)))
    by_digest = captures.where(octet_length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_stats = by_digest.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    originals = materialize_step(digest_stats.where("copies > 1").drop("copies"))
    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    records = captures.join(originals, "digest", "left").select(
        _record_id(col("page_id"), col("url")).alias("record_id"),
        "url",
        "payload",
        when(
            is_revisit, _record_id(col("original.page_id"), col("original.url"))
        ).alias("original_id"),
        col("original.url").alias("original_url"),
    )
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive,
        files=filesystem,
        stem=f"{root}/pages-{uuid.uuid4().hex}",
        date=warc_date,
    )
    record_count = (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    scratch.release(originals)
    return record_count or 0


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read all `.warc.gz` files under `folder` into `path`, `offset`, `headers`, `http_headers` and `payload`.

    Files are divided into splits of `split_bytes` without an index. Each split reads the records that start in it,
    even if they extend past its end. Header names are lowercased. A non-HTTP record has null `http_headers` and
    its entire block as the payload. A corrupt archive raises an error instead of returning partial results.
    """
    location = Location(spark, folder)
    filesystem, root = location.for_tasks()
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    archives = reader.load(escape_glob(folder)).where("length > 0")
    start_offsets = sequence(
        lit(0).cast("long"), col("length") - 1, lit(split_bytes).cast("long")
    )
    splits = archives.select("path", explode(start_offsets).alias("start")).repartition(
        get_shuffle_partitions(spark)
    )
    prefix = location.qualified().rstrip("/")
    read_partition = partial(
        _read_ranges,
        files=filesystem,
        root=root,
        prefix=prefix,
        split_bytes=split_bytes,
    )
    return splits.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `write_warc`, or return null for any other record id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id: Column, url: Column) -> Column:
    return format_string("<urn:page:%s:%016x>", page_id, xxhash64(url, "digest"))


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _build_gzip_member(
    date: str,
    record_id: str,
    url: str,
    payload: bytes,
    original_id: str,
    original_url: str,
) -> bytes:
    block = _encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = original_id
        fields["WARC-Refers-To-Target-URI"] = quote(original_url, punctuation)
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    record = (
        _encode_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def _write_archive(
    batches: Batches, files: FileSystem, stem: str, date: str
) -> Batches:
    chunks = (
        batch[span]
        for batch in batches
        for span in slice_by_size(byte_lengths(batch["payload"]), _BATCH_BYTES)
    )
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    task_context, record_count = TaskContext.get(), 0
    path = f"{stem}-{task_context.partitionId():06d}.warc.gz"
    temp_path = f"{path}.{task_context.taskAttemptId()}.open"
    with files.open_output_stream(temp_path, compression=None) as archive:
        for chunk in chain([first_chunk], chunks):
            archive.write(
                b"".join(_build_gzip_member(date, **row) for row in chunk.to_pylist())
            )
            record_count += len(chunk)
    files.move(temp_path, path)
    yield pa.record_batch([[record_count]], ["records"])


def _read_ranges(
    batches: Batches, files: FileSystem, root: str, prefix: str, split_bytes: int
) -> Batches:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        path, start = split["path"], split["start"]
        with files.open_input_file(root + path.removeprefix(prefix)) as file:
            archive = Archive(io.BufferedReader(file, _BATCH_BYTES), path)
            for record in archive.records(start, start + split_bytes):
                rows.append(
                    {
                        "path": path,
                        "offset": record.start,
                        "headers": record.headers,
                        **_parse_content(record),
                    }
                )
                buffered_bytes += len(record.block) + _READ_BYTES
                if buffered_bytes > 8 * _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


class Record(NamedTuple):
    """A WARC record with the start and end byte offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def _parse_content(record: Record) -> dict[str, object]:
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"http_headers": None, "payload": record.block}
    raw_headers, _, payload = record.block.partition(_BLANK_LINE)
    return {"http_headers": _parse_headers(raw_headers), "payload": payload}


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class Archive:
    """A reader for an open `.warc.gz` file that can start at any byte offset."""

    def __init__(self, file: BinaryIO, name: str):
        self._file = file
        self._name = name
        self._size = file.seek(0, io.SEEK_END)

    def records(self, start: int, end: int) -> Iterator[Record]:
        """Yield the records whose first byte is in `[start, end)`."""
        end = min(end, self._size)
        offset = (
            next(
                filter(self._starts_chain, self._magic_offsets(start, end)), self._size
            )
            if start
            else 0
        )
        while offset < end and (record := self._record_at(offset)):
            yield record
            offset = record.end
        # An invalid boundary means either this split stopped early or the next one would skip its first record.
        if not self._starts_chain(offset):
            raise ValueError(f"{self._name} is damaged at or soon after byte {offset}")

    def _magic_offsets(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _READ_BYTES):
            self._file.seek(chunk_start)
            data = self._file.read(
                min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            position = -1
            while (position := data.find(GZIP_MAGIC, position + 1)) >= 0:
                yield chunk_start + position

    def _starts_chain(self, offset: int) -> bool:
        """Return whether consecutive valid records from `offset` reach EOF or span more than a stored deflate block.

        An archive embedded in a payload can look like valid gzip members, but only within a single stored block.
        """
        target_offset = min(offset + _MAX_STORED_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, offset: int) -> Record | None:
        """Parse the gzip member at `offset`; return None unless it has a valid checksum and exactly one valid record."""
        self._file.seek(offset)
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = bytearray()
        try:
            while not decompressor.eof and _VERSION.startswith(data[: len(_VERSION)]):
                if not (compressed := self._file.read(_READ_BYTES)):
                    return None
                data += decompressor.decompress(compressed)
        except zlib.error:
            return None
        raw_headers, _, body = bytes(data).partition(_BLANK_LINE)
        headers = _parse_headers(raw_headers)
        block = body.removesuffix(_BLANK_LINE)
        if (
            not raw_headers.startswith(_VERSION)
            or "warc-type" not in headers
            or not body.endswith(_BLANK_LINE)
        ):
            return None
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or int(content_length) != len(block):
            return None
        return Record(
            offset, self._file.tell() - len(decompressor.unused_data), headers, block
        )
