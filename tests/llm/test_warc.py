"""Round-trip tests for WARC archives across different input split sizes."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from playlake.llm import queries
from playlake.llm.warc import GZIP_MAGIC, Archive, parse_page_id, read_warc, write_warc
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
)


def member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(data: bytes, size: int) -> list[bytes]:
    archive = Archive(io.BytesIO(data), "test")
    return [
        record.block
        for start in range(0, len(data), size)
        for record in archive.records(start, start + size)
    ]


def make_pages_df(spark, rows):
    # Synthetic URL that attempts header injection.
    url = when(col("page_id") % 2 == 0, "http://example.org/é x\r\nWARC-Type: forged")
    return (
        documents(spark, rows, "page_id")
        .withColumnRenamed("text", "html")
        .withColumn("url", url)
    )


def expected_warc_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    for page_id, payload in payloads:
        latest_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (
            page_id,
            len(payload),
            digest,
            *(("response", None) if page_id == latest_id else ("revisit", latest_id)),
        )


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_each_record_is_read_by_exactly_one_split(size):
    blocks = [b"", b"first", b"second" * 100, b"\r\n\r\n", b"last"]
    assert read_blocks_by_range(b"".join(map(member, blocks)), size) == blocks


@pytest.mark.parametrize("size", [5000, 70_000])
def test_gzip_magic_and_nested_archives_in_payload_are_not_record_boundaries(size):
    rng = random.Random(1)
    nested = b"".join(member(rng.randbytes(3000)) for _ in range(60))
    blocks = [
        GZIP_MAGIC * 3000,
        nested,
        gzip.compress(b"no record") * 300,
        nested[:20_000],
    ]
    assert (
        read_blocks_by_range(b"".join(member(block, level=0) for block in blocks), size)
        == blocks
    )


@pytest.mark.parametrize("size", [900, 50_000, 10**6])
@pytest.mark.parametrize("at", [0, 60_000, 150_000, -3])
def test_corrupt_archive_raises(size, at):
    rng = random.Random(2)
    data = bytearray(b"".join(member(rng.randbytes(9000)) for _ in range(20)))
    # Deliberately corrupt one byte.
    data[at] ^= 0xFF
    with pytest.raises(ValueError, match="damaged"):
        read_blocks_by_range(bytes(data), size)


def test_payloads_round_trip_with_small_splits(spark, tmp_path):
    folder = tmp_path / "a [crawl] 100%"
    assert write_warc(
        make_pages_df(spark, make_edge_case_rows()),
        str(folder),
        min_revisit_bytes=10**9,
    ) == len(make_edge_case_rows())
    records = read_warc(spark, str(folder), split_bytes=700)
    headers = col("headers")
    result = records.select(
        parse_page_id(headers["warc-record-id"]),
        headers["warc-type"],
        col("payload").cast("string"),
    )
    assert collect_multiset(result) == Counter(
        (page_id, "response", html or "") for page_id, html in make_edge_case_rows()
    )
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in folder.iterdir()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_duplicate_payloads_become_revisit_records(spark, tmp_path, rows):
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_multiset(queries.warc_round_trip(spark, str(tmp_path))) == Counter(
        expected_warc_records(rows)
    )


def test_warc_round_trip_query(spark, small_dir):
    result = queries.warc_round_trip(spark, small_dir)
    assert dict(result.dtypes)["payload_bytes"] == "bigint"
    assert collect_multiset(result) == Counter(
        expected_warc_records(read_stored_rows(small_dir, "pages", ("page_id", "html")))
    )
