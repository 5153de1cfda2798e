"""WARC archives round-trip losslessly through chunked reads and writes."""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.sql import functions as F

from hearthwatt.llm import warc
from hearthwatt.llm.warc_format import WarcError, read_records, write_record
from hearthwatt.sources.tables import StorageError
from tests.compare import assert_rows, collect_rows
from tests.llm.texts import LONG_TEXT, with_clashing_columns
from tests.small_tables import create_df

# Synthetic record that mimics the output of a third-party WARC writer.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:x>\r\nX-Note: a\r\n b\r\n"
    b"X-Note: c\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def page_id(headers_col="headers"):
    return F.col(headers_col)[warc.PAGE_ID_HEADER].cast("long")


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    texts = [None, "é🙂" * 9000, EXTERNAL_WARC.decode(), "\r\n\r\n", LONG_TEXT]
    pages_df = create_pages_df(
        spark, [(n, "http://a.example/\r\nX: y", text) for n, text in enumerate(texts)]
    )
    archives_df = warc.write_archives(
        warc.pages_to_chunks(pages_df), str(tmp_path / "a b"), file_bytes=1
    )
    assert_rows(archives_df.select("records"), [(1,)] * len(texts))
    # The reader's output can be written back, even with a different chunk size.
    rewritten_df = warc.write_archives(
        warc.read_archives(archives_df, 7777), str(tmp_path / "again")
    )

    payloads = {}
    for _, chunk_index, headers, _, size, data, running_digest, is_last in sorted(
        collect_rows(warc.read_archives(rewritten_df, 50_000)), key=lambda row: row[:2]
    ):
        if chunk_index == 0:
            headers = dict(headers)
            assert headers["warc-target-uri"] == "http://a.example/%0D%0AX: y"
            payload = payloads.setdefault(
                int(headers[warc.PAGE_ID_HEADER]), bytearray()
            )
        payload += data
        assert len(data) <= 50_000 and running_digest == digest(payload)
        assert is_last == (len(payload) == size)
    assert payloads == {n: (text or "").encode() for n, text in enumerate(texts)}
    for archive in (tmp_path / "again").glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Record-ID: <urn"
        )
    with pytest.raises(StorageError):
        warc.write_archives(warc.read_archives(archives_df), str(tmp_path / "again"))


def test_deduplicates_payloads_except_small_ones(spark, tmp_path):
    texts = [
        (1, "same"),
        (1, "same"),
        (3, "same"),
        (None, "same"),
        (4, "ab"),
        (5, "ab"),
    ]
    chunks_df = warc.pages_to_chunks(
        create_pages_df(spark, [(n, None, text) for n, text in texts]), 3
    )
    records_df = warc.list_records(
        warc.read_archives(warc.write_archives(chunks_df, str(tmp_path)))
    )
    deduped_fields = (4, digest(b"same"), True)
    small_fields = (2, digest(b"ab"), True)
    assert_rows(
        records_df.select(
            page_id(), "record_type", page_id("original"), *records_df.columns[-3:]
        ),
        [
            *((n, "revisit", 3, *deduped_fields) for n in (1, None)),
            (3, "response", None, *deduped_fields),
            *((n, "response", None, *small_fields) for n in (4, 5)),
        ],
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    block = bytes(1 << 16)
    path = tmp_path / "huge.warc.gz"
    tracemalloc.start()
    with path.open("wb") as sink:
        write_record(
            sink, {}, b"", 1000 * len(block), (block for _ in range(1000)), level=1
        )
    with gzip.open(path) as stream:
        total_bytes = sum(len(chunk.data) for chunk in read_records(stream, len(block)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 1000 * len(block) and peak_bytes < total_bytes / 20


def test_reads_third_party_records():
    first, second = read_records(io.BytesIO(EXTERNAL_WARC), 3)
    assert (first.record_id, first.headers["x-note"]) == ("<urn:x>", "a b, c")
    assert (first.data, second.data, second.digest_so_far) == (
        b"hel",
        b"lo",
        digest(b"hello"),
    )


@pytest.mark.parametrize(
    "damaged", [EXTERNAL_WARC[:-6], EXTERNAL_WARC[:30], EXTERNAL_WARC + b"junk"]
)
def test_corrupt_archive_raises(damaged):
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(damaged), 100))


def test_missing_chunk_raises():
    with pytest.raises(WarcError):
        write_record(io.BytesIO(), {}, b"", 10, [b"short"], level=1)
