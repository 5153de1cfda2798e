"""Read and write WARC archives as a chunk table, with one row per record and chunk number.

Records are never fully loaded into memory, so a payload may exceed executor memory or Spark's 2 GB
limit on a single value. Tasks stream the archives through ``pyarrow.fs``, which supports shared
filesystems, HDFS and the common object stores.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    checkpoint_to_scratch,
)
from hearthwatt.llm.warc_format import Chunk, WarcError, read_records, write_record
from hearthwatt.operators.relations import null_safe_join
from hearthwatt.sources.files import Location
from hearthwatt.sources.scratch import Scratch
from hearthwatt.sources.tables import StorageError

CHUNK_SCHEMA = (
    "record_id string, chunk_number long, headers map<string, string>, http_head binary, "
    "payload_bytes long, data binary, digest_so_far string, is_last boolean"
)
PAYLOAD_CHUNK_BYTES = 1 << 16
PAGE_ID_HEADER = "warc-page-id"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_ROW_OVERHEAD_BYTES = 1024


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = PAYLOAD_CHUNK_BYTES,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) to WARC record chunks, ready to write.

    The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the response
    record, and the rest become revisit records that refer to it and have no payload. Null ids sort
    lowest, null URLs default to ``about:blank``, and duplicate rows map to a single record. Other
    columns are not read.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    df = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    df = df.withColumns(
        {"sha1": F.sha1("payload"), "size": F.length("payload").cast("long")}
    )
    df = df.withColumn("record_id", _record_id("page_id", "url", "sha1"))
    revisits = _find_revisit_records(df.filter(F.col("size") >= min_revisit_bytes))
    revisits = checkpoint_to_scratch(Scratch(pages.sparkSession, "revisits"), revisits)

    stored_bytes = F.when(F.col("original").isNull(), F.col("size")).otherwise(0)
    last_chunk_number = F.floor(F.greatest(stored_bytes - 1, F.lit(0)) / chunk_bytes)
    is_first = F.col("chunk_number") == 0
    offset = F.col("chunk_number") * chunk_bytes
    return (
        df.join(revisits, "record_id", "left")
        .withColumn("chunk_number", F.explode(F.sequence(F.lit(0), last_chunk_number)))
        .select(
            "record_id",
            "chunk_number",
            F.when(
                is_first, _build_page_headers(captured_at or datetime.now(UTC))
            ).alias("headers"),
            F.when(is_first, F.format_string(HTTP_HEAD, "size").cast("binary")).alias(
                "http_head"
            ),
            stored_bytes.alias("payload_bytes"),
            F.substring(
                "payload", offset + 1, F.least(stored_bytes, F.lit(chunk_bytes))
            ).alias("data"),
        )
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write a chunk table to a new ``output_dir``; return each archive's ``path`` and ``records``.

    Each record is a gzip member, and archives roll over once they reach ``file_bytes``. Writes are
    idempotent under executor loss: an archive is renamed from a temporary file only when complete,
    and a retried task overwrites its own output. Duplicate chunks are dropped, and a missing chunk
    raises an error. The returned index is also saved to ``index.parquet``.
    """
    target = Location(chunks.sparkSession, output_dir)
    if next(target.names(), None):
        raise StorageError(f"{output_dir} is not empty")
    output_uri = target.full_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = _resolve_filesystem(output_uri)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in iter_chunks(batches, "data")
        )
        records = (
            record_rows for _, record_rows in groupby(rows, itemgetter("record_id"))
        )
        for file_index, first_record in enumerate(records):
            filename = (
                f"part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            )
            temp_path = f"{root}/.{uuid.uuid4().hex}.open"
            record_count = 0
            with fs.open_output_stream(temp_path, buffer_size=CHUNK_BYTES) as sink:
                for record in chain([first_record], records):
                    _write_chunks(sink, record, compression_level)
                    record_count += 1
                    if sink.tell() >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{filename}")
            yield {"path": [f"{output_uri}/{filename}"], "records": [record_count]}

    sorted_chunks = (
        chunks.select(
            "record_id", "chunk_number", "headers", "http_head", "payload_bytes", "data"
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_number")
    )
    archives = map_partitions(
        sorted_chunks, write_partition, "path string, records long"
    )
    index_uri = (target / "index.parquet").uri
    archives.write.parquet(index_uri)
    return chunks.sparkSession.read.schema(archives.schema).parquet(index_uri)


def read_archives(
    archives: DataFrame, chunk_bytes: int = PAYLOAD_CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files listed in the ``path`` column into a chunk table.

    ``digest_so_far`` is the running base32 SHA-1 of the payload through the end of the chunk, so it
    covers the full payload where ``is_last`` is true. Null and duplicate paths are ignored. A
    corrupt archive fails the job with its path, since continuing would silently lose records.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        for chunks in _batch_chunks(
            chain.from_iterable(_read_file(p, chunk_bytes) for p in paths)
        ):
            yield dict(zip(Chunk._fields, zip(*chunks, strict=True), strict=True))

    paths = archives.select("path").dropna().distinct()
    return map_partitions(
        paths.repartition(max(1, paths.count())), read_partition, CHUNK_SCHEMA
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Aggregate a chunk table to one row per record, with its ``record_type`` and ``headers``.

    ``payload_bytes`` and ``payload_digest`` describe the bytes actually read. For a revisit, they
    come from the referenced record, whose headers are in ``original``. All three are null if that
    record is not in the table. ``intact`` indicates whether the digest matches the declared SHA-1.
    """
    boundary_chunks = chunks.filter((F.col("chunk_number") == 0) | F.col("is_last"))
    records = boundary_chunks.groupBy("record_id").agg(
        F.first("headers", ignorenulls=True).alias("headers"),
        F.max("payload_bytes").alias("size"),
        F.max(F.when(F.col("is_last"), F.col("digest_so_far"))).alias("digest"),
    )
    records = checkpoint_to_scratch(Scratch(chunks.sparkSession, "records"), records)
    record_type, declared_digest = (
        F.col("headers")[name] for name in ("warc-type", "warc-payload-digest")
    )
    is_revisit = record_type.eqNullSafe("revisit")
    revisits = null_safe_join(
        records.filter(is_revisit).select(
            "record_id",
            "headers",
            F.col("headers")["warc-refers-to"].alias("refers_to"),
        ),
        records.filter(~is_revisit).toDF("refers_to", "original", "size", "digest"),
        ["refers_to"],
        "left",
    )
    digest_matches = declared_digest == F.concat(F.lit("sha1:"), "digest")
    return revisits.unionByName(
        records.filter(~is_revisit), allowMissingColumns=True
    ).select(
        "record_id",
        record_type.alias("record_type"),
        "headers",
        "original",
        F.col("size").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.when(declared_digest.startswith("sha1:"), digest_matches).alias("intact"),
    )


def _find_revisit_records(df: DataFrame) -> DataFrame:
    """Map each record with a duplicate payload to the ``original`` record that stores it."""
    originals = df.groupBy("sha1", "size").agg(
        F.max(F.struct("page_id", "record_id", "url")).alias("original"),
        F.count("*").alias("pages"),
    )
    return (
        null_safe_join(df, originals.filter("pages > 1"), ["sha1", "size"])
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select("record_id", "original")
        .distinct()
    )


def _build_page_headers(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    headers = {
        "warc-type": F.when(is_revisit, "revisit").otherwise("response"),
        "warc-date": date,
        "warc-target-uri": F.col("url"),
        "warc-payload-digest": F.concat(F.lit("sha1:"), _hex_to_base32("sha1")),
        "warc-profile": F.when(is_revisit, REVISIT_PROFILE),
        "warc-refers-to": F.col("original.record_id"),
        "warc-refers-to-target-uri": F.col("original.url"),
        "warc-refers-to-date": F.when(is_revisit, date),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "content-type": F.lit("application/http; msgtype=response"),
    }
    return F.create_map(
        *chain.from_iterable((F.lit(name), v) for name, v in headers.items())
    )


def _record_id(*columns: str) -> Column:
    """Build a deterministic UUID from a content hash, so task retries produce the same id."""
    hex_digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _hex_to_base32(sha1: str) -> Column:
    """Convert 40 hex digits to base32, in groups of 10 (8 base32 digits) that fit in a long."""
    parts = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    is_s3 = uri.startswith("s3a://")
    return FileSystem.from_uri(uri.replace("s3a", "s3", 1) if is_s3 else uri)


def _write_chunks(
    sink: pa.NativeFile, rows: Iterator[dict], compression_level: int
) -> None:
    unique_chunks = (
        next(group) for _, group in groupby(rows, itemgetter("chunk_number"))
    )
    first_chunk = next(unique_chunks)
    if first_chunk["record_id"] is None or first_chunk["headers"] is None:
        raise WarcError(
            f"record {first_chunk['record_id']} lacks its id or its first chunk"
        )
    headers = {
        "warc-record-id": first_chunk["record_id"],
        **dict(first_chunk["headers"]),
    }
    payload = (row["data"] or b"" for row in chain([first_chunk], unique_chunks))
    size = first_chunk["payload_bytes"] or 0
    write_record(
        sink, headers, first_chunk["http_head"] or b"", size, payload, compression_level
    )


def _read_file(uri: str, chunk_bytes: int) -> Iterator[Chunk]:
    fs, path = _resolve_filesystem(uri)
    try:
        with io.BufferedReader(
            fs.open_input_stream(path), PAYLOAD_CHUNK_BYTES
        ) as stream:
            yield from read_records(stream, chunk_bytes)
    except (OSError, WarcError) as error:
        raise WarcError(f"cannot read {uri}: {error}") from error


def _batch_chunks(chunks: Iterator[Chunk]) -> Iterator[list[Chunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        batch.append(chunk)
        batch_bytes += len(chunk.data) + _ROW_OVERHEAD_BYTES
        if batch_bytes >= CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
