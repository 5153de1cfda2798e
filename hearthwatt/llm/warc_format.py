"""Streaming reader and writer for the WARC 1.1 record format."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 31


class WarcError(ValueError):
    """An archive is truncated or malformed, or a record's chunks are missing or inconsistent."""


class Chunk(NamedTuple):
    """A row of the chunk table. ``headers`` and ``http_head`` are set only on chunk 0."""

    record_id: str | None
    chunk_number: int
    headers: Mapping[str, str] | None
    http_head: bytes | None
    payload_bytes: int
    data: bytes
    digest_so_far: str
    is_last: bool


def read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield each record's payload in chunks, with a running base32 SHA-1 digest.

    Header names are lowercased. An empty payload yields one empty chunk.
    """
    while version := stream.readline(MAX_HEADER_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise WarcError(f"expected a record, found {version[:40]!r}")
        headers = _parse_headers(_read_header_block(stream, MAX_HEADER_BYTES))
        record_id = headers.get("warc-record-id")
        length = headers.get("content-length", "")
        if not length.isdecimal():
            raise WarcError(f"record {record_id} does not tell its length")
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head = (
            _read_header_block(stream, min(int(length), MAX_HEADER_BYTES))
            if is_http
            else b""
        )

        size = int(length) - len(http_head)
        hasher = hashlib.sha1()
        for index, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
            read_size = min(chunk_bytes, size - offset)
            if len(data := stream.read(read_size)) < read_size:
                raise WarcError(f"record {record_id} is cut off")
            hasher.update(data)
            metadata = (None, None) if index else (headers, http_head)
            digest = base64.b32encode(hasher.digest()).decode()
            yield Chunk(
                record_id,
                index,
                *metadata,
                size,
                data,
                digest,
                offset + read_size == size,
            )


def write_record(
    sink: BinaryIO,
    headers: Mapping[str, str],
    http_head: bytes,
    payload_bytes: int,
    payload: Iterable[bytes],
    level: int,
) -> None:
    """Write one record as a separate gzip member, omitting headers whose value is None."""
    fields = {
        _format_header_name(name): value
        for name, value in headers.items()
        if value is not None
    }
    fields["Content-Length"] = len(http_head) + payload_bytes
    lines = (
        f"{k}: {v}".replace("\r", "%0D").replace("\n", "%0A") for k, v in fields.items()
    )
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    sink.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_head
        )
    )
    for data in payload:
        payload_bytes -= len(data)
        sink.write(compressor.compress(data))
    if payload_bytes:
        raise WarcError(
            f"the chunks of {fields.get('WARC-Record-ID')} do not add up to its length"
        )
    sink.write(compressor.compress(LINE_END * 2) + compressor.flush())


@lru_cache(maxsize=256)
def _format_header_name(name: str) -> str:
    words = name.upper().split("-")
    return "-".join(
        word if word in ("ID", "IP", "URI", "WARC") else word.title() for word in words
    )


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, stopping after at most ``limit`` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (LINE_END, b"\n"):
            break
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse headers to a dict, joining folded lines with spaces and repeated fields with commas."""
    fields, name = {}, None
    for line in header_block.decode(errors="replace").split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
