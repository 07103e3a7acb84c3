"""Serialize WARC 1.1 records, and stream them from a plain or gzipped file."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES, _BLOCK_PIECE_BYTES = 2**13, 2**24
_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a body that is not validly chunked is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return body


class Record(NamedTuple):
    """A WARC record: its seek ``offset``, header ``fields`` (with lowercase names) and content ``block``."""

    offset: int
    fields: dict[str, str]
    block: bytes

    def http_message(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP head and dechunked payload. A non-HTTP block is returned entirely as payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return b"", self.block
        separator = _HEADER_END.search(self.block)
        head = self.block[: separator.start()]
        body = self.block[separator.end() :]
        return head, _decode_chunked(body) if _CHUNKED.search(head) else body


def base32_sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``Name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(lines: bytes) -> dict[str, str]:
    """Parse ``Name: value`` lines, lowercasing the names. Repeated fields and folded lines are joined by a space."""
    fields, name = {}, ""
    for line in lines.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")):
            value = line
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
        else:
            continue
        fields[name] = (
            f"{fields[name]} {value.strip()}" if name in fields else value.strip()
        )
    return fields


def gzip_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    header = serialize_fields([*fields.items(), ("Content-Length", len(block))])
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block), 1, _GZIP_WBITS
    )


class _GzipMemberReader(io.RawIOBase):
    """Decompresses a gzip file, reporting EOF at the end of each member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._unread = b""
        self._inflater = None

    def readable(self) -> bool:
        return True

    def offsets(self) -> Iterator[int]:
        """Advance to each member in turn and yield its byte offset in the file."""
        while unread := self._unread or self._file.read(_READ_BYTES):
            self._unread, self._inflater = unread, zlib.decompressobj(_GZIP_WBITS)
            yield self._file.tell() - len(unread)

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._unread or self._file.read(_READ_BYTES)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            self._unread = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if not compressed and not decompressed and not self._inflater.eof:
                raise ValueError("the file ends inside a gzip member")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the content needs."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BLOCK_PIECE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_uncompressed_records(
    stream: BinaryIO, member_offset: int | None
) -> Iterator[Record]:
    for version_line in stream:
        if version_line.isspace():
            continue
        offset = (
            stream.tell() - len(version_line)
            if member_offset is None
            else member_offset
        )
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        if (
            not version_line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no WARC record at byte {offset}")
        block = _read_up_to(stream, length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"the record at byte {offset} is cut off")
        yield Record(offset, fields, block)


def read_records(file: BinaryIO, offset: int = 0) -> Iterator[Record]:
    """Stream records starting at ``offset``, holding one in memory at a time. A corrupt file raises an error."""
    file.seek(offset)
    is_gzipped = file.read(2) == b"\x1f\x8b"
    file.seek(offset)
    member_reader = _GzipMemberReader(file)
    stream = io.BufferedReader(member_reader if is_gzipped else file)
    for member_offset in member_reader.offsets() if is_gzipped else [None]:
        yield from _read_uncompressed_records(stream, member_offset)
