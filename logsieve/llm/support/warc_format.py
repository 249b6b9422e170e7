"""The bytes of a WARC 1.1 record, and the files that tasks keep them in."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**24


class DamagedArchiveError(ValueError):
    """An archive's bytes are not a sequence of whole WARC records."""


@dataclass(frozen=True)
class Record:
    """A record's ``head`` exactly as written, up to and including its blank line, and its content ``block``."""

    head: bytes
    block: bytes

    @classmethod
    def of(cls, fields: dict[str, object], block: bytes) -> Self:
        lines = [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in fields.items()),
            f"Content-Length: {len(block)}",
        ]
        return cls("\r\n".join(lines).encode() + _BLANK_LINE, block)

    def __bytes__(self) -> bytes:
        return self.head + self.block + _BLANK_LINE

    def field(self, name: str) -> str | None:
        return header_value(self.head, name)

    def http_parts(self) -> tuple[bytes, bytes]:
        """The HTTP headers and the payload. A block that is no HTTP message is all payload."""
        if not (self.field("Content-Type") or "").startswith("application/http"):
            return b"", self.block
        headers, _, payload = self.block.partition(_BLANK_LINE)
        return headers, payload


def header_value(headers: bytes, name: str) -> str | None:
    found = re.search(rb"\n%s:([^\n]*)" % name.encode(), headers, re.IGNORECASE)
    return found[1].strip().decode(errors="replace") if found else None


def header_number(headers: bytes, name: str) -> int | None:
    """A header's value if it is an integer of 64 bits."""
    value = header_value(headers, name) or ""
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated stream, holding one at a time. Raises ``DamagedArchiveError`` at the first bad one."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise DamagedArchiveError("A record does not begin with its version")
        head = bytearray(line)
        while line.strip() and len(head) < _MAX_HEADER_BYTES:
            head += (line := stream.readline(_MAX_HEADER_BYTES))
        length = header_number(head, "Content-Length")
        if length is None or length < 0 or line not in (b"\r\n", b"\n"):
            raise DamagedArchiveError(
                "A record has no length, or its headers do not end"
            )
        block = bytearray()
        while len(block) < length and (
            more := stream.read(min(length - len(block), _READ_BYTES))
        ):
            block += more
        if len(block) < length:
            raise DamagedArchiveError("The last record is cut short")
        yield Record(bytes(head), bytes(block))


def open_file(location: str) -> pa.NativeFile:
    store, path = _resolve_filesystem(location)
    return store.open_input_file(path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """A file that appears whole or not at all, so that a retried task simply takes the place of its first attempt."""
    store, path = _resolve_filesystem(location)
    draft = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with store.open_output_stream(draft, compression=None, buffer_size=2**20) as stream:
        yield stream
    store.move(draft, path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a qualified Hadoop path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", location, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{authority}{quote(path)}"
    )
