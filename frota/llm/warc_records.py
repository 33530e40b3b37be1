"""Serialize and parse WARC records (ISO 28500). Plain and gzipped payloads are read lazily."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from math import inf

_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with an eight-byte extra field, "RL", that stores the member length. Other readers
# ignore the field; this reader uses it to skip records without decompressing them.
_MEMBER_START = _GZIP_MAGIC + struct.pack("<BBIBBH2sH", 8, 4, 0, 0, 255, 12, b"RL", 8)
_LENGTH_BYTES = 8

# Small buffers avoid decompressing much more of a member than its headers.
_HEADER_BYTES, _READ_BYTES = 1024, 16 * 1024


def build_gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, replacing line breaks in headers with spaces."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [line.replace("\r", " ").replace("\n", " ") for line in lines]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record) % 2**32)
    length = len(_MEMBER_START) + _LENGTH_BYTES + len(compressed) + len(trailer)
    return b"".join(
        [_MEMBER_START, length.to_bytes(_LENGTH_BYTES, "little"), compressed, trailer]
    )


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses the gzip member at the current file position."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        inflater, data = self._inflater, b""
        while not data and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            data = inflater.decompress(compressed, len(buffer))
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)


class Record:
    """A WARC record with ``headers`` keyed by lowercase name and a block that is read on demand."""

    def __init__(self, stream: io.BufferedReader):
        self.headers, self._stream, name = {}, stream, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                self.headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                self.headers[name := name.lower()] = value.strip(" \t")
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        self.unread = int(self.headers["content-length"])

    def payload(self) -> bytes:
        """Read the raw content block, stripping the start line and headers from HTTP messages."""
        block = io.BytesIO(self._read(self.unread))
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            while block.readline().strip(b"\r\n"):
                pass
        return block.read()

    def skip(self) -> None:
        """Advance to the end of the block, reading its last byte to detect a truncated file."""
        if self.unread and self._stream.seekable():
            self._stream.seek(self.unread - 1, io.SEEK_CUR)
            self.unread = 1
        while self.unread:
            self._read(min(self.unread, _READ_BYTES))

    def _read(self, size: int) -> bytes:
        if len(data := self._stream.read(size)) < size:
            raise ValueError("a record is cut off")
        self.unread -= size
        return data


def _iter_uncompressed_records(
    stream: io.BufferedReader, stop: float = inf
) -> Iterator[Record]:
    while (stop == inf or stream.tell() < stop) and (
        line := stream.readline(_HEADER_BYTES)
    ):
        if line.startswith(b"WARC/"):
            yield (record := Record(stream))
            record.skip()
        elif line.strip():
            raise ValueError(f"a record starts with {line[:20]!r}")


def records(file: io.BufferedReader, start: int, stop: int) -> Iterator[Record]:
    """Yield records between two record boundaries. Each is valid until the iterator advances."""
    file.seek(start)
    while (offset := file.tell()) < stop:
        prefix = file.read(len(_MEMBER_START) + _LENGTH_BYTES)
        file.seek(offset)
        if not prefix.startswith(_GZIP_MAGIC):
            yield from _iter_uncompressed_records(file, stop)
            return
        for record in _iter_uncompressed_records(
            io.BufferedReader(_GzipMember(file), _HEADER_BYTES)
        ):
            yield record
            # If the block was read, decompress the rest of the member to verify its checksum.
            if record.unread and prefix.startswith(_MEMBER_START):
                file.seek(offset + int.from_bytes(prefix[-_LENGTH_BYTES:], "little"))
                break
