"""Read and encode WARC 1.1 (ISO 28500) records, either uncompressed or gzip-compressed."""

import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

HEADER_TERMINATOR = b"\r\n\r\n"
# Gzip header with the 'sl' extra field, which stores the member's compressed and uncompressed sizes.
_GZIP_HEADER_FORMAT = "<4s6x6sII"
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SIZES_FIELD = b"\x0c\x00sl\x08\x00"
_HEAD_STEP = 512
_BLOCK_STEP = 1 << 16
_LONGEST_HEAD = 1 << 24


def encode_record(headers: Mapping[str, str], block: bytes, level: int | None) -> bytes:
    """Serialize a record, as a gzip member readers can seek past if a compression ``level`` is set."""
    fields = {**headers, "Content-Length": str(len(block))}
    lines = [f"{name}: {value}" for name, value in fields.items()]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    record = b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            HEADER_TERMINATOR,
            block,
            HEADER_TERMINATOR,
        ]
    )
    if level is None:
        return record
    body = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    sizes = struct.calcsize(_GZIP_HEADER_FORMAT) + len(body) + len(trailer), len(record)
    return (
        struct.pack(_GZIP_HEADER_FORMAT, _GZIP_WITH_EXTRA, _SIZES_FIELD, *sizes)
        + body
        + trailer
    )


def read_records(
    file: BinaryIO,
    predicate: Callable[[dict[str, str]], bool],
    with_blocks: bool = True,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the headers (keyed by lowercase name) and block of each record matching ``predicate``.

    Headers are parsed first so that unneeded blocks can be skipped. Skipping uses a seek if the
    file is uncompressed or its gzip members store their sizes; otherwise the block is decompressed
    and discarded. Raises ``ValueError`` if the file is corrupt.
    """
    stream = _DecompressingReader(file)
    while raw_headers := stream.head():
        headers = _parse_head(raw_headers)
        size = int(headers["content-length"])
        is_match = predicate(headers)
        if is_match and with_blocks:
            yield headers, stream.read(size + len(HEADER_TERMINATOR))[:size]
        else:
            stream.skip(size + len(HEADER_TERMINATOR))
            if is_match:
                yield headers, None


def _parse_head(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.strip("\r\n").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"Not the head of a WARC record: {raw_headers[:60]!r}")
    return headers


class _DecompressingReader:
    """Buffered file reader that decompresses gzip content on demand."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.buffer = bytearray()
        self.inflater = None
        self.is_compressed = file.read(2) == _GZIP_WITH_EXTRA[:2]
        self.file_size = file.seek(0, 2)
        self.member_end, self.uninflated = None, 0
        file.seek(0)

    def head(self) -> bytes:
        """Read up to and including the next blank line, or return empty bytes at EOF."""
        search_start = 0
        while (end := self.buffer.find(HEADER_TERMINATOR, search_start)) < 0:
            search_start = max(len(self.buffer) - len(HEADER_TERMINATOR), 0)
            if search_start > _LONGEST_HEAD or not self._fill(_HEAD_STEP):
                if self.buffer.strip():
                    raise ValueError("The head of a record does not end.")
                return b""
        return self.read(end + len(HEADER_TERMINATOR))

    def read(self, size: int) -> bytes:
        while len(self.buffer) < size:
            self._fill_within_record(size)
        content = bytes(self.buffer[:size])
        del self.buffer[:size]
        return content

    def skip(self, size: int) -> None:
        remaining = size - len(self.buffer)
        if remaining > 0 and not self.is_compressed:
            return self._jump(self.file.tell() + remaining)
        if remaining > 0 and self.member_end and remaining == self.uninflated:
            return self._jump(self.member_end)
        while len(self.buffer) < size:
            size -= len(self.buffer)
            self.buffer.clear()
            self._fill_within_record(size)
        del self.buffer[:size]

    def _jump(self, position: int) -> None:
        if position > self.file_size:
            raise ValueError("The file ends within a record.")
        self.file.seek(position)
        self.buffer, self.inflater = bytearray(), None

    def _fill_within_record(self, size: int) -> None:
        if not self._fill(min(size + _HEAD_STEP, _BLOCK_STEP)):
            raise ValueError("The file ends within a record.")

    def _fill(self, chunk_size: int) -> bool:
        start = self.file.tell()
        chunk = self.file.read(chunk_size)
        if not chunk or not self.is_compressed:
            self.buffer += chunk
            return bool(chunk)
        if self.inflater is None:
            self.inflater, self.member_end = (
                zlib.decompressobj(16 + zlib.MAX_WBITS),
                None,
            )
            magic, field, member_size, raw_size = struct.unpack_from(
                _GZIP_HEADER_FORMAT, chunk.ljust(chunk_size)
            )
            if (magic, field) == (_GZIP_WITH_EXTRA, _SIZES_FIELD):
                self.member_end, self.uninflated = start + member_size, raw_size
        try:
            content = self.inflater.decompress(chunk)
        except zlib.error as error:
            raise ValueError(f"Damaged gzip data near byte {start}.") from error
        self.buffer += content
        self.uninflated -= len(content)
        if self.inflater.eof:
            self.file.seek(-len(self.inflater.unused_data), 1)
            self.inflater = None
        return True
