"""Locate the members of a ZIP file by reading only its central directory, following the PKWARE APPNOTE spec."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa


@dataclass(frozen=True)
class _Structure:
    """A fixed-size ZIP structure, defined by its signature and the `struct` format of the fields that are used."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ArchiveError(f"expected the ZIP structure {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(read_range(file, offset, self.size))


END_RECORD = _Structure(b"PK\x05\x06", "<12xIIH")
ZIP64_LOCATOR = _Structure(b"PK\x06\x07", "<8xQ4x")
ZIP64_END_RECORD = _Structure(b"PK\x06\x06", "<40xQQ")
CENTRAL_HEADER = _Structure(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = _Structure(b"PK\x03\x04", "<26xHH")

ZIP64_EXTRA, IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8
RAW_DEFLATE, GZIP = -15, 31
CHUNK_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when a package or record is corrupt, or is stored in a format that cannot be read in place."""


@dataclass(frozen=True)
class ZipMember:
    """A ZIP entry, with its compression method, compressed size and local header offset."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. The local extra field may differ from the central directory's."""
        name_length, extra_length = LOCAL_HEADER.read(file, self.header_offset)
        return self.header_offset + LOCAL_HEADER.size + name_length + extra_length

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} uses the unsupported compression method {self.method}"
            )
        start = self.data_offset(file)
        end = start + self.stored_bytes
        raw_chunks = (
            read_range(file, pos, min(CHUNK_BYTES, end - pos))
            for pos in range(start, end, CHUNK_BYTES)
        )
        return (
            decompress_chunks(raw_chunks, RAW_DEFLATE)
            if self.method == DEFLATED
            else raw_chunks
        )


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly `length` bytes starting at `offset`."""
    if offset < 0 or offset + length > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a single stream or several concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    while pos < size:
        fields = CENTRAL_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = fields
        name_pos = pos + CENTRAL_HEADER.size
        extra_pos = name_pos + name_length
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, compressed_size, header_offset),
            directory[extra_pos : extra_pos + extra_length],
        )
        yield ZipMember(name, method, compressed_size, header_offset)
        pos = extra_pos + extra_length + comment_length


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    tail_length = min(
        file.size(), ZIP64_LOCATOR.size + END_RECORD.size + MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_length, tail_length)
    # The archive comment may contain the signature; the real end record is the one whose comment ends at EOF.
    pos = max(tail_length - END_RECORD.size + len(END_RECORD.signature), 0)
    while (pos := tail.rfind(END_RECORD.signature, 0, pos)) >= 0:
        size, offset, comment_length = END_RECORD.unpack(tail, pos)
        if pos + END_RECORD.size + comment_length == tail_length:
            locator_pos = pos - ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                ZIP64_LOCATOR.signature, locator_pos
            ):
                return ZIP64_END_RECORD.read(
                    file, *ZIP64_LOCATOR.unpack(tail, locator_pos)
                )
            return size, offset
    raise ArchiveError("the file has no ZIP directory")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values from the ZIP64 extra field, which stores only the values that overflowed."""
    zip64_values = []
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, 4))
        extra = extra[4 + length :]
    if values.count(IN_ZIP64_EXTRA) > len(zip64_values):
        raise ArchiveError("a ZIP64 size or offset is missing")
    return [
        zip64_values.pop(0) if value == IN_ZIP64_EXTRA else value for value in values
    ]
