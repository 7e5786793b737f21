"""Serialize and parse individual WARC (ISO 28500) records, uncompressed or as one gzip member per record."""

import io
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_STEP_BYTES = 2**14


class CorruptRecordError(ValueError):
    """Raised when no complete, valid record starts at the offset being read."""


class RecordTooLargeError(ValueError):
    """Raised when a valid record's block exceeds ``max_block_bytes``."""


class WarcRecord(NamedTuple):
    """A parsed record: its header fields, keyed by lower-case name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the HTTP message body as stored, or the whole block for non-HTTP content."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def serialize(fields: Mapping[str, str], block: bytes, gzip_level: int | None) -> bytes:
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_WINDOW)
    )


def read(
    file: BinaryIO, is_gzip: bool, max_block_bytes: int | None = None
) -> WarcRecord:
    """Read and validate the record at the current position, leaving the file positioned at the next record.

    If ``max_block_bytes`` is None, the block is skipped instead of loaded, so it may be of any size.
    """
    source = (
        io.BufferedReader(_GzipMemberReader(file), _STEP_BYTES) if is_gzip else file
    )
    fields = _header(source)
    if not (
        (length := fields.get("content-length", "")).isdecimal() and len(length) < 20
    ):
        raise CorruptRecordError("no usable Content-Length")
    should_read_block = max_block_bytes is not None and int(length) <= max_block_bytes
    block = (
        source.read(int(length))
        if should_read_block
        else _skip_bytes(source, int(length))
    )
    if source.read(len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptRecordError("the block does not end where its length says")
    if is_gzip and source.read(1):
        raise CorruptRecordError("a gzip member holds more than one record")
    if max_block_bytes is not None and not should_read_block:
        raise RecordTooLargeError(
            f"record {fields.get('warc-record-id')} has {length} bytes; raise max_block_bytes"
        )
    return WarcRecord(fields, block)


def _header(source: BinaryIO) -> dict[str, str]:
    if source.readline(len(MAGIC) + 3) not in (MAGIC + b"0\r\n", MAGIC + b"1\r\n"):
        raise CorruptRecordError("no version line")
    lines_by_field, name = {}, None
    while (line := source.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            lines_by_field[name].append(line.strip())
        elif ":" in line:
            name, _, value = line.partition(":")
            lines_by_field[name := name.strip().lower()] = [value.strip()]
        else:
            raise CorruptRecordError("a broken header")
    return {name: " ".join(values).lstrip() for name, values in lines_by_field.items()}


def _skip_bytes(source: BinaryIO, length: int) -> bytes:
    if source.seekable() and length > _STEP_BYTES:
        source.seek(min(source.tell() + length, source.seek(0, io.SEEK_END)))
    else:
        while length and (chunk := source.read(min(length, _STEP_BYTES))):
            length -= len(chunk)
    return b""


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at the file's current position.

    Once the member is fully read, the underlying file is positioned at the next member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not (data or self._inflater.eof):
            if not (
                chunk := self._inflater.unconsumed_tail or self._file.read(_STEP_BYTES)
            ):
                raise CorruptRecordError("a gzip member does not end")
            try:
                data = self._inflater.decompress(chunk, len(buffer))
            except zlib.error as error:
                raise CorruptRecordError(f"a broken gzip member: {error}") from error
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)
