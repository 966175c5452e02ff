"""Serialize and parse WARC records (ISO 28500), with recovery from corrupt data."""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_START_BYTES = len(b"WARC/1.1\r\n")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_FETCH_BYTES = 4 << 20
_MARK_BYTES = 1 << 20
_MAX_MARKS = 512
_RECENT_MARKS = 16
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")


class WarcRecord(NamedTuple):
    """A validated record and its byte range in the file."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(BLANK_LINE)[2]
        return self.block


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation error in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation; the message gives the reason."""


class ReadAheadFile:
    """A buffered reader that fetches megabytes at a time, as each remote read costs a request."""

    def __init__(self, file: "pa.NativeFile | _LargeMember"):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._held = b""

    def size(self) -> int:
        return self._size

    def read_at(self, num_bytes: int, start: int) -> bytes:
        stop = min(start + num_bytes, self._size)
        if start < self._start or stop > self._start + len(self._held):
            if num_bytes < _READ_BYTES:
                # Small reads, such as checking a record terminator, must not evict the buffer.
                return self._file.read_at(num_bytes, start)
            self._start, self._held = start, self._file.read_at(
                max(num_bytes, _FETCH_BYTES), start
            )
        return self._held[start - self._start : stop - self._start]


Source = pa.NativeFile | ReadAheadFile


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in uppercase base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one uncompressed record, omitting headers whose value is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE + block + BLANK_LINE


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a single gzip member with deterministic output."""
    return zlib.compress(content, level=4, wbits=_GZIP_WINDOW)


def _read_bytes(source: Source, start: int, num_bytes: int) -> bytes:
    return source.read_at(num_bytes, start) if start < source.size() else b""


def _iter_inflated_chunks(
    source: Source, position: int, inflater
) -> Iterator[tuple[bytes, int]]:
    """Decompress the rest of a gzip member, yielding each chunk and its end position in the file.

    zlib verifies the member's CRC.
    """
    while not inflater.eof:
        if not (compressed := _read_bytes(source, position, _READ_BYTES)):
            raise _CorruptRecordError("truncated gzip member")
        try:
            chunk = inflater.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        position += len(compressed) - len(inflater.unused_data)
        yield chunk, position


class _StreamingGzipMember:
    """A random-access reader for a gzip member of any size that decompresses on demand.

    An initial pass validates the member and saves checkpoints to resume from: the uncompressed
    offset, the file position and the inflater state. Checkpoint spacing grows with member size.
    """

    def __init__(self, source: Source, start: int):
        inflater = zlib.decompressobj(_GZIP_WINDOW)
        spacing = _MARK_BYTES
        self._source, self._size = source, 0
        self._marks = [(0, start, inflater.copy())]
        self._recent = deque(maxlen=_RECENT_MARKS)
        for chunk, position in _iter_inflated_chunks(source, start, inflater):
            self._size = self._size + len(chunk)
            self.end = position
            if self._size >= self._marks[-1][0] + spacing:
                self._marks.append((self._size, position, inflater.copy()))
            if len(self._marks) > _MAX_MARKS:
                self._marks = self._marks[::2]
                spacing = 2 * spacing

    def size(self) -> int:
        return self._size

    def read_at(self, num_bytes: int, start: int) -> bytes:
        candidates = (
            checkpoint
            for checkpoint in chain(self._marks, self._recent)
            if checkpoint[0] <= start
        )
        offset, resume_position, state = max(
            candidates, key=lambda checkpoint: checkpoint[0]
        )
        inflater = state.copy()
        checkpoint_offset = offset
        parts = []
        for chunk, position in _iter_inflated_chunks(
            self._source, resume_position, inflater
        ):
            parts.append(chunk[max(start - offset, 0) : start + num_bytes - offset])
            if (offset := offset + len(chunk)) >= start + num_bytes:
                break
            if offset >= checkpoint_offset + _MARK_BYTES:
                self._recent.append(
                    (checkpoint_offset := offset, position, inflater.copy())
                )
        return b"".join(parts)


def _inflate(source: Source, start: int, max_bytes: int) -> tuple[Source, int]:
    """Return a reader for the gzip member at ``start`` and the member's end position.

    Decompressed content larger than ``max_bytes`` is streamed rather than held in memory.
    """
    content, end = bytearray(), start
    for chunk, end in _iter_inflated_chunks(
        source, start, zlib.decompressobj(_GZIP_WINDOW)
    ):
        content += chunk
        if len(content) > max_bytes:
            member = _StreamingGzipMember(source, start)
            return ReadAheadFile(member), member.end
    return pa.BufferReader(bytes(content)), end


def _read_header_block(source: Source, start: int, max_bytes: int) -> bytes:
    read_size = _READ_BYTES
    while True:
        header_block, terminator, _ = _read_bytes(source, start, read_size).partition(
            BLANK_LINE
        )
        if not _VERSION_LINE.match(header_block):
            raise _CorruptRecordError("no version line")
        if terminator:
            return header_block
        if len(header_block) < read_size or read_size > max_bytes:
            raise _CorruptRecordError("truncated header")
        read_size *= 4


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header_block.decode(errors="replace"))
    fields = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    names = [name.strip().lower() for name, _, _ in fields]
    # A truncated header runs into the next record's header, which duplicates required fields.
    if not all(colon for _, colon, _ in fields) or {
        *map(names.count, _REQUIRED_FIELDS)
    } != {1}:
        raise _CorruptRecordError("malformed header")
    return {name: value.strip() for name, (_, _, value) in zip(names, fields)}


def _verify_digest(expected_digest: str | None, content: bytes, label: str) -> None:
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if value.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"{label} digest mismatch")


def _read_record(source: Source, start: int, max_bytes: int) -> WarcRecord:
    header_block = _read_header_block(source, start, max_bytes)
    headers = _parse_headers(header_block)
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed header")
    length = int(headers["content-length"])
    block_start = start + len(header_block) + len(BLANK_LINE)
    if _read_bytes(source, block_start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("wrong content length")
    if length > max_bytes:
        raise _CorruptRecordError("record too large")
    block = _read_bytes(source, block_start, length)
    record = WarcRecord(start, block_start + length + len(BLANK_LINE), headers, block)
    if "warc-block-digest" in headers:
        _verify_digest(headers["warc-block-digest"], block, "block")
    elif headers["warc-type"] != "revisit":
        _verify_digest(headers.get("warc-payload-digest"), record.payload, "payload")
    return record


def _find_next_record_start(source: Source, position: int) -> int:
    """Return the position of the next gzip magic or version line, or the file size if none."""
    while chunk := _read_bytes(source, position, _READ_BYTES + _START_BYTES):
        if match := _RECORD_START_PATTERN.search(chunk):
            return position + match.start()
        position += _READ_BYTES
    return source.size()


def recover_records(
    source: Source, max_bytes: int, inflate: bool = True
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt byte ranges of a plain or gzipped archive.

    After a validation failure, the scan tries each subsequent gzip magic or version line until it
    finds a valid record. Items inside a gzip member are reported with the member's byte range.
    """
    position, corrupt_range = 0, None
    while position < source.size():
        try:
            if (
                inflate
                and _read_bytes(source, position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
            ):
                content, end = _inflate(source, position, max_bytes)
                member_items = recover_records(content, max_bytes, inflate=False)
                # Corrupt ranges are never consecutive, so two items suffice to detect a record.
                first_items = list(islice(member_items, 2))
                if not any(isinstance(item, WarcRecord) for item in first_items):
                    if content.size() > max_bytes:
                        raise _CorruptRecordError("record too large")
                    raise _CorruptRecordError(
                        first_items[0].reason if first_items else "empty gzip member"
                    )
                items = chain(first_items, member_items)
            else:
                record = _read_record(source, position, max_bytes)
                items, end = [record], record.end
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(
                position, source.size(), str(error)
            )
            position = _find_next_record_start(source, position + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=position)
        yield from (item._replace(start=position, end=end) for item in items)
        position, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range
