"""Extraction of ZIP archives of any size, the only step with no built-in Spark support.

Python workers stream each archive's CSV member and emit blocks of complete lines, which are then split and
parsed in the JVM.
"""

import hashlib
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import IO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NOT_UTF8 = "the file is not UTF-8"
NO_HEADER = "the file has no header line"

BLOCK_BYTES = 1 << 20
BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "error": pa.string(),
        "digest": pa.string(),
        "header": pa.string(),
        "block_number": pa.int32(),
        "block": pa.string(),
    }
)

_READ_AHEAD_BYTES = 8 << 20
# Maximum number of blocks a task buffers until the archive's checksum is verified.
_HELD_BLOCKS = 128
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_EMPTY_LINES = re.compile(rb"(?:\r?(?:\n|\Z))*")
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class BlockRow(NamedTuple):
    """A row of `BLOCK_SCHEMA`."""

    path: str
    error: str | None = None
    digest: str | None = None
    header: bytes | None = None
    block_number: int = 0
    block: bytes = b""


class StorageError(Exception):
    """Raised when a storage read fails. This does not imply corruption, so the task fails and Spark retries it."""


class _StoredFile(io.RawIOBase):
    """File wrapper that raises `StorageError` on read failures to distinguish them from archive corruption."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a place before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def unpack_archives(
    batches: Iterable[pa.RecordBatch],
    *,
    check_first: bool = True,
    with_digest: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Extract archives from batches of (path, content or location) into size-bounded `BLOCK_SCHEMA` batches.

    Every archive yields at least one row. Its checksum is only verified at the end, so an `error` row may follow
    blocks from the same archive, unless `check_first` is set to validate the archive before emitting any blocks.
    """
    rows: list[BlockRow] = []
    buffered_bytes = 0
    for batch in batches:
        for path, source in zip(*batch.columns):
            for row in _read_archive_rows(
                path.as_py(), source.as_py(), check_first, with_digest
            ):
                rows.append(row)
                buffered_bytes += (
                    len(row.path) + len(row.header or b"") + len(row.block)
                )
                if buffered_bytes >= BLOCK_BYTES:
                    yield _to_record_batch(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def digest_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a SHA-256 `digest` row per plain file, given its path and location. Spark cannot hash incrementally."""
    for batch in batches:
        for path, location in zip(*batch.columns):
            with _open_source(location.as_py()) as file:
                yield _to_record_batch(
                    [
                        BlockRow(
                            path.as_py(),
                            digest=hashlib.file_digest(file, "sha256").hexdigest(),
                        )
                    ]
                )


def _to_record_batch(rows: list[BlockRow]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row._asdict() for row in rows], BLOCK_SCHEMA)


def _open_source(source: bytes | str | None) -> IO[bytes]:
    """Open file content or a location as a binary stream, mapping Hadoop's S3 schemes to PyArrow's `s3`."""
    if not isinstance(source, str):
        return io.BytesIO(source)
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", source), safe="/:@")
    )
    return io.BufferedReader(
        _StoredFile(file_system.open_input_file(path)), _READ_AHEAD_BYTES
    )


def _read_archive_rows(
    path: str, source: bytes | str | None, check_first: bool, with_digest: bool
) -> Iterator[BlockRow]:
    with _open_source(source) as file:
        try:
            yield from _csv_blocks_to_rows(
                path,
                _read_validated_blocks(file) if check_first else _sheet_blocks(file),
                with_digest,
            )
        except UnicodeDecodeError:
            yield BlockRow(path, NOT_UTF8)
        except _DAMAGE as error:
            yield BlockRow(path, f"{type(error).__name__}: {error}")


def _csv_blocks_to_rows(
    path: str, blocks: Iterator[bytes], with_digest: bool
) -> Iterator[BlockRow]:
    header, hasher = b"", hashlib.sha256()
    for block_number, block in enumerate(blocks):
        if with_digest:
            hasher.update(block)
        if not header:
            text = block.removeprefix(_BYTE_ORDER_MARK) if block_number == 0 else block
            header, _, block = text[_EMPTY_LINES.match(text).end() :].partition(b"\n")
        if header:
            yield BlockRow(
                path,
                header=header.removesuffix(b"\r"),
                block_number=block_number,
                block=block,
            )
    if not header:
        yield BlockRow(path, NO_HEADER)
    elif with_digest:
        yield BlockRow(path, digest=hasher.hexdigest())


def _read_validated_blocks(file: IO[bytes]) -> Iterator[bytes]:
    """Validate the whole CSV member, then return its blocks. It is decompressed again only if too large to buffer."""
    blocks = _sheet_blocks(file)
    buffered_blocks = list(islice(blocks, _HELD_BLOCKS))
    overflow = deque(blocks, maxlen=1)
    return _sheet_blocks(file) if overflow else iter(buffered_blocks)


def _sheet_blocks(file: IO[bytes]) -> Iterator[bytes]:
    """Yield UTF-8-validated blocks of the archive's single CSV member, ignoring folders, hidden and non-CSV files."""
    archive = zipfile.ZipFile(file)
    csv_members = [
        member for member in archive.infolist() if _is_csv_member(member.filename)
    ]
    if len(csv_members) != 1:
        raise zipfile.BadZipFile(f"expected one CSV sheet, found {len(csv_members)}")
    with archive.open(csv_members[0]) as csv_file:
        while block := csv_file.read(BLOCK_BYTES):
            block += csv_file.readline()
            block.decode("utf-8")
            yield block


def _is_csv_member(member_name: str) -> bool:
    base_name = member_name.rpartition("/")[2]
    return base_name.endswith(".csv") and not base_name.startswith(".")
