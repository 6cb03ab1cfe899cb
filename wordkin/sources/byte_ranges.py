"""Task-level readers for a byte range of an uncompressed file or for a whole bzip2 file.

Spark's text source is unsuitable for an import that must account for every byte: it skips file names that
start with `_` or `.`, strips byte order marks, and either fails on a corrupt archive or silently
truncates it.
"""

from __future__ import annotations

import bz2
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.fs

from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

READ_BYTES = 4 << 20
RUN_BYTES = 64 << 10

Blocks = Iterator[tuple[int, bytes]]


class CorruptFileError(Exception):
    """Raised when a bzip2 file is truncated or invalid."""


def resolve_arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path that a task can use."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _read_uncompressed_blocks(file: pa.NativeFile, start: int, end: int) -> Blocks:
    for offset in chain(
        range(start, end, READ_BYTES), range(end, file.size(), READ_BYTES)
    ):
        yield offset, file.read_at(
            min(READ_BYTES, (end if offset < end else file.size()) - offset), offset
        )


def _read_bzip2_blocks(file: pa.NativeFile) -> Blocks:
    """Decompress concatenated bzip2 streams, `READ_BYTES` at a time. The decompressor verifies every checksum."""
    compressed_blocks = (
        data for _, data in _read_uncompressed_blocks(file, 0, file.size())
    )
    pending = b""
    while True:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if decompressor.needs_input and not (
                pending := pending or next(compressed_blocks, b"")
            ):
                raise CorruptFileError
            try:
                data, pending = decompressor.decompress(pending, READ_BYTES), b""
            except OSError as error:
                raise CorruptFileError from error
            yield 0, data
        if not (pending := decompressor.unused_data or next(compressed_blocks, b"")):
            return


def _read_blocks(file: pa.NativeFile, compressed: bool, start: int, end: int) -> Blocks:
    """Return `(offset, data)` blocks from `start` to the end of the file.

    Detecting truncation requires decompressing the whole archive, so all of its content is assigned to offset 0.
    """
    if not compressed:
        return _read_uncompressed_blocks(file, start, min(end, file.size()))
    return _read_bzip2_blocks(file) if start == 0 else iter(())


def _pieces(blocks: Blocks) -> Blocks:
    """Split blocks into chunks of at most `RUN_BYTES`, normalizing CRLF and CR to LF."""
    chunks = (
        (offset, data[pos : pos + RUN_BYTES])
        for offset, data in blocks
        for pos in range(0, len(data), RUN_BYTES)
    )
    for (offset, data), (_, next_data) in pairwise(chain(chunks, [(0, b"")])):
        if next_data.startswith(b"\n"):
            data = data.removesuffix(b"\r")
        yield offset, data.replace(b"\r\n", b"\n").replace(b"\r", b"\n")


def read_lines_in_range(
    file: pa.NativeFile, compressed: bool, start: int, end: int
) -> Iterator[bytes]:
    """Yield the LF-terminated lines of a byte range in chunks of about `RUN_BYTES`.

    Every range but the first skips through its first newline, since the previous range reads that line.
    It then reads through the first newline past its own end. Raises `CorruptFileError` for a corrupt archive.
    """
    buffer = bytearray()
    skipping_first_line = start > 0
    for offset, data in _pieces(_read_blocks(file, compressed, start, end)):
        first_line, newline, rest = data.partition(b"\n")
        if offset >= end:
            buffer += first_line + newline
            if skipping_first_line or newline:
                break
        elif skipping_first_line:
            buffer += rest
            skipping_first_line = not newline
        else:
            buffer += data
            if newline and len(buffer) >= RUN_BYTES:
                complete_lines, _, buffer = buffer.rpartition(b"\n")
                yield bytes(complete_lines + newline)
    if buffer and not skipping_first_line:
        yield bytes(buffer)
