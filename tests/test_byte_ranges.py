"""Check that reading a file in byte ranges returns each line exactly once. The corrupt files are synthetic."""

import bz2
import random
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordkin.sources import byte_ranges
from wordkin.sources.byte_ranges import CorruptFileError, read_lines_in_range

TEXT = bytes(random.Random(0).choices(b"abcdefghijklmnopqrstuvwxyz   \r\n", k=450_000))
COMPRESSED = bz2.compress(TEXT, 1)
# The 48-bit bzip2 magic numbers for start of block and end of stream.
BLOCK_MARK = f"{0x314159265359:048b}"
END_MARK = f"{0x177245385090:048b}"


def read_lines(content: bytes, compressed: bool, range_bytes: int) -> list[bytes]:
    starts = range(0, max(len(content), 1), range_bytes)
    chunks = [
        chunk
        for start in starts
        for chunk in read_lines_in_range(
            pa.BufferReader(content), compressed, start, start + range_bytes
        )
    ]
    return [line for chunk in chunks for line in chunk.splitlines()]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.text("ab\r\n", max_size=30),
    st.integers(1, 12),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_uncompressed_ranges_return_each_line_once(
    text, range_bytes, read_bytes, run_bytes
):
    with patch.multiple(byte_ranges, READ_BYTES=read_bytes, RUN_BYTES=run_bytes):
        assert (
            read_lines(text.encode(), False, range_bytes) == text.encode().splitlines()
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab\r\n", max_size=6), min_size=1, max_size=6), st.integers(1, 120)
)
def test_reads_concatenated_streams_with_any_buffer_and_range_size(parts, n_bytes):
    compressed = b"".join(bz2.compress(part.encode()) for part in parts)
    with patch.object(byte_ranges, "READ_BYTES", n_bytes):
        assert (
            read_lines(compressed, True, n_bytes)
            == "".join(parts).encode().splitlines()
        )


@pytest.mark.parametrize("range_bytes", [30_000, 100_000, len(COMPRESSED)])
def test_reads_blocks_that_are_not_byte_aligned(range_bytes):
    assert read_lines(COMPRESSED, True, range_bytes) == TEXT.splitlines()


def test_streams_archive_in_bounded_memory():
    compressed = bz2.compress(b"0123456789abcde\n" * (1 << 16), 1) * 64
    tracemalloc.start()
    n_bytes = sum(
        map(len, read_lines_in_range(pa.BufferReader(compressed), True, 0, 1))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == 64 << 20 and peak < 16 << 20


def _drop_second_block() -> bytes:
    """Remove the second block. The remaining blocks are valid, so only the stream checksum reveals the loss."""
    bits = f"{int.from_bytes(COMPRESSED, 'big'):0{8 * len(COMPRESSED)}b}"
    header, first, _, *rest = bits.split(BLOCK_MARK)
    output_bits = BLOCK_MARK.join([header, first, *rest])
    output_bits = output_bits[: output_bits.rindex(END_MARK) + 80]
    return (int(output_bits, 2) << -len(output_bits) % 8).to_bytes(
        (len(output_bits) + 7) // 8, "big"
    )


def _flip_bit(offset: int) -> bytes:
    return (
        COMPRESSED[:offset]
        + bytes([COMPRESSED[offset] ^ 16])
        + COMPRESSED[offset + 1 :]
    )


CORRUPT_INPUTS = {
    "empty": b"",
    "plain text": TEXT,
    "cut in a block": COMPRESSED[:150_000],
    "cut in the trailer": COMPRESSED[:-2],
    "no header": COMPRESSED[4:],
    "bad first mark": _flip_bit(6),
    "bad first block": _flip_bit(500),
    "bad middle block": _flip_bit(140_000),
    "bad last block": _flip_bit(len(COMPRESSED) - 500),
    "one block removed": _drop_second_block(),
    "bad stream checksum": _flip_bit(len(COMPRESSED) - 3),
    "junk at the end": COMPRESSED + b"junk",
    "junk between streams": COMPRESSED + b"junk" + COMPRESSED,
    "second stream cut": COMPRESSED + COMPRESSED[:3],
}


@pytest.mark.parametrize("range_bytes", [1_000, 100_000, 10_000_000])
@pytest.mark.parametrize("fault", CORRUPT_INPUTS)
def test_detects_corruption_at_any_position(fault, range_bytes):
    with pytest.raises(CorruptFileError):
        read_lines(CORRUPT_INPUTS[fault], True, range_bytes)
