"""Read a bz2-compressed shard inside a Spark task. Corrupt shards yield no rows and do not fail the task.

Python only decompresses the data into line-aligned blocks. Spark then splits the blocks into lines.
"""

from __future__ import annotations

import bz2
import codecs
from collections.abc import Iterable, Iterator
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_SUFFIX = ".bz2"
BLOCK_SCHEMA = "first_line_no BIGINT, block STRING"

_CHUNK_BYTES = 1 << 20
_DECODE_CHUNK_BYTES = 8 << 10
_BUFFERED_SHARD_BYTES = 64 << 20


class _CorruptShardError(ValueError):
    """Raised when a shard cannot be fully decompressed."""


def read_shard_blocks(
    shard: BinaryIO, buffer_bytes: int = _BUFFERED_SHARD_BYTES
) -> Iterator[tuple[int, str]]:
    """Yield ``(first_line_no, block)`` for each block of ``\\n``-joined lines, or nothing if the shard is corrupt.

    Corruption can only be ruled out at the end, so output is buffered until then, spilling to a local temporary
    file unless it is small. A shard that decompresses to more than ``buffer_bytes`` is decompressed a second time
    instead. This keeps task memory independent of shard size and bounds disk usage.
    """
    with SpooledTemporaryFile(_CHUNK_BYTES) as buffer:
        chunk_sizes, total_bytes = [], 0
        try:
            for chunk in _decompress(shard):
                total_bytes += len(chunk)
                if total_bytes <= buffer_bytes:
                    chunk_sizes.append(buffer.write(chunk))
        except _CorruptShardError:
            return
        buffer.seek(0)
        shard.seek(0)
        yield from _iter_line_blocks(
            map(buffer.read, chunk_sizes)
            if total_bytes <= buffer_bytes
            else _decompress(shard)
        )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per line, replacing the ``BLOCK_SCHEMA`` columns with ``line_no`` and ``line``."""
    lines = blocks.select(
        "*", F.posexplode(F.split("block", "\n")).alias("place", "line")
    )
    return lines.selectExpr(
        "* EXCEPT (first_line_no, block, place, line)",
        "first_line_no + place AS line_no",
        "line",
    )


def is_corrupt(shard: BinaryIO) -> bool:
    """Return ``True`` if the shard cannot be fully decompressed."""
    try:
        for _ in _decompress(shard):
            pass
    except _CorruptShardError:
        return True
    return False


def _iter_line_blocks(chunks: Iterable[bytes]) -> Iterator[tuple[int, str]]:
    line_no, partial_line = 1, []
    for chunk in chunks:
        head, newline, tail = chunk.rpartition(b"\n")
        if newline:
            block = b"".join([*partial_line, head, newline]).replace(b"\r\n", b"\n")
            yield line_no, _decode(block[:-1])
            line_no = line_no + block.count(b"\n")
            partial_line = []
        partial_line.append(tail)
    if last_line := b"".join(partial_line):
        yield line_no, _decode(last_line)


def _decode(data: bytes) -> str:
    """Decode UTF-8 incrementally in small chunks.

    Python resizes the output string while decoding. Decoding whole blocks fragments the heap, which can waste
    hundreds of megabytes in a long-running worker.
    """
    chunks = (
        data[start : start + _DECODE_CHUNK_BYTES]
        for start in range(0, len(data), _DECODE_CHUNK_BYTES)
    )
    return "".join(codecs.iterdecode(chunks, "utf-8", "replace"))


def _decompress(shard: BinaryIO) -> Iterator[bytes]:
    """Decompress concatenated bz2 streams into chunks of bounded size.

    Storage I/O errors are not treated as corruption: they fail the task so that Spark retries it.
    """
    compressed = shard.read(_CHUNK_BYTES)
    while compressed:
        decompressor = bz2.BZ2Decompressor()
        while not decompressor.eof:
            if (
                decompressor.needs_input
                and not compressed
                and not (compressed := shard.read(_CHUNK_BYTES))
            ):
                raise _CorruptShardError("the shard ends within a stream")
            try:
                decompressed = decompressor.decompress(compressed, _CHUNK_BYTES)
            except OSError as error:
                raise _CorruptShardError(str(error)) from error
            compressed = b""
            yield decompressed
        compressed = decompressor.unused_data or shard.read(_CHUNK_BYTES)
