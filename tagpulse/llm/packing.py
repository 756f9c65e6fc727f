"""Rows that carry many values: documents cut into chunks, strings and integers packed into binary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def pack_integers(values: np.ndarray, width: int = 4) -> bytes:
    """Unsigned integers of ``width`` bytes, compressed byte plane by byte plane (the high bytes are mostly zero)."""
    planes = np.ascontiguousarray(values, dtype=f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack_integers(packed: bytes, width: int = 4) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = pa.decompress(packed[8:], decompressed_size=width * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, n).T).view(f"<u{width}").ravel()


def pack_strings(values: list[bytes]) -> bytes:
    """The lengths, then all the bytes."""
    lengths = pack_integers(np.fromiter(map(len, values), np.uint32, len(values)))
    joined = b"".join(values)
    return (len(lengths).to_bytes(8, "little") + lengths + len(joined).to_bytes(8, "little")
            + pa.compress(joined, codec="zstd", asbytes=True))


def unpack_strings(packed: bytes) -> list[bytes]:
    middle = 8 + int.from_bytes(packed[:8], "little")
    ends = np.cumsum(unpack_integers(packed[8:middle]), dtype=np.int64).tolist()
    joined = pa.decompress(packed[middle + 8:], decompressed_size=int.from_bytes(packed[middle:middle + 8], "little"),
                           codec="zstd", asbytes=True)
    return [joined[start:end] for start, end in zip([0, *ends], ends)]


def text_chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of consecutive rows, ``limit`` characters at a time; a longer text is a chunk of its own."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py() or ""
            if size and size + len(text) > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key.as_py())
            texts.append(text)
            size += len(text)
    if ids:
        yield ids, texts
