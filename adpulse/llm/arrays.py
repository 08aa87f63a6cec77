"""Number arrays as compressed bytes, to store many numbers in one row."""

from __future__ import annotations

import zlib

import numpy as np


def pack(values: np.ndarray) -> bytes:
    return zlib.compress(values.tobytes(), 1)


def unpack(data: bytes, kind: str = "i4") -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), kind)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending 32-bit numbers, of which only the differences are kept."""
    return pack(np.diff(values, prepend=0).astype(np.int32))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.int32)
