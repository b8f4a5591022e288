"""Bounds-checked reads from binary file content."""

from __future__ import annotations

import struct

import numpy as np


class UnreadableFileError(Exception):
    """Raised when a file can't be loaded. The message is used as the quarantine reason."""


def take(content: bytes, offset: int, size: int) -> memoryview:
    if size < 0 or offset + size > len(content):
        raise UnreadableFileError("cut_short")
    return memoryview(content)[offset : offset + size]


def unpack(fmt: str, content: bytes, offset: int) -> tuple:
    return struct.unpack(fmt, take(content, offset, struct.calcsize(fmt)))


def numbers(dtype: str, content: bytes, offset: int, count: int) -> np.ndarray:
    return np.frombuffer(take(content, offset, count * np.dtype(dtype).itemsize), dtype)
