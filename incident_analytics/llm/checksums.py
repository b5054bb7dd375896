"""CRC-32 of many byte spans at once, and of spans joined to longer ones.

The CRC of two joined parts follows from those of the parts: the first is moved on by
the length of the second, and both are combined by exclusive or.  So the checksums of
runs of words come from the checksums of the words, without reading any byte twice.
"""

from __future__ import annotations

import zlib

import numpy as np

_LONG = 64


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_BYTES = _byte_table()


def _lookup(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """``crc`` moved on by ``tables``: for each of its four bytes, that byte's share."""
    parts = crc.astype("<u4").view(np.uint8).reshape(-1, 4)
    return tables[0][parts[:, 0]] ^ tables[1][parts[:, 1]] ^ tables[2][parts[:, 2]] ^ tables[3][parts[:, 3]]


def _moves() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables to move a CRC on by 0 to 63 bytes, and by 64, 128, 256... bytes."""
    current = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    short = np.zeros((_LONG, 4, 256), np.uint32)
    for size in range(_LONG):
        short[size] = current
        current = _BYTES[current & 255] ^ (current >> np.uint32(8))
    long = [current]
    for _ in range(30):
        long.append(_lookup(long[-1], long[-1].ravel()).reshape(4, 256))
    return short, long


_SHORT, _DOUBLED = _moves()
_FLAT = _SHORT.ravel()


def moved(crc: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC moved on by ``sizes`` bytes, ready to be combined with what follows."""
    parts = crc.astype("<u4").view(np.uint8).reshape(-1, 4)
    at = (sizes & (_LONG - 1)) << 10
    out = _FLAT[at + parts[:, 0]]
    for k in range(1, 4):
        out ^= _FLAT[at + (k << 8) + parts[:, k]]
    rest = sizes >> 6
    for tables in _DOUBLED:
        if not rest.any():
            break
        odd = np.flatnonzero(rest & 1)
        out[odd] = _lookup(tables, out[odd])
        rest = rest >> 1
    return out


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of the bytes ``data``."""
    sizes = ends - starts
    out = np.full(len(sizes), 0xFFFFFFFF, np.uint32)
    todo = np.flatnonzero(sizes <= _LONG)
    for done in range(_LONG):
        todo = todo[sizes[todo] > done]
        if not len(todo):
            break
        crc = out[todo]
        out[todo] = _BYTES[(crc & 255) ^ data[starts[todo] + done]] ^ (crc >> np.uint32(8))
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(sizes > _LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    return out
