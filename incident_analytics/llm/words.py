"""Words of whole text columns as numpy arrays.

The text jobs that run inside Arrow tasks share this module.  A text column
arrives as one UTF-8 byte buffer; words are runs of bytes of a given class, so
splitting, hashing and comparing them are array operations over the buffer and
never a Python loop over words.  Every byte of a character outside ASCII is
0x80 or more, so byte classes split UTF-8 text exactly as the same classes of
characters would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

#: Text bytes handled at once; a single longer text is handled whole.
SLICE_BYTES = 1 << 19

_LONG_WORD = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_codes = np.arange(256)
#: Everything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: ASCII digits and letters and every character outside ASCII.
ALPHANUMERIC = (
    ((_codes >= 0x30) & (_codes <= 0x39))
    | ((_codes >= 0x41) & (_codes <= 0x5A))
    | ((_codes >= 0x61) & (_codes <= 0x7A))
    | (_codes >= 0x80)
)
ASCII_LETTERS = ((_codes >= 0x41) & (_codes <= 0x5A)) | ((_codes >= 0x61) & (_codes <= 0x7A))
_LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
    padded = np.zeros((len(data) // 8 + 2 + _LONG_WORD // 8) * 8, np.uint8)
    padded[: len(data)] = data
    cells = padded.view("<u8")
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) * _STEP)
    todo = np.arange(len(sizes))
    for done in range(0, _LONG_WORD, 8):
        if done:
            todo = todo[sizes[todo] > done]
        if not len(todo):
            break
        at = starts[todo] + done
        shift = ((at & 7) << 3).astype(np.uint64)
        cell = at >> 3
        value = cells[cell] >> shift
        # Two shifts, because a shift by all 64 bits has no defined result.
        value |= (cells[cell + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        left = np.minimum(sizes[todo] - done, 8).astype(np.uint64)
        value &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - (left << np.uint64(3)))
        out[todo] = mix(out[todo] ^ value)
    for i in np.flatnonzero(sizes > _LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        out[i] = xxhash.xxh3_64_intdigest(word)
    return out


class Words:
    """The words of some texts: byte ``starts`` and ``ends``, 64-bit ``hashes``,
    and ``first``, where text ``i`` has the words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray, lower: bool = False, lead: int | None = None):
        """Words are runs of ``word_bytes``, and of the characters of two bytes that start
        with the byte ``lead``, if given."""
        data, offsets = text_bytes(texts)
        self.data = _LOWER[data] if lower else data
        inside = word_bytes[data]
        if lead is not None:
            leads = data == lead
            inside |= leads
            inside[1:] |= leads[:-1]
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        kept = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
        self.starts, self.ends = cuts[:-1][kept], cuts[1:][kept]
        self.first = np.searchsorted(self.starts, offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and text number of every window of ``size`` words of one text."""
        room = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(room)), room)
        before = np.cumsum(room) - room
        return np.arange(len(text)) - before[text] + self.first[text], text


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit values, from prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(values) >= len(RangeHash._powers):
            size = max(2 * len(values), 1 << 16)
            RangeHash._powers = _power_table(_BASE, size)
            RangeHash._inverses = _power_table(_BASE_INVERSE, size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * RangeHash._powers[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inside = (self.sums[end] - self.sums[start]) * RangeHash._inverses[start]
        return mix(inside + (end - start).astype(np.uint64) * _STEP)


def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def over_text_slices(
    batches: Iterator[pa.Array], each: Callable[[pa.Array], pa.Array]
) -> Iterator[pa.Array]:
    """Applies ``each`` to slices of the text columns that hold about
    ``SLICE_BYTES``, so that a task's working memory does not depend on the length
    of its texts beyond the longest one.  Gives one result per column."""
    for texts in batches:
        done = [each(part) for part in text_slices(texts)]
        yield pa.concat_arrays(done) if done else each(texts)


def text_slices(texts: pa.Array, size: int | None = None) -> Iterator[pa.Array]:
    """The column in slices of about ``size`` bytes of text (``SLICE_BYTES`` unless
    given), one text at least.  Unused memory goes back to the system at the end."""
    size = size or SLICE_BYTES
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()
