"""Word positions and hashes of whole Arrow string columns, computed with numpy on the UTF-8 bytes.

A text is a run of words separated by bytes outside the word class. Every separator used here is ASCII,
so UTF-8 texts can be cut byte by byte. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays, not the texts.
CHUNK_BYTES = 1 << 20
#: Text bytes handed out at a time by `slices`; a longer text comes alone. Work on their words takes many times as much memory.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that equal low bits say nothing about the rest."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


_BYTE_VALUES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(_BASE))
#: The same with A-Z read as a-z.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_BASE, CHUNK_BYTES + 1)
_INVERSES = _powers(_INVERSE, CHUNK_BYTES + 1)


@dataclass
class Words:
    """Words of several texts: text `i` has the words `first[i]` up to `first[i + 1]`."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; a null is an empty text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(at) or data is None:
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    return at - at[0], np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]]


def split_words(texts: pa.Array, in_word: np.ndarray = NOT_SPACE, fold_case: bool = False) -> Words:
    """Words of every text with their byte ranges and hashes."""
    offsets, data = text_bytes(texts)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    inside = in_word[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(np.searchsorted(start, offsets), start, end, _hashes(data, start, end, _FOLDED_VALUES if fold_case else _BYTE_VALUES), data)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte range, from running sums over chunks that end between words."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        low = start[i]
        j = max(i + 1, int(np.searchsorted(end, low + CHUNK_BYTES, side="right")))
        high = end[j - 1]
        if high - low > CHUNK_BYTES:  # one word longer than a chunk: hash its pieces in turn
            total = np.uint64(0)
            for at in range(low, high, CHUNK_BYTES):
                piece = values[data[at : min(at + CHUNK_BYTES, high)]]
                total = mix(np.atleast_1d(total + (piece * _POWERS[: len(piece)]).sum(dtype=np.uint64)))[0]
            out[i] = total
        else:
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data[low:high]] * _POWERS[: high - low], dtype=np.uint64)])
            out[i:j] = mix((sums[end[i:j] - low] - sums[start[i:j] - low]) * _INVERSES[start[i:j] - low])
        i = j
    return out


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the `n` consecutive words from each word on, across text ends; the last `n` - 1 are left out."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    factor, out, width, power = np.uint64(_BASE), None, 0, hashes
    size = 1
    while size <= n:
        if n & size:
            out = power if out is None else mix(out[: len(power) - width] * factor + power[width:]) if len(power) > width else out[:0]
            width += size
        if size * 2 <= n:
            power = mix(power[: len(power) - size] * factor + power[size:])
        size *= 2
    return out[: len(hashes) - n + 1]


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about `SLICE_BYTES` bytes; longer texts come alone."""
    offsets, _ = text_bytes(batch.column(text))
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(i, j - i)
        i = j
