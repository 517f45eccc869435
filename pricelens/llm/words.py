"""Words of whole text columns as 64-bit hashes, computed with numpy.

Splitting billions of words into Python strings costs more than everything
done with them afterwards.  These helpers read an Arrow string column's bytes
in place and return one hash per word, equal for equal words in every task
and every run.  A-Z count as a-z; all other characters keep their case.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHAIN = np.uint64(0xD6E8FEB86659FD93)
SEGMENT_BYTES = 1 << 18

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
# Words are runs of anything but ASCII white space ...
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
# ... or runs of ASCII letters, digits and all characters beyond ASCII.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """``hashes`` of all items in order; text i owns offsets[i]:offsets[i+1]."""

    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix((_LOWER + 1).astype(np.uint64) * _STEP)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the step and of its inverse modulo 2^64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_STEP, _STEP_INVERSE)):
            steps = np.full(max(n, SEGMENT_BYTES), base)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0], _POWERS[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's bounds in them; a
    missing text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end byte of every word; no word crosses two texts."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[1:] > bounds[:-1]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes from starts[i] to ends[i], for spans in byte order."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SEGMENT_BYTES - 1, "right")))
        width = int(ends[i:j].max() - base)
        up, down = _powers(width + 1)
        sums = np.zeros(width + 1, np.uint64)
        np.cumsum(_CODES[data[base:base + width]] * up[:width], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, is_word: np.ndarray = SPACED) -> Words:
    """One hash per word of every text."""
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds, is_word)
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def chain(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items, ignoring text ends."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for j in range(1, length):
        out *= _CHAIN
        out += hashes[j:j + n]
    return mix(out)


def shingles(words: Words, length: int) -> Words:
    """Hashes of all runs of ``length`` words of each text; a text with fewer
    words gives one run of all its words, a text without words none."""
    h, off = words
    counts = np.diff(off)
    values, valid = np.zeros(len(h), np.uint64), np.ones(len(h), bool)
    full = chain(h, length)
    values[:len(full)] = full
    for j in range(1, length):
        valid[off[1:][counts >= j] - j] = False
    for j in range(1, length):
        at = off[:-1][counts == j]
        if len(at):
            run = h[at].copy()
            for k in range(1, j):
                run = run * _CHAIN + h[at + k]
            values[at] = mix(run + np.uint64(j))
            valid[at] = True
    sizes = np.where(counts >= length, counts - length + 1, counts > 0)
    return Words(values[valid], np.concatenate([[0], np.cumsum(sizes)]))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Cut a record batch into runs of rows with about ``max_bytes`` of text,
    which bounds the memory of the arrays derived from them.  After the last
    one, freed memory goes back to the system: idle Python workers live on."""
    if batch.num_rows == 0:
        return
    _, bounds = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()
