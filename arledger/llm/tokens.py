"""Array helpers for whole texts inside Arrow batches: words, n-gram hashes and window minima.

Everything here works on the bytes of many texts laid end to end, so the cost per text is a few
vector operations. Batches are cut into pieces of a quarter of a megabyte to bound a worker's memory;
a single text longer than that is one piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_PLACE_BITS = 24


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows whose texts hold about ``limit`` bytes.

    ``offsets`` has one more entry than there are rows and starts at 0; a null text is empty.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, at, data = texts.buffers()
    bounds = np.frombuffer(at, dtype=np.int64, count=n + 1 + texts.offset)[texts.offset :]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        last = min(last, n)
        yield first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words of all texts, and the first word of each text.

    Words are runs of anything but ``breaks``: by default space, tab, newline, vertical tab, form
    feed and carriage return.
    """
    inside = ~breaks[data]
    before = np.empty(len(inside) + 1, dtype=bool)
    before[0], before[1:] = False, inside
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    begins = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.append(inside[1:], False)
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return begins, ends, np.searchsorted(begins, offsets)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def span_sums(symbols: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A rolling hash of the symbols in each span, the same wherever the span lies."""
    n = len(symbols)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(symbols * _power(_BASE, n), out=sums[1:])
    return (sums[ends] - sums[begins]) * _power(_INVERSE, n + 1)[begins]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each of some spans that follow each other.

    Each run of spans over about PIECE_BYTES is worked on by itself, as every byte takes several numbers of 8 bytes.
    """
    hashes = np.empty(len(begins), dtype=np.uint64)
    first = 0
    while first < len(begins):
        at = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE_BYTES, side="right")))
        starts, stops = begins[first:last] - at, ends[first:last] - at
        hashes[first:last] = mix(span_sums(byte_codes(data[at : ends[last - 1]]), starts, stops) + (stops - starts).astype(np.uint64))
        first = last
    return hashes


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False, breaks: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the first word of each text; ``lower`` folds A-Z."""
    begins, ends, firsts = words(data, offsets, breaks)
    return span_hashes(_LOWER[data] if lower else data, begins, ends), firsts


def run_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols that start at each position, text borders ignored."""
    begins = np.arange(max(0, len(symbols) - size + 1))
    return mix(span_sums(symbols, begins, begins + size))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the least of ``width`` consecutive values, leftmost among equals, for each start.

    Values are compared by their leading bits, as the others hold the position. Where these are too
    few for all positions, the values are taken in parts that overlap by ``width`` - 1.
    """
    n = len(values)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    low = _U((1 << _PLACE_BITS) - 1)
    if n > int(low):
        step = int(low) - width + 1
        return np.concatenate([first + window_minima(values[first : first + int(low)], width) for first in range(0, n - width + 1, step)])
    keyed = (values & ~low) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = keyed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - width + 1
    return (np.minimum(back[:count], ahead[width - 1 : width - 1 + count]) & low).astype(np.int64)


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them, zeros after the end."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    out = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        out = (out << _U(8)) | padded[i : i + len(data)]
    return out


def cut(data: np.ndarray, mask: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One string or binary value per text, made of the bytes that ``mask`` keeps."""
    ends = np.append(0, np.cumsum(mask))[offsets].astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data[mask]))])


def character_index(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, with the total at the end."""
    return np.append(0, np.cumsum((data & 0xC0) != 0x80))


def slices(batches: Iterator[pa.RecordBatch], limit: int = 32 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``limit`` bytes, for work that needs several copies of a slice."""
    for batch in batches:
        rows = max(1, len(batch) * limit // max(batch.nbytes, 1))
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
