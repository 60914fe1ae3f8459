"""Words and shingles of whole Arrow text columns, computed on the columns' byte buffers.

A word is a run of characters other than ASCII white space, with A-Z lower-cased. Everything
here works on all texts of a batch at once, so a task spends its time in numpy, not in loops
over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are handled in slices of about this size; longer texts stay whole

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_PLACES = tuple(np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


#: Everything in ASCII but letters; bytes of other characters count as letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))  # a number for each byte
FOLDED = EXACT.copy()  # the same for A-Z and a-z
FOLDED[65:91] = EXACT[97:123]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (n + 1) into the bytes of all texts, and these bytes. A NULL text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return at - at[0], raw[at[0]:at[-1]]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of whole texts: the slice's first row, the offsets of its rows, and its bytes."""
    at, raw = _buffers(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, "right")) - 1)
        yield first, at[first:last + 1] - at[first], raw[at[first]:at[last]]
        first = last


def word_spans(texts: pa.Array, breaks: np.ndarray = SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of whole texts: the slice's first row, its bytes, the start and end of each
    word in them, and where each row's words begin (one entry more than the slice has rows). ``breaks`` marks the bytes
    that no word contains."""
    for first, edges, data in text_slices(texts):
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = ~breaks[data]
        begins, ends = inside[:-1].copy(), inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        ends &= ~inside[1:]
        filled = edges[1:] > edges[:-1]
        begins[edges[:-1][filled]] = inside[edges[:-1][filled]]
        ends[edges[1:][filled] - 1] = inside[edges[1:][filled] - 1]
        starts = np.flatnonzero(begins)
        yield first, data, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, edges)


def running_hash(data: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """Sums over the first bytes of ``data`` from which ``hash_between`` hashes any span."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _power_table(_MULTIPLIER, len(data)), out=total[1:])
    return total


def hash_between(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever the span lies."""
    return mix((total[ends] - total[starts]) * _power_table(_INVERSE, len(total))[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans of ``data`` without regard to the case of A-Z."""
    return hash_between(running_hash(data), starts, ends)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set of ``width``-word shingles, as sorted distinct 64-bit hashes. A text with
    fewer words has its whole word sequence as the one shingle; one without words has none."""
    for _, data, starts, ends, rows in word_spans(texts):
        words = span_hashes(data, starts, ends)
        grams = words * _PLACES[0]
        for k in range(1, width):
            grams = grams[:-1] * _PLACES[1] + words[k:] if len(grams) > 1 else grams[:0]
        grams = mix(grams)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(grams[a:b - width + 1])
            elif b > a:
                whole = np.full(1, b - a, dtype=np.uint64)
                for w in words[a:b]:
                    whole = whole * _PLACES[2] + w
                yield mix(whole)
            else:
                yield words[:0]
