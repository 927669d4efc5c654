"""Hashes of the words of many texts at once, with numpy on Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: the space and the ASCII controls 9 to 13.
WHITE_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Everything in ASCII but letters and digits; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240229)
#: A random number for every byte at each of 64 places in a word.
_BYTE = _RANDOM.integers(0, 2**64, 64 * 256, dtype=np.uint64)
_POSITION = _RANDOM.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Factors for the later stretches of words over 64 bytes; the first stretch keeps
#: its value, so a word's hash doesn't depend on its neighbours.
_STRETCH = np.append(np.uint64(1), _POSITION[1:])
_BLOCK = 1 << 18


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a finaliser with full avalanche)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; a plain sort beats numpy's hash table here."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string array, NULL as empty text; no copy is made
    of texts that hold no NULL."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data or b"", np.uint8), offsets


def slices(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text; a longer text is one range."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end
        start = end


def hash_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): 64-bit hashes of all words in order, with A-Z
    lower-cased, and for each text the index of its first word.

    Works through the bytes in blocks that end between words, so the memory
    beside the result does not grow with a text's length.
    """
    data, offsets = text_bytes(texts)
    hashes, places, at, end = [], [], int(offsets[0]), int(offsets[-1])
    cuts = distinct(offsets)
    while at < end:
        stop = min(at + _BLOCK, end)
        while stop < end:  # move the end of the block to the next gap between words
            gap = np.flatnonzero(separators[data[stop : stop + 4096]])
            if len(gap):
                stop += int(gap[0])
                break
            stop = min(stop + 4096, end)
        block = _LOWER[data[at:stop]]
        word = ~separators[block]
        fresh = np.empty(len(block), bool)
        fresh[0] = True
        np.logical_not(word[:-1], out=fresh[1:])
        inside = cuts[np.searchsorted(cuts, at) : np.searchsorted(cuts, stop)] - at
        fresh[inside] = True
        starts = np.flatnonzero(word & fresh)
        if len(starts):
            lengths = np.diff(starts, append=len(block))
            place = np.arange(len(block), dtype=np.int32)
            place[starts[0] :] -= np.repeat(starts.astype(np.int32), lengths)
            value = _BYTE[((place & 63) << 8) | block]
            if lengths.max() > 64:
                value *= _STRETCH[(place >> 6) & 4095]
            value[~word] = 0
            hashes.append(mix(np.add.reduceat(value, starts)))
            places.append(starts + at)
        at = stop
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of a shorter text, the whole
    sequence as one. No words give none."""
    if 0 < len(words) < size:
        size = len(words)
    count = len(words) - size + 1 if len(words) else 0
    total = np.full(count, size, np.uint64)
    for k in range(size if count else 0):
        total += words[k : k + count] * _POSITION[k]
    return mix(total)
