"""Words and word phrases of whole text batches as flat numpy arrays.

Text operators on phrases (n consecutive words) work on 64-bit hashes that are
computed for a whole Arrow batch at once, from its UTF-8 bytes, without a
Python object per word.  A word is a maximal run of bytes other than ASCII
white space (space and 0x09-0x0D); in UTF-8 this equals the same rule on
characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII bytes other than letters and digits; all other characters count as letters.
NOT_IN_NAMES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Phrases hashed at a time.
_RUN = 1 << 15
#: Random-looking 64-bit value of each byte.
_BYTE_VALUES = np.arange(1, 257, dtype=np.uint64) * _MIX_2 ^ (np.arange(1, 257, dtype=np.uint64) * _BASE >> np.uint64(29))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any bits of them are even."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    return _power_table(int(base), 1 << max(16, count.bit_length()))[:count]


@dataclass
class Words:
    """The words of a batch of documents, one after the other.

    ``bounds[d]:bounds[d + 1]`` are the words of document d; word w is
    ``data[starts[w]:ends[w]]`` and hashes to ``hashes[w]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (with the end as
    a last entry).  Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = _IS_SPACE) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z first.
    ``breaks`` tells which bytes lie between words."""
    data, offsets = utf8(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    change = np.diff(inside)
    # A text's end also ends its last word, though the next text follows directly.
    inner = np.unique(offsets[1:-1])
    inner = inner[(inner > 0) & (inner < len(data))]
    touching = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    starts = np.sort(np.concatenate([np.flatnonzero(change == 1), touching]))
    ends = np.sort(np.concatenate([np.flatnonzero(change == -1), touching]))
    hashes = hash_slices(data, starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """Hash each ``data[start:end]`` (both sorted) from running sums, block by
    block, so that the sums take little memory."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        upto = max(at + 1, int(np.searchsorted(ends, origin + block)))
        piece = data[origin: int(ends[upto - 1])]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * powers(_BASE, len(piece)), out=sums[1:])
        first, last = starts[at:upto] - origin, ends[at:upto] - origin
        value = (sums[last] - sums[first]) * powers(_INVERSE, len(piece) + 1)[first]
        out[at:upto] = mix(value + (last - first).astype(np.uint64))
        at = upto
    return out


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on (fewer positions
    than words); phrases may cross documents, see ``inside_documents``."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    weights = powers(_MIX_1, length + 1)[1:]
    if length <= 8:
        total = np.zeros(count, np.uint64)
        for k in range(length):
            total += words[k: k + count] * weights[k]
        return mix(total)
    out = np.empty(count, np.uint64)
    for start in range(0, count, _RUN):  # in runs, so that sums and powers take little memory
        piece = words[start: start + _RUN + length - 1]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * powers(_BASE, len(piece)), out=sums[1:])
        value = sums[length:] - sums[:-length]
        out[start: start + _RUN] = mix(value * powers(_INVERSE, len(value)))
    return out


def inside_documents(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether the phrase from each position on ends in its own document."""
    count = max(0, int(bounds[-1]) - length + 1)
    good = np.ones(int(bounds[-1]), bool)
    for k in range(1, length):
        last = bounds[1:] - k
        good[last[last >= bounds[:-1]]] = False
    return good[:count]


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in a phrase that begins at ``starts``."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, count), -1)
    return np.cumsum(change[:-1]) > 0


def cut_words(words: Words, offsets: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked ``gone`` and the white space after
    them; everything else stays as it was."""
    upto = np.append(words.starts[1:], len(words.data))
    lasts = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    upto[lasts] = offsets[1:][np.diff(words.bounds) > 0]
    change = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(change, words.starts[gone], 1)
    np.add.at(change, upto[gone], -1)
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    total = np.concatenate([[0], np.cumsum(kept, dtype=np.int64)])
    data = words.data[kept]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(total[offsets].copy()), pa.py_buffer(data)]).cast(pa.string())
