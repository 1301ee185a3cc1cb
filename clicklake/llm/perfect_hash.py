"""Minimal perfect hashing of string sets: each key has its own number from 0
on, found without comparing it with other keys.

Keys are thrown into a bit array twice their number; those alone on their bit
stay, the others go on to the next level with another hash.  A key's number is
the count of set bits before its own.  Keys are stored by number, so a string
outside the set is told apart by one comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clicklake.llm.phrases import hash_slices, mix, utf8

#: Levels before the rest (keys with equal hashes) is searched as a list.
LEVELS = 40


def string_hashes(strings: pa.Array) -> np.ndarray:
    data, offsets = utf8(strings)
    return hash_slices(data, offsets[:-1], offsets[1:])


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``levels`` are bit arrays, ``keys`` the strings by number."""

    levels: list[np.ndarray]
    keys: pa.Array

    def __post_init__(self) -> None:
        self.numbers, before = [], 0
        for bits in self.levels:
            self.numbers.append(np.where(bits, before + np.cumsum(bits) - 1, -1))
            before += int(bits.sum())
        self.rest = self.keys.slice(before)

    def find(self, strings: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The number of each string, -1 for those that are no keys."""
        out, open_ = np.full(len(strings), -1), np.arange(len(strings))
        for level, numbers in enumerate(self.numbers):
            found = numbers[_places(hashes[open_], level, len(numbers))]
            out[open_] = found
            open_ = open_[found < 0]
        stored = self.keys.take(pa.array(out, mask=out < 0))
        out[~pc.fill_null(pc.equal(stored, strings), False).to_numpy(zero_copy_only=False)] = -1
        if len(self.rest):
            place = pc.index_in(strings, value_set=self.rest).to_numpy(zero_copy_only=False)
            out = np.where(np.isnan(place.astype(float)), out, place + len(self.keys) - len(self.rest)).astype(np.int64)
        return out


def build(strings: pa.Array) -> PerfectHash:
    """The perfect hash of different strings."""
    hashes, levels, order, left = string_hashes(strings), [], [], np.arange(len(strings))
    while len(left) and len(levels) < LEVELS:
        size = 2 * len(left)
        places = _places(hashes[left], len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        placed = alone[places]
        order.append(left[placed][np.argsort(places[placed])])
        left = left[~placed]
    return PerfectHash(levels, strings.take(pa.array(np.concatenate([*order, left]).astype(np.int64))))
