"""Byte-level BPE encoding and decoding in batched numpy rounds.

The symbols of all words that a worker hasn't met yet lie in one flat array.
Each round looks up every neighbouring pair by binary search over the sorted
pair keys, and merges the pair of lowest rank in every word at once, until no
word has a known pair.  Decoding gathers the bytes of all ids the same way.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import by_size, lists

#: How byte-level BPE cuts a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of Latin letters and usual punctuation, spelt out so that
#: Python's faster module can do it.
_LATIN, _DIGITS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r \xa0"
LATIN_WORD = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LATIN}]+| ?[{_DIGITS}]+| ?[^{_SPACES}{_LATIN}{_DIGITS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
LATIN_TEXT = re.compile(r"[\t-\r -~\xa0-ɏ‐-‧]*")
#: Words a worker keeps with their ids; longer ones are encoded each time.
CACHED, CACHED_CHARS = 400_000, 64
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: itself if
    printable in Latin-1, else the next free letter from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(free)) for b in range(256)]


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every slice, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class BytePairs:
    """A vocabulary file of the tokenizers library, as arrays."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary = content["model"]["vocab"]
        letters = byte_letters()
        values = {letter: b for b, letter in enumerate(letters)}
        self.first = np.array([vocabulary[c] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        texts = {i: bytes(values[c] for c in t) for t, i in vocabulary.items() if t not in self.special} | {i: t.encode() for t, i in self.special.items()}
        parts = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.sizes = np.array([len(p) for p in parts])
        self.offsets, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(parts), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids, self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(symbols))
        done = []
        while len(symbols):
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            ranks = np.full(len(symbols), _NO_RANK)
            ranks[:-1] = np.where((self.keys[at] == pairs) & (owner[:-1] == owner[1:]), self.ranks[at], _NO_RANK)
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(begins, len(owner)))
            least = np.minimum.reduceat(ranks, begins)
            active = np.repeat(least < _NO_RANK, sizes)
            done.append((place[~active], symbols[~active], owner[~active]))
            hit = active & (ranks == np.repeat(least, sizes))
            # In a run like "aaa" the pairs overlap: every other one merges, from the left.
            run = np.flatnonzero(hit & ~np.append(False, hit[:-1]))
            hits = np.flatnonzero(hit)
            hits = hits[(hits - run[np.searchsorted(run, hits, side="right") - 1]) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            active[hits + 1] = False
            symbols, owner, place = symbols[active], owner[active], place[active]
        place, symbols, owner = (np.concatenate([d[k] for d in done] or [np.empty(0, np.int64)]) for k in range(3))
        return symbols[np.argsort(place)], np.bincount(owner, minlength=len(words))

    def words(self, text: str) -> list[str]:
        """The words of a text; special strings stand alone."""
        if not any(s in text for s in self.special):
            return (LATIN_WORD if LATIN_TEXT.fullmatch(text) else WORD).findall(text)
        out = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            out += [part] if part in self.special else WORD.findall(part)
        return out

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has."""
        words = [self.words(t or "") for t in texts]
        flat = list(chain.from_iterable(words))
        if len(self.codes) > CACHED:
            self.forget()
        codes = np.fromiter(map(self.codes.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(codes < 0).tolist()
        new = list(dict.fromkeys([flat[i] for i in missing]))
        if new:
            ids, counts = self.merge([b"" if w in self.special else w.encode() for w in new])
            for k, w in enumerate(new):
                if w in self.special:
                    ids, counts[k] = np.insert(ids, counts[:k].sum(), self.special[w]), 1
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.counts, base = np.concatenate([self.counts, counts]), len(self.codes)
            self.ids = np.concatenate([self.ids, ids])
            self.codes.update(zip(new, range(base, base + len(new)), strict=True))
            codes[missing] = [self.codes[flat[i]] for i in missing]
        ids = self.ids[gather(self.starts[codes], self.counts[codes])]
        total = np.concatenate([[0], np.cumsum(self.counts[codes])])
        ends = np.cumsum([len(ws) for ws in words], dtype=np.int64)
        if any(len(w) > CACHED_CHARS for w in new):
            self.forget()
        return ids, np.diff(total[ends], prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; unknown ids are left out and bytes that
        form no character give U+FFFD."""
        known = (ids >= 0) & (ids < len(self.sizes))
        ids = np.where(known, ids, 0)
        sizes = np.where(known, self.sizes[ids], 0)
        data = self.bytes[gather(self.offsets[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encode_and_decode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (array<int>) and ``decoded`` text of each row.

    A special token's string in a text gives that token.  Null and empty texts
    have no ids and decode to an empty text; repeated rows are encoded each; an
    empty table gives no rows.  ``vocabulary_file`` must be readable at the
    same path on every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(vocabulary_file)
        for batch in by_size(batches, size=1 << 20):
            ids, counts = pairs.encode(batch["text"].to_pylist())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": lists(ids.astype(np.int32), counts), "decoded": pa.array(pairs.decode(ids, counts), pa.string())})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>, decoded string")
