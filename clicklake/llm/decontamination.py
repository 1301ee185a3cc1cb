"""Benchmark decontamination by greedy string tiling.

Passages of benchmark items can turn up in documents cut and reordered.  For
each document and item that share a seed (a run of ``min_match`` words), the
longest matches are marked first and tiles never overlap; the share of an
item's words under tiles tells how much of it the document holds, in any order.
Running Karp-Rabin hashes find the matches: common phrases are sought at a
length, which is halved when none is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import by_size
from clicklake.llm.phrases import phrase_hashes, split_words

#: Bytes of benchmark text that every task holds at a time.
BLOCK_BYTES = 32 << 20


def tiles(one: np.ndarray, other: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: (place in ``one``, place in
    ``other``, length) of each tile, longest first, ties to the first places."""
    free_one, free_other, out = np.ones(len(one), bool), np.ones(len(other), bool), []
    search = max(min_match, min(len(one), len(other)))
    while search >= min_match:
        h_one, h_other = phrase_hashes(one, search), phrase_hashes(other, search)
        starts_one = np.flatnonzero(np.isin(h_one, h_other))
        starts_one = starts_one[[free_one[i: i + search].all() for i in starts_one]] if len(starts_one) else starts_one
        found = []
        for i in starts_one.tolist():
            for j in np.flatnonzero(h_other == h_one[i]).tolist():
                if free_other[j: j + search].all():
                    size = search
                    while (i + size < len(one) and j + size < len(other) and one[i + size] == other[j + size]
                           and free_one[i + size] and free_other[j + size]):
                        size += 1
                    found.append((-size, i, j))
        for size, i, j in sorted(found):
            if free_one[i: i - size].all() and free_other[j: j - size].all():
                free_one[i: i - size] = free_other[j: j - size] = False
                out.append((i, j, -size))
        if not found:
            search = max(min_match, search // 2) if search > min_match else 0
    return out


def _tile(items: pa.Table, min_match: int, percent: int):
    words = split_words(items["text"], lower=True)
    ids = items["item_id"].to_pylist()
    hashes = phrase_hashes(words.hashes, min_match)
    # An item shorter than a seed is matched as a whole.
    spans = list(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True))
    seeds = [(h, k) for k, (a, b) in enumerate(spans) for h in np.unique(hashes[a: max(a, b - min_match + 1)]).tolist()]
    seed_hashes = np.array([h for h, _ in seeds], np.uint64)
    order = np.argsort(seed_hashes, kind="stable")
    seed_hashes, seed_items = seed_hashes[order], np.array([k for _, k in seeds], np.int64)[order]
    short = {}
    for k, (a, b) in enumerate(spans):
        if 0 < b - a < min_match:
            short.setdefault(b - a, []).append((phrase_hashes(words.hashes[a:b], b - a)[0], k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            own = split_words(batch["text"], lower=True)
            pairs = set()
            for length, known, which in [(min_match, seed_hashes, seed_items), *((n, np.array([h for h, _ in x], np.uint64), np.array([k for _, k in x])) for n, x in short.items())]:
                if not len(known):
                    continue
                by_hash = np.argsort(known, kind="stable")
                known, which = known[by_hash], which[by_hash]
                phrases = phrase_hashes(own.hashes, length)
                places = np.flatnonzero(np.isin(phrases, known))
                documents = np.searchsorted(own.bounds, places, side="right") - 1
                inside = places + length <= own.bounds[documents + 1]
                low = np.searchsorted(known, phrases[places], side="left")
                high = np.searchsorted(known, phrases[places], side="right")
                for d, a, b in set(zip(documents[inside].tolist(), low[inside].tolist(), high[inside].tolist(), strict=True)):
                    pairs.update((d, int(k)) for k in which[a:b])
            out = []
            for d, k in sorted(pairs):
                item = words.hashes[spans[k][0]: spans[k][1]]
                text = own.hashes[own.bounds[d]: own.bounds[d + 1]]
                # Words that the item lacks can't be tiled: one stands for each gap.
                shared = np.isin(text, item)
                keep = shared | np.append(True, shared[:-1])
                found = tiles(item, np.where(shared, text, 0)[keep], min(min_match, len(item)))
                covered = sum(size for _, _, size in found)
                if 100 * covered >= percent * len(item):
                    out.append((d, ids[k], len(item), covered, len(found), max(size for _, _, size in found)))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(columns[0], pa.int64()))} | {
                name: pa.array(values, pa.int64()) for name, values in zip(("item_id", "item_words", "covered_words", "n_tiles", "longest_tile"), columns[1:], strict=True)})
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, percent: int = 60) -> DataFrame:
    """Documents that hold at least ``percent`` % of the words of a benchmark
    item: ``doc_id``, ``item_id``, ``item_words``, ``covered_words``,
    ``n_tiles`` and ``longest_tile``, a row for each such pair.

    Case (A-Z) doesn't count.  Null, empty and blank texts, of documents and of
    items, match nothing; repeated documents are reported each, repeated items
    once.  Benchmark text is read in blocks of ``BLOCK_BYTES``, each compared
    with all documents, so its size has no limit.  An empty table on either
    side gives no rows.
    """
    schema = "doc_id long, item_id long, item_words long, covered_words long, n_tiles long, longest_tile long"
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("length(text) > 0").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).orderBy("item_id", "text").toArrow()
        found = found.union(docs.mapInArrow(_tile(rows, min_match, percent), schema)) if block else docs.mapInArrow(_tile(rows, min_match, percent), schema)
    return found
