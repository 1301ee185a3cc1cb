"""Removal of long byte strings that occur more than once in a corpus.

Two equal strings of ``length`` bytes have the same least-hashed group of GRAM
bytes at the same place, their anchor.  Anchors that occur once rule out all
strings around them; the surroundings of the others (contexts) are brought
together by anchor and sorted as one collection, column by column from the
right: each round inserts one symbol per context, moves the contexts into the
order of their suffixes from that column on, and updates the lengths of the
prefixes that neighbours in that order share.  A string repeats where a
neighbour shares ``length`` bytes.

An anchor in a passage common to many texts would bring all of them together.
The strings around such an anchor are counted by 96 bits of hash instead, which
spreads them evenly however often the passage occurs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import bounds
from clicklake.llm.phrases import covered, mix, phrase_hashes, utf8

GRAM = 24
#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 4 << 20
#: Contexts of an anchor that occurs more often than this are not gathered.
FREQUENT = 2_000
#: Stands for bytes beyond a text's ends; it never occurs in UTF-8.
_BEYOND = 0xFF
_PLACE_BITS = np.uint64(28)
#: A string that is counted: its hash, and where it starts.
_STRING = np.dtype([("name", np.uint64), ("more", np.uint32), ("place", np.int32)])


def _byte_hashes(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on, piece by piece, so that
    running sums and powers take little memory."""
    out, size = np.empty(max(0, len(data) - length + 1), np.uint64), 1 << 18
    for begin in range(0, len(out), size):
        piece = data[begin: begin + size + length - 1].astype(np.uint64) + np.uint64(seed)
        out[begin: begin + size] = phrase_hashes(mix(piece), length)
    return out


class _Bucket:
    """A bucket's texts in the order of their ids, one after the other, with
    the anchors of all strings of ``length`` bytes."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.data, self.offsets = utf8(self.rows["text"])
        self.length, self.width = length, length - GRAM + 1
        n = len(self.data) - length + 1
        document = np.repeat(np.arange(len(self.rows)), np.diff(self.offsets))
        self.starts = np.flatnonzero(document[:n] == document[length - 1:]) if n > 0 else np.empty(0, np.int64)
        grams = _byte_hashes(self.data, GRAM)
        self.anchors, self.names = np.empty(0, np.int64), np.empty(0, np.uint64)
        if len(self.starts):
            ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
            padded = np.full(-(-len(grams) // self.width) * self.width, ~np.uint64(0))
            padded[: len(grams)] = ranked
            blocks = padded.reshape(-1, self.width)
            before = np.minimum.accumulate(blocks, axis=1).ravel()
            after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            least = np.minimum(after[self.starts], before[self.starts + self.width - 1])
            self.anchor_of = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int32)
            self.anchors = np.unique(self.anchor_of).astype(np.int64)
            self.names = grams[self.anchors]

    def contexts(self, anchors: np.ndarray) -> np.ndarray:
        """The bytes of every string that can have one of these anchors."""
        places = anchors[:, None] + np.arange(1 - self.width, self.length)
        document = np.searchsorted(self.offsets, anchors, side="right") - 1
        inside = (places >= self.offsets[document][:, None]) & (places < self.offsets[document + 1][:, None])
        return np.where(inside, self.data[np.clip(places, 0, len(self.data) - 1)], np.uint8(_BEYOND))

    def strings(self, anchors: np.ndarray) -> np.ndarray:
        """Every string with one of these anchors, by its hash and start."""
        chosen = np.zeros(len(self.data), bool)
        chosen[anchors] = True
        starts = self.starts[chosen[self.anchor_of]]
        names = np.empty(len(starts), _STRING)
        names["place"] = starts
        names["name"] = _byte_hashes(self.data, self.length)[starts]
        names["more"] = _byte_hashes(self.data, self.length, 256)[starts] >> np.uint64(32)
        return names


def _equal_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal strings together, and where each run begins."""
    order = np.lexsort((names["more"], names["name"]))
    name, more = names["name"][order], names["more"][order]
    return order, np.concatenate([[0], np.flatnonzero((name[1:] != name[:-1]) | (more[1:] != more[:-1])) + 1, [len(names)]])


def _spans(places: np.ndarray) -> bytes:
    """Runs of consecutive places as pairs of begin and end."""
    places = np.sort(places)
    cuts = np.flatnonzero(np.diff(places) != 1) + 1
    begins, ends = np.append(0, cuts), np.append(cuts, len(places)) - 1
    return np.stack([places[begins], places[ends] + 1], axis=1).astype(np.int32).tobytes() if len(places) else b""


def _send_anchors(length: int, n_blocks: int):
    def run(rows: pa.Table) -> pa.Table:
        names, counts = np.unique(_Bucket(rows, length).names, return_counts=True)
        block = (names % np.uint64(n_blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        cuts = bounds(block[order])
        parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table({"block": pa.array(block[order][cuts[:-1]], pa.int64()), "bucket": pa.array([rows["bucket"][0].as_py()] * len(parts), pa.int64()),
                         "names": pa.array([names[p].tobytes() for p in parts], pa.binary()), "counts": pa.array([counts[p].astype(np.int32).tobytes() for p in parts], pa.binary())})
    return run


def _shared_anchors(frequent: int):
    """For each bucket, its anchors that occur more than once anywhere, and
    which of them occur more than ``frequent`` times."""
    def run(block: pa.Table) -> pa.Table:
        names = [np.frombuffer(x.as_py(), np.uint64) for x in block["names"]]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in block["counts"]])
        which = np.unique(np.concatenate(names), return_inverse=True)[1]
        total = np.split(np.bincount(which, counts)[which], np.cumsum([len(x) for x in names])[:-1])
        return pa.table({"bucket": block["bucket"], "names": pa.array([x[t > 1].tobytes() for x, t in zip(names, total, strict=True)], pa.binary()),
                         "frequent": pa.array([x[t > frequent].tobytes() for x, t in zip(names, total, strict=True)], pa.binary())})
    return run


def _send_strings(strings: np.ndarray, n_blocks: int, bucket: int) -> list[tuple[int, bytes | None, bytes | None]]:
    """Blocks with the strings they count.  What the bucket itself has again is
    settled here, as spans; it is still counted once for the other buckets."""
    order, cuts = _equal_runs(strings)
    known = _spans(strings["place"][order[np.repeat(np.diff(cuts) > 1, np.diff(cuts))]])
    strings = strings[order[cuts[:-1]]]
    block = (strings["name"] % np.uint64(n_blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    ends = bounds(block[order])
    return [(int(block[order[a]]), strings[order[a:b]].tobytes(), None) for a, b in zip(ends[:-1], ends[1:], strict=True)] + [(bucket, None, known)]


def _send_contexts(length: int, n_blocks: int):
    def run(rows: pa.Table, shared: pa.Table) -> pa.Table:
        out = {"block": [], "bucket": [], "name": [], "context": [], "places": []}
        if rows.num_rows and shared.num_rows:
            bucket = _Bucket(rows, length)
            known = np.frombuffer(b"".join(shared["names"].to_pylist()), np.uint64)
            frequent = np.isin(bucket.names, np.frombuffer(b"".join(shared["frequent"].to_pylist()), np.uint64))
            sent = _send_strings(bucket.strings(bucket.anchors[frequent]), n_blocks, rows["bucket"][0].as_py()) if frequent.any() else []
            chosen = np.flatnonzero(np.isin(bucket.names, known) & ~frequent)
            found: dict[tuple[int, bytes], list[int]] = {}
            for part in np.split(chosen, range(2000, len(chosen), 2000)):
                anchors = bucket.anchors[part]
                for name, place, context in zip(bucket.names[part].view(np.int64).tolist(), anchors.tolist(), bucket.contexts(anchors), strict=True):
                    found.setdefault((name, context.tobytes()), []).append(place)
            out = {"block": [name % n_blocks for name, _ in found], "bucket": [rows["bucket"][0].as_py()] * len(found), "name": [name for name, _ in found],
                   "context": [context for _, context in found], "places": [np.array(p, np.int32).tobytes() for p in found.values()]}
            for to, context, spans in sent:
                for column, value in zip(out, (to, rows["bucket"][0].as_py(), None, context, spans), strict=True):
                    out[column].append(value)
        return pa.table({k: pa.array(v, pa.binary() if k in ("context", "places") else pa.int64()) for k, v in out.items()})
    return run


def repeated_columns(names: np.ndarray, contexts: np.ndarray, length: int) -> np.ndarray:
    """For each context, the columns from which on ``length`` bytes equal those
    of another context of the same name, from the same column on."""
    count, columns = contexts.shape
    out = np.zeros((count, columns - length + 1), bool)
    order = np.argsort(names, kind="stable")
    group = np.cumsum(np.diff(names[order], prepend=names[order[:1]]) != 0)
    numbers = np.empty(count, np.int64)
    numbers[order] = group * 256
    shared = np.zeros(count + 1, np.int32)  # bytes shared with the context before, in the present order
    by_column = np.ascontiguousarray(contexts.T)
    for column in range(columns - 1, -1, -1):
        keys = (numbers + by_column[column])[order]
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        fresh = np.zeros(count + 1, np.int32)
        if len(same):
            if column == columns - 1:
                fresh[same] = 1
            else:
                ends = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
                fresh[same] = np.minimum.reduceat(shared, ends)[::2] + 1
        order, shared = order[moved], fresh
        if column <= columns - length:
            out[order, column] = np.maximum(shared[:-1], shared[1:]) >= length
    return out


def _count(rows: pa.Table) -> pa.Table:
    """For each bucket, where its strings start that other buckets have too."""
    sent = [np.frombuffer(x or b"", _STRING) for x in rows["context"].to_pylist()]
    strings = np.concatenate(sent)
    order, cuts = _equal_runs(strings)
    repeated = np.zeros(len(strings), bool)
    if len(strings):
        repeated[order] = np.repeat(np.diff(cuts) > 1, np.diff(cuts))
    parts = np.split(repeated, np.cumsum([len(x) for x in sent])[:-1])
    spans = [known or _spans(x["place"][hit]) for known, x, hit in zip(rows["places"].to_pylist(), sent, parts, strict=True)]
    return pa.table({"bucket": rows["bucket"], "places": pa.array(spans, pa.binary()), "columns": pa.nulls(len(rows), pa.binary())})


def _compare(length: int):
    def run(block: pa.Table) -> pa.Table:
        counted = block.filter(pc.is_null(block["name"]))
        block = block.filter(pc.is_valid(block["name"]))
        parts = [_count(counted)] if len(counted) else []
        return pa.concat_tables([*parts, *([gathered(block)] if len(block) else [])])

    def gathered(block: pa.Table) -> pa.Table:
        contexts = np.frombuffer(b"".join(block["context"].to_pylist()), np.uint8).reshape(len(block), -1)
        # Contexts that several buckets sent are equal in whole; one of each is enough to sort.
        repeated = repeated_columns(block["name"].to_numpy(), contexts, length)
        repeated |= np.array([len(p.as_py()) > 4 for p in block["places"]])[:, None]
        return pa.table({"bucket": block["bucket"], "places": block["places"], "columns": pa.array([np.packbits(r).tobytes() for r in repeated], pa.binary())})
    return run


def _cut(length: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({})
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        data, offsets = utf8(rows["text"])
        width = length - GRAM + 1
        marks = np.zeros(len(data) + 1, bool)
        for places, columns in zip(answers["places"].to_pylist(), answers["columns"].to_pylist(), strict=True):
            if columns is None:
                for begin, end in np.frombuffer(places, np.int32).reshape(-1, 2).tolist():
                    marks[begin:end] = True
                continue
            hit = np.flatnonzero(np.unpackbits(np.frombuffer(columns, np.uint8), count=width))
            starts = (np.frombuffer(places, np.int32)[:, None] + (hit + 1 - width)).ravel()
            marks[starts[(starts >= 0) & (starts < len(data))]] = True
        starts = np.flatnonzero(marks)
        document = np.searchsorted(offsets, starts, side="right") - 1
        gone = covered(starts[starts + length <= offsets[document + 1]], length, len(data))
        begins = gone & ~np.append(False, gone[:-1])
        firsts = offsets[:-1][np.diff(offsets) > 0]
        begins[firsts] = gone[firsts]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (gone, begins))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        return pa.table({"doc_id": rows["doc_id"], "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(removed.astype(np.int64)), "n_spans": pa.array(spans.astype(np.int64))})
    return run


def comparisons(docs: DataFrame, length: int, n: int) -> DataFrame:
    """What is compared in each block: contexts by the ``name`` of their anchor,
    and, without a name, strings around frequent anchors."""
    anchors = docs.groupBy("bucket").applyInArrow(_send_anchors(length, n), "block long, bucket long, names binary, counts binary")
    shared = anchors.groupBy("block").applyInArrow(_shared_anchors(FREQUENT), "bucket long, names binary, frequent binary")
    return docs.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(_send_contexts(length, n), "block long, bucket long, name long, context binary, places binary")


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left), ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` (runs of removed bytes) of each row.

    Removed is every byte of a ``length``-byte string that also begins anywhere
    else, in the same text or another; strings don't cross texts and are judged
    on the input.  A cut may fall inside a character.  Null and empty texts
    keep nothing and lose nothing; repeated rows lose what they share.  An
    empty table gives no rows.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BUCKET_BYTES
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("bucket"))
    answers = comparisons(docs, length, n).groupBy("block").applyInArrow(_compare(length), "bucket long, places binary, columns binary")
    return docs.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(_cut(length), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
