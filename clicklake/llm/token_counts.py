"""Token counts of whole texts under a sentencepiece BPE model.

No piece of such a model joins what stands before a space or line break with
what stands after it, so a text's count is the sum over its pre-tokens: words
with the space or line break before them.  Two tiers supply the lengths: a
table of the most frequent pre-tokens, counted over all texts and broadcast
(its size is bounded), and a cache in each worker that encodes and keeps what
the table misses.  Pre-tokens themselves are never shuffled, only each task's
most frequent ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clicklake.llm.batches import by_size

#: Entries of the broadcast table, and of each task's share in finding it.
FREQUENT = 30_000
#: Entries a worker keeps besides; longer pre-tokens are never kept.
CACHED, CACHED_CHARS = 500_000, 64


def pre_tokens(text: str) -> list[str] | None:
    """The pre-tokens of a text: words that follow a space are listed without
    it, words that follow a line break with it.  None if white space stands in
    another way than singly, and for empty texts."""
    parts = text.replace("\n", " \n").split(" ")
    return None if "" in parts or "▁" in text else parts


class Lengths:
    """Token counts of pre-tokens; encodes and keeps what it hasn't seen."""

    def __init__(self, model_file: str, known: dict[str, int]):
        self.model, self.known, self.kept = SentencePieceProcessor(model_file=model_file), known, dict(known)
        self.lead = len(self.model.encode("\n"))
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any("▁" in p.lstrip("▁") or "\n" in p for p in pieces):
            raise ValueError("pieces of this model cross spaces or line breaks")

    def learn(self, parts: set[str]) -> None:
        if len(self.kept) > len(self.known) + CACHED:
            self.kept = dict(self.known)
        new = list(parts - self.kept.keys())
        # A line break joins with nothing, so it keeps the model's own leading space away.
        encoded = self.model.encode(["\n" + p if p[0] == "\n" else "\n " + p for p in new], num_threads=1)
        self.kept.update(zip(new, [len(e) - self.lead for e in encoded], strict=True))
        self.long = [p for p in new if len(p) > CACHED_CHARS]

    def count(self, texts: list[str | None]) -> list[int]:
        parts = [pre_tokens(t) if t else None for t in texts]
        self.learn(set().union(*filter(None, parts)))
        counts = [sum(map(self.kept.__getitem__, ps)) if ps else len(self.model.encode(t)) if t else 0 for t, ps in zip(texts, parts, strict=True)]
        for p in self.long:
            del self.kept[p]
        return counts


def frequent_lengths(docs: DataFrame, model_file: str) -> dict[str, int]:
    """Token counts of the pre-tokens that are most frequent over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in by_size(batches):
            for text in batch["text"].to_pylist():
                seen.update(pre_tokens(text or "") or ())
            if len(seen) > CACHED:
                seen = Counter(dict(seen.most_common(FREQUENT)))
        top = [(t, n) for t, n in seen.most_common(FREQUENT) if len(t) <= CACHED_CHARS and n > 1]
        yield pa.record_batch({"part": pa.array([t for t, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())})

    rows = docs.select("text").mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "part").limit(FREQUENT)
    lengths = Lengths(model_file, {})
    lengths.learn({r.part for r in rows.select("part").collect()})
    return lengths.kept


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row, without
    begin and end tokens; special strings in a text are ordinary text.

    Null and empty texts have 0 of both; repeated rows are counted each; an
    empty table gives no rows.  ``model_file`` must be readable at the same
    path on every worker.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = Lengths(model_file, known.value)
        for batch in by_size(batches):
            texts = batch["text"].to_pylist()
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": pa.array([len((t or "").encode()) for t in texts], pa.int64()), "n_tokens": pa.array(lengths.count(texts), pa.int64())})

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
