"""Removal of passages that an earlier document already has.

A relative Lempel-Ziv parse of every document.  The reference is the text of
all documents with a smaller id; its phrases of ``min_words`` words are indexed
in blocks by hash range, one task a block.  A document's factors are its
longest runs of words in which every phrase is found in some block.  Phrases
are looked up at every position, also across the ends of copied stretches, so
a factor may continue from one source into another.

Documents are dealt into buckets by id.  A bucket sends each block one entry per distinct
phrase (with the smallest document that has it) and gets one bit back for it,
so passages that many documents share cost one entry per bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.llm.batches import bounds
from clicklake.llm.phrases import Words, covered, cut_words, inside_documents, phrase_hashes, split_words, utf8

#: Bytes of text in a bucket, and of text indexed in a block, on average.
BUCKET_BYTES = 8 << 20
_BUCKET, _LAST = "_bucket", np.iinfo(np.int64).max


def _planes(values: np.ndarray) -> bytes:
    """The bytes of 64-bit values, all first bytes first: equal bytes stand
    together and compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _phrases(bucket: pa.Table, length: int) -> tuple[pa.Table, np.ndarray, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A bucket's rows by id, their ids and words, where phrases begin, and
    their distinct hashes with each one's first place."""
    ids = pc.fill_null(bucket["doc_id"].cast(pa.int64()), _LAST).to_numpy()
    order = np.argsort(ids, kind="stable")
    bucket, ids = bucket.take(order), ids[order]
    words = split_words(bucket["text"])
    hashes = phrase_hashes(words.hashes, length)
    at = np.flatnonzero(inside_documents(words.bounds, length))
    distinct, first, which = np.unique(hashes[at], return_index=True, return_inverse=True)
    return bucket, ids, words, at, distinct, first, which


def _document_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.bounds, at, side="right") - 1


def _send(length: int, n_blocks: int):
    def run(bucket: pa.Table) -> pa.Table:
        number = bucket[_BUCKET][0].as_py()
        _, ids, words, at, distinct, first, _ = _phrases(bucket, length)
        owners = ids[_document_of(words, at[first])]
        block = _block(distinct, n_blocks)
        cuts = bounds(block)
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        return pa.table({
            "block": pa.array(block[cuts[:-1]] if len(block) else block, pa.int64()), _BUCKET: pa.array([number] * len(spans), pa.int64()),
            "phrases": pa.array([_planes(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "owners": pa.array([_planes(owners[a:b]) for a, b in spans], pa.binary())})
    return run


def _block(hashes: np.ndarray, n_blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64)


def _look_up(block: pa.Table) -> pa.Table:
    """Index one block of the reference; tell each bucket which of its phrases
    a document before the bucket's own first one has."""
    hashes = [np.cumsum(_from_planes(x.as_py(), np.uint64), dtype=np.uint64) for x in block["phrases"]]
    owners = np.concatenate([_from_planes(x.as_py(), np.int64) for x in block["owners"]])
    which = np.unique(np.concatenate(hashes), return_inverse=True)[1]
    first = np.full(which.max() + 1, _LAST)
    np.minimum.at(first, which, owners)
    found = np.split(first[which] < owners, np.cumsum([len(h) for h in hashes])[:-1])
    return pa.table({_BUCKET: block[_BUCKET], "block": block["block"], "count": pa.array([len(h) for h in hashes], pa.int64()),
                     "found": pa.array([np.packbits(f).tobytes() for f in found], pa.binary())})


def _cut(length: int):
    def run(bucket: pa.Table, answers: pa.Table) -> pa.Table:
        if not bucket.num_rows:
            return pa.table({})
        bucket, ids, words, at, distinct, first, which = _phrases(bucket, length)
        answers = answers.sort_by("block")
        known = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(f.as_py(), np.uint8), count=n.as_py()).astype(bool)
                                                     for f, n in zip(answers["found"], answers["count"], strict=True))])
        own = ids[_document_of(words, at)]
        repeated = known[which] | (own[first][which] < own)
        gone = covered(at[repeated], length, len(words.starts))
        texts = cut_words(words, utf8(bucket["text"])[1], gone)
        texts = pc.if_else(pc.is_null(bucket["text"].combine_chunks()), pa.scalar(None, pa.string()), texts)
        total = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
        bucket = bucket.drop_columns([_BUCKET]).set_column(bucket.schema.get_field_index("text"), "text", texts)
        return bucket.append_column("n_words", pa.array(np.diff(words.bounds), pa.int64())).append_column("n_removed", pa.array(np.diff(total), pa.int64()))
    return run


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """``docs`` with every passage of at least ``min_words`` words cut from
    ``text`` that also begins in a document with a smaller ``doc_id``, plus
    ``n_words`` (before) and ``n_removed``.

    Passages are judged on the texts as given, not on what is left of them.
    Texts without such a passage stay byte for byte.  Null texts stay null and
    count no words; rows with a null id come after all others; rows of equal
    id don't count as earlier than each other.  Other columns are kept; ones
    named like the two counts are replaced.  An empty table gives no rows.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 + size // BUCKET_BYTES
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn(_BUCKET, F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
    sent = docs.groupBy(_BUCKET).applyInArrow(_send(min_words, n_buckets), f"block long, {_BUCKET} long, phrases binary, owners binary")
    answers = sent.groupBy("block").applyInArrow(_look_up, f"{_BUCKET} long, block long, count long, found binary")
    schema = T.StructType([*docs.drop(_BUCKET).schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.groupBy(_BUCKET).cogroup(answers.groupBy(_BUCKET)).applyInArrow(_cut(min_words), schema)
