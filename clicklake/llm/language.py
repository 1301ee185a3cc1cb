"""Language of documents by a linear-chain conditional random field.

Every word of a text gets a language, so that code-switched text is told apart
word by word.  A word's features are its whole form (the lexicon), its first
and last letters (affixes) and letter groups inside it (n-grams), all hashed
into one weight table; learned transitions say how seldom the language changes.
Forward and backward passes give each word's probabilities, and their mean is
the document's.  Both passes run over many stretches of text side by side:
products of transition steps are taken within stretches first, then between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import by_size
from clicklake.llm.phrases import NOT_IN_NAMES, hash_slices, split_words

#: Most labelled documents the model is fitted on, and passes over them.
SAMPLE_ROWS, PASSES = 2_000, 4
#: Rows of the weight table.
TABLE = 1 << 16
#: Words of a stretch.
STRETCH = 128
_BREAKS = NOT_IN_NAMES | np.isin(np.arange(256), list(b"0123456789"))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for each word, and the words' bounds by text."""
    words = split_words(pc.utf8_lower(texts), breaks=_BREAKS)
    starts, ends, data = words.starts, words.ends, words.data
    middle = (starts + ends) // 2
    slices = [(starts, np.minimum(starts + 2, ends)), (starts, np.minimum(starts + 4, ends)), (np.maximum(ends - 2, starts), ends),
              (np.maximum(ends - 4, starts), ends), (np.maximum(middle - 1, starts), np.minimum(middle + 2, ends))]
    columns = [words.hashes, *(hash_slices(data, a, b) + np.uint64(977 * k + 1) for k, (a, b) in enumerate(slices))]
    return np.stack([(c >> np.uint64(7)) % np.uint64(TABLE) for c in columns], axis=1).astype(np.int64), words.bounds


def _sweep(scores: np.ndarray, moves: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Forward pass: after each word, the scaled weight of all labellings that
    end in each language.  ``fresh`` words forget what came before.

    The words are laid out in stretches.  First all stretches multiply out the
    effect of their words side by side, then the few stretch effects are
    chained, then all stretches run again from their true beginnings.
    """
    count, n = scores.shape
    rows = -(-count // STRETCH)
    padded, anew = np.ones((rows * STRETCH, n), scores.dtype), np.ones(rows * STRETCH, bool)
    padded[:count], anew[:count] = scores, fresh
    padded, anew = padded.reshape(rows, STRETCH, n).transpose(1, 0, 2).copy(), anew.reshape(rows, STRETCH).T.copy()

    def step(state: np.ndarray, k: int) -> np.ndarray:
        moved = (state.reshape(-1, n) @ moves).reshape(state.shape)
        moved[anew[k]] = state[anew[k]].sum(axis=-1, keepdims=True)
        moved *= padded[k][:, None]
        return moved / (moved.reshape(len(moved), -1) @ np.ones(moved[0].size, moved.dtype))[:, None, None]

    effect = np.broadcast_to(np.eye(n, dtype=scores.dtype), (rows, n, n)).copy()
    for k in range(STRETCH):
        effect = step(effect, k)
    enter = np.ones((rows, 1, n), scores.dtype)
    for r in range(1, rows):
        after = enter[r - 1] @ effect[r - 1]
        enter[r] = after / after.max()
    out = np.empty_like(padded)
    for k in range(STRETCH):
        enter = step(enter, k)
        out[k] = enter[:, 0]
    return out.transpose(1, 0, 2).reshape(-1, n)[:count]


@dataclass
class LanguageField:
    """Learned weights; ``moves`` are the logs of the transition weights."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def words(self, rows: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Each word's probability of each language, texts apart."""
        scores = sum(self.weights[rows[:, k]] for k in range(rows.shape[1]))
        scores = np.exp(scores - reduce(np.maximum, scores.T)[:, None]) + np.float32(1e-6)
        moves = np.exp(self.moves - self.moves.max())
        full = np.diff(limits) > 0
        first, last = np.zeros((2, len(rows)), bool)
        first[limits[:-1][full]] = last[limits[1:][full] - 1] = True
        both = _sweep(scores, moves, first) * _sweep(scores[::-1], moves.T.copy(), last[::-1])[::-1] / scores
        return both / sum(both.T)[:, None]

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean word probabilities of each text; zeros without a word."""
        rows, limits = features(texts)
        out = np.zeros((len(texts), len(self.languages)))
        full = np.diff(limits) > 0
        if full.any():
            out[full] = np.add.reduceat(self.words(rows, limits), limits[:-1][full], axis=0, dtype=np.float64) / np.diff(limits)[full][:, None]
        return out


def fit_language_field(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageField:
    """Learn from ``text`` and ``lang`` of at most ``sample_rows`` documents,
    taken in the order of a hash of their ids; rows where either is null are
    left out.  Every word of a document counts as written in its language.

    Steps follow the gradient of the likelihood: observed minus expected
    features.  Changes of language are learned from neighbouring documents of
    the sample, read as one text.
    """
    place = F.xxhash64("doc_id")
    # The hashes alone show which documents are needed; only their texts are sent.
    bound = docs.where("lang is not null").select(place.alias("place")).orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    sample = (docs.where("text is not null and lang is not null").where(place <= bound).orderBy(place, "doc_id").limit(sample_rows)
              .select(F.col("text").cast("string"), "lang").toArrow())
    languages = sorted(set(sample["lang"].to_pylist()))
    n = len(languages)
    field = LanguageField(languages, np.zeros((TABLE, n), np.float32), np.zeros((n, n), np.float32))
    if not n:
        return field
    truth = np.array([languages.index(x) for x in sample["lang"].to_pylist()])
    parts = [(features(b["text"]), at) for b, at in _with_places(sample)]
    changes = np.full((n, n), 0.5)
    for (_, limits), at in parts:
        own = np.repeat(truth[at: at + len(limits) - 1], np.diff(limits))
        np.add.at(changes, (own[:-1], own[1:]), 1)
    field.moves = np.log(changes / changes.sum(axis=1, keepdims=True)).astype(np.float32)
    for step in range(PASSES):
        for (rows, limits), at in parts:
            own = np.repeat(truth[at: at + len(limits) - 1], np.diff(limits))
            # Words by themselves: with the chain, a document's sure words would hide what the others lack.
            scores = field.weights[rows].sum(axis=1)
            error = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = -error / error.sum(axis=1, keepdims=True)
            error[np.arange(len(own)), own] += 1
            seen = np.bincount(rows.ravel(), minlength=TABLE)
            for k in range(n):
                change = np.bincount(rows.ravel(), np.repeat(error[:, k], rows.shape[1]), TABLE)
                field.weights[:, k] += (2.0 / (1 + step) * change / (seen + 5)).astype(np.float32)
    return field


def _with_places(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, int]]:
    at = 0
    for batch in by_size(table.combine_chunks().to_batches(), size=256 << 10):
        yield batch, at
        at += len(batch)


def identify_language(docs: DataFrame, field: LanguageField) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row.

    Texts that are null or without a letter get ``und`` and score 0, as do all
    texts if nothing was learned.  Ties go to the first language by name.
    Repeated rows are labelled each; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, size=1 << 20):
            shares = field.documents(batch["text"]) if field.languages else np.zeros((len(batch), 1))
            best = shares.argmax(axis=1)
            lettered = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False) & (shares.max(axis=1) > 0)
            names = [field.languages[k] if known else "und" for k, known in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()),
                                   "score": pa.array(np.where(lettered, np.clip(shares.max(axis=1), 0, 1), 0.0))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")
