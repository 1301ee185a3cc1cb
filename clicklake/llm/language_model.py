"""How probable texts are, by a maximum-entropy model of their words.

A word's probability is that of its class after the words before it, times the
word's share of its class.  Classes group word endings that follow similar
words, so words never seen have one too.  The class is drawn from a softmax over
summed weights of hashed features: the word before, the two before (n-grams),
and the second and third before alone (skips).

Tasks train on their own texts by gradient steps, and what they learned is
averaged, each weight by how often a task met its feature; the next part of the
texts starts from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import by_size, lists
from clicklake.llm.phrases import mix, split_words
from clicklake.session import ensure_checkpoint_dir

#: Count given to every word, and to all unseen ones together.
SMOOTHING = 0.1
#: Hashed word endings (0 is a text's end), and those told apart in what precedes them.
ENDINGS, BEFORE = 4096, 64
CLASSES = 32
#: Training tokens for each row of weights, and the least and most rows (powers of two).
TOKENS_A_ROW, LEAST_ROWS, MOST_ROWS = 2048, 10, 19
#: Parts of the texts trained on one after the other.
ROUNDS = 2
#: Tokens of one gradient step, and its size.
STEP, RATE = 4096, 0.2
#: Most words whose counts are held in memory; others are looked up by a join.
FREQUENT = 1 << 20
#: Rows of weights averaged as one record.
BLOCK = 512
_END = np.uint64(0x6A09E667F3BCC909)


@dataclass
class Tokens:
    """Words and text ends of a batch: hash, ending and text of each."""

    hashes: np.ndarray
    endings: np.ndarray
    texts: np.ndarray
    counts: np.ndarray  # by text

    def contexts(self) -> np.ndarray:
        """(feature, token) hashes of what precedes each token in its text."""
        before = np.zeros((3, len(self.hashes)), np.uint64)
        for back in (1, 2, 3):
            inside = self.texts[back:] == self.texts[:-back]
            before[back - 1, back:] = self.hashes[:-back] * inside
        one, two, three = before
        return np.stack([mix(one + np.uint64(1)), mix(one * np.uint64(31) + two), mix(two + np.uint64(2)), mix(three + np.uint64(3))])


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts, lower=True)
    code = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        code = code * np.uint64(257) + np.where(at >= words.starts, words.data[np.maximum(at, 0)] + np.uint64(1), np.uint64(0)) if len(at) else code
    ends, counts = words.bounds[1:], np.diff(words.bounds) + 1
    endings = (mix(code) % np.uint64(ENDINGS - 1)).astype(np.int64) + 1
    return Tokens(np.insert(words.hashes, ends, _END), np.insert(endings, ends, 0), np.repeat(np.arange(len(texts)), counts), counts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens by word, and (with ending -1) how often endings follow others."""
    pairs = np.zeros(ENDINGS * BEFORE, np.int64)
    for batch in by_size(batches):
        tokens = tokenize(batch["text"])
        before = np.concatenate([[0], tokens.endings[:-1]]) % BEFORE  # a text begins as after an end
        pairs += np.bincount(tokens.endings * BEFORE + before, minlength=len(pairs))
        found = pa.table({"word": tokens.hashes.view(np.int64), "ending": tokens.endings.astype(np.int32)}).group_by(["word", "ending"]).aggregate([([], "count_all")])
        yield from found.rename_columns(["word", "ending", "n"]).to_batches()
    used = np.flatnonzero(pairs)
    yield pa.record_batch({"word": used, "ending": np.full(len(used), -1, np.int32), "n": pairs[used]})


def group_endings(pairs: np.ndarray) -> np.ndarray:
    """The class of each ending: k-means over what precedes it.  Class 0 is
    that of a text's end."""
    weight = pairs.sum(axis=1)
    points = np.sqrt(pairs / np.maximum(weight, 1)[:, None])
    order = np.argsort(-weight[1:], kind="stable")[: 8 * CLASSES] + 1
    centres, gap = [points[order[0]]], np.full(len(order), np.inf)
    while len(centres) < CLASSES - 1:  # frequent endings far from all centres so far
        gap = np.minimum(gap, ((points[order] - centres[-1]) ** 2).sum(axis=1))
        centres.append(points[order[np.argmax(gap * weight[order])]])
    centres = np.array(centres)
    for _ in range(20):
        nearest = np.argmax(points @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        for c in range(len(centres)):
            mine = (nearest == c) & (weight > 0)
            if mine[1:].any():
                centres[c] = np.average(points[1:][mine[1:]], axis=0, weights=weight[1:][mine[1:]])
    nearest[0] = -1
    return nearest + 1


@dataclass
class Parameters:
    tokens: int
    words: int
    frequent: tuple[np.ndarray, np.ndarray]  # hashes, counts
    classes: np.ndarray  # by ending
    prior: np.ndarray  # log share of each class
    within: np.ndarray  # log10 of what a class's counts are divided by
    weights: np.ndarray  # row, class

    def rows(self, contexts: np.ndarray) -> np.ndarray:
        return (contexts % np.uint64(len(self.weights))).astype(np.int64)


@dataclass
class LanguageModel:
    counts: DataFrame  # word (hash), n
    parameters: Parameters


def _odds(model: Parameters, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """(class, token): probability of each class, from the (feature, token) rows
    of weights."""
    scores = weights.take(rows[0], axis=0)
    for feature in rows[1:]:
        scores += weights.take(feature, axis=0)
    scores = scores.T + model.prior[:, None].astype(np.float32)
    np.exp(scores - scores.max(axis=0), out=scores)
    return scores / scores.sum(axis=0)


def _train(model: Parameters):
    """Gradient steps over a task's texts; gives the rows of weights it met,
    multiplied by how often, and how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, met = model.weights.astype(np.float32), np.zeros(len(model.weights), np.int64)
        flat, columns = weights.reshape(-1), np.arange(CLASSES)
        for batch in by_size(batches):
            tokens = tokenize(batch["text"])
            contexts, classes = model.rows(tokens.contexts()), model.classes[tokens.endings]
            for start in range(0, len(classes), STEP):
                rows, right = contexts[:, start: start + STEP], classes[start: start + STEP]
                error = _odds(model, weights, rows)
                error[right, np.arange(len(right))] -= 1
                error = np.ascontiguousarray(error.T)
                for feature in rows:
                    np.add.at(met, feature, 1)
                    pace = (-RATE / np.sqrt(met[feature])).astype(np.float32)
                    np.add.at(flat, (feature[:, None] * CLASSES + columns).ravel(), (error * pace[:, None]).ravel())
        for first in range(0, len(weights), BLOCK):
            used = first + np.flatnonzero(met[first: first + BLOCK])
            if len(used):
                yield pa.record_batch({"block": pa.array([first // BLOCK]), "rows": lists(used.astype(np.int32), [len(used)]), "met": lists(met[used], [len(used)]),
                                       "weights": pa.array([weights[used].astype(np.float16).tobytes()])})
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's weights, averaged over the tasks; records are added up as
    they come."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for record in range(len(batch)):
            block = batch["block"][record].as_py()
            total, met = sums.setdefault(block, (np.zeros((BLOCK, CLASSES)), np.zeros(BLOCK)))
            rows, times = (batch[c][record].values.to_numpy() for c in ("rows", "met"))
            total[rows - block * BLOCK] += np.frombuffer(batch["weights"][record].as_py(), np.float16).reshape(-1, CLASSES) * times[:, None].astype(float)
            met[rows - block * BLOCK] += times
    for block, (total, met) in sums.items():
        used = np.flatnonzero(met)
        yield pa.record_batch({"block": pa.array([block]), "rows": lists((block * BLOCK + used).astype(np.int32), [len(used)]), "met": lists(met[used].astype(np.int64), [len(used)]),
                               "weights": pa.array([(total[used] / met[used, None]).astype(np.float16).tobytes()])})


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words above a count that at most ``FREQUENT``
    words reach, from the number of words by count to two digits."""
    scale = F.pow(F.lit(10), F.greatest(F.lit(0), F.floor(F.log10("n")) - 1))
    level = (F.floor(F.col("n") / scale) * scale).cast("long")
    least, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        held += row.words
        if held > FREQUENT:
            break
        least = row.level
    found = counts.where(F.col("n") >= least if least else F.lit(False)).select("word", "n").toArrow()
    return found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from every text of ``docs``; a null text is an empty one."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("text")
    record = "block long, rows array<int>, met array<long>, weights binary"
    found = texts.mapInArrow(_count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")).checkpoint()
    counts = found.where("ending >= 0").select("word", "ending", "n")
    pairs = np.zeros(ENDINGS * BEFORE, np.int64)
    for row in found.where("ending < 0").select("word", "n").toArrow().to_batches():
        pairs[row["word"].to_numpy()] = row["n"].to_numpy()
    classes = group_endings(pairs.reshape(ENDINGS, BEFORE))
    tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n"), F.count(F.lit(1))).collect():
        tokens[classes[row[0]]] += row[1]
        words[classes[row[0]]] += row[2]
    total = int(tokens.sum())
    rows = 1 << min(MOST_ROWS, max(LEAST_ROWS, (total // TOKENS_A_ROW).bit_length()))
    outcomes = words + 1  # a class's words and all unseen ones; a text's end is alone in its class
    outcomes[0] = 1
    model = Parameters(total, int(words.sum()), _frequent(counts), classes, np.log((tokens + 1) / (total + CLASSES)),
                       np.log10(tokens + SMOOTHING * outcomes), np.zeros((rows, CLASSES), np.float16))
    for part in range(ROUNDS):
        here = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part).select("text")
        learned = here.mapInArrow(_train(model), record).repartition("block").mapInArrow(_average, record)
        weights = model.weights.copy()
        for batch in learned.toArrow().to_batches():
            for values, at in zip(batch["weights"], batch["rows"], strict=True):
                weights[at.values.to_numpy()] = np.frombuffer(values.as_py(), np.float16).reshape(-1, CLASSES)
        model.weights = weights
    return LanguageModel(counts.select("word", "n"), model)


def _score(model: Parameters):
    """What needs no join: token and class terms, counts of frequent words,
    and each text's other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, listed = model.weights.astype(np.float32), pd.Index(model.frequent[0])
        logs = np.log10(np.append(model.frequent[1], 0) + SMOOTHING)
        for batch in by_size(batches):
            tokens = tokenize(batch["text"])
            rows, classes = model.rows(tokens.contexts()), model.classes[tokens.endings]
            chosen = np.empty(len(classes))
            for start in range(0, len(classes), STEP):
                right = classes[start: start + STEP]
                chosen[start: start + STEP] = _odds(model, weights, rows[:, start: start + STEP])[right, np.arange(len(right))]
            place = listed.get_indexer(tokens.hashes)
            by_text = lambda values: np.bincount(tokens.texts, values, len(batch))
            rare = np.flatnonzero(place < 0)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": tokens.counts.astype(np.int64), "known": by_text(place >= 0).astype(np.int64),
                "logs": by_text(np.where(place >= 0, logs[place], 0)), "classes": by_text(np.log10(chosen) - model.within[classes]),
                "rare": lists(tokens.hashes[rare].view(np.int64), np.bincount(tokens.texts[rare], minlength=len(batch)))})
    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row: ``doc_id``, ``n_tokens`` (words and the text's end),
    ``n_known`` (those the model was trained on), ``train_tokens``,
    ``base_score`` (log10 probability by word counts alone) and ``score`` (by
    the model).

    The table has ``doc_id`` and ``text``; other columns are ignored.  Null and
    empty texts hold their end only.  Rows with null or repeated ids are scored
    like others.  After training on an empty table all words are unseen.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, logs double, classes double, rare array<long>"
    scored = docs.select("doc_id", "text").mapInArrow(_score(model.parameters), schema).checkpoint().withColumn("row", F.monotonically_increasing_id())
    words = scored.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
    rare = words.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("rare_logs"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    learned = model.parameters
    every = float(np.log10(learned.tokens + SMOOTHING * (learned.words + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(learned.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * every).alias("base_score"), (logs + F.col("classes")).alias("score"))
