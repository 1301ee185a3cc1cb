"""Toxicity of documents by a weighted finite-state pattern grammar.

A lexicon maps words to symbols: insults and threats are learned from labelled
documents (as whole words or word beginnings), while targets, negations and
verbs of reported speech are closed word lists.  Small transducers read a
clause's symbols one by one: the negation, reported-speech and target machines
are composed into one machine whose states remember what each of them has
seen, and whose outputs are patterns such as "negated insult".  A pattern's
weight is how strongly labelled documents with it lean to toxic, so a single
word does not decide: its clause does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import bounds, by_size
from clicklake.llm.phrases import NOT_IN_NAMES, Words, hash_slices, split_words
from clicklake.session import ensure_checkpoint_dir

#: Most labelled documents that a grammar is fitted on.
SAMPLE_ROWS = 20_000
#: Most learned words and word beginnings.
LEXICON_ROWS = 20_000
#: Least toxic share among the documents with a learned word.
PURITY = 0.9
#: Bytes of the word beginnings that can be learned; 0 stands for whole words.
BEGINNINGS = (0, 4, 5, 6, 7)
#: Expected number of words learned by chance.
CHANCE_WORDS = 0.05

OTHER, TARGET, NEGATION, REPORT, INSULT, THREAT = range(6)
#: English, German, French and Spanish words of the closed classes.
WORDS = {
    TARGET: "you your yours yourself du dich dir dein deine ihr euch euer tu toi ton ta tes vous votre vos ti tus usted ustedes vosotros",
    NEGATION: "not no never neither nor without nicht kein keine nie niemals ohne ne pas jamais sans nunca jamás ni sin",
    REPORT: "said says wrote writes told claimed called quoted sagte schrieb behauptete dit disait écrit dijo dice escribió",
    THREAT: "kill hurt destroy beat shoot stab töten umbringen schlagen tuer frapper matar golpear",
}
#: Words that a negation reaches.
NEGATION_REACH = 3
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))


def _hashes(words: Words, size: int) -> np.ndarray:
    """Hashes of all words' first ``size`` bytes (0: of the whole words)."""
    if not size:
        return words.hashes
    return hash_slices(words.data, words.starts, np.minimum(words.starts + size, words.ends)) + np.uint64(size)


def _names(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), breaks=NOT_IN_NAMES)


def negation_machine(state: int, symbol: int) -> tuple[int, bool]:
    """State: how many words the last negation still reaches."""
    return (NEGATION_REACH, False) if symbol == NEGATION else (max(0, state - 1), state > 0)


def report_machine(state: int, symbol: int) -> tuple[int, bool]:
    """State: whether a verb of reported speech came before."""
    return int(state or symbol == REPORT), bool(state)


def target_machine(state: int, symbol: int) -> tuple[int, bool]:
    """State: whether somebody was addressed before."""
    return int(state or symbol == TARGET), bool(state)


MACHINES = {"negated": negation_machine, "reported": report_machine, "targeted": target_machine}


def compose(machines: dict) -> tuple[list[list[int]], list[list[str]]]:
    """One machine for all: next state and output, by state and symbol.  An
    insult or threat gives a pattern named by the marks of all machines."""
    states, steps, outputs = {(0,) * len(machines): 0}, [], []
    for state in (order := list(states)):
        steps.append([])
        outputs.append([])
        for symbol in range(6):
            moves = [m(s, symbol) for m, s in zip(machines.values(), state, strict=True)]
            after = tuple(s for s, _ in moves)
            if after not in states:
                states[after] = len(states)
                order.append(after)
            marks = [name for name, (_, mark) in zip(machines, moves, strict=True) if mark]
            steps[-1].append(states[after])
            outputs[-1].append(" ".join([*marks, "insult" if symbol == INSULT else "threat"]) if symbol >= INSULT else "")
    return steps, outputs


STEPS, OUTPUTS = compose(MACHINES)


@dataclass
class Grammar:
    """Learned words (hashes by length of the beginning) and, for each pattern,
    the probability that a document with it is toxic; "" is for none."""

    lexicon: dict[int, np.ndarray]
    patterns: dict[str, float]

    def symbols(self, words: Words) -> np.ndarray:
        out = np.zeros(len(words.starts), np.int8)
        for symbol, listed in WORDS.items():
            known = split_words(pa.array([listed])).hashes
            out[np.isin(words.hashes, known)] = symbol
        for size, known in self.lexicon.items():
            out[np.isin(_hashes(words, size), known)] = INSULT
        return out

    def matches(self, texts: pa.Array) -> list[list[str]]:
        """The patterns of each text, one for each insult or threat."""
        words = _names(texts)
        symbols = self.symbols(words)
        found: list[list[str]] = [[] for _ in range(len(texts))]
        hits = np.flatnonzero(symbols >= INSULT)
        if not len(hits):
            return found
        clause = np.cumsum(_CLAUSE_ENDS[words.data], dtype=np.int64)[words.starts]
        clause += np.repeat(np.arange(len(texts)), np.diff(words.bounds))  # a new text is a new clause
        first = np.searchsorted(clause, np.unique(clause[hits]))
        last = np.searchsorted(clause, np.unique(clause[hits]), side="right")
        document = np.searchsorted(words.bounds, first, side="right") - 1
        for d, start, end in zip(document.tolist(), first.tolist(), last.tolist(), strict=True):
            state = 0
            for symbol in symbols[start:end].tolist():
                if symbol >= INSULT:
                    found[d].append(OUTPUTS[state][symbol])
                state = STEPS[state][symbol]
        return found

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text: its matches count as independent hints."""
        none = self.patterns[""]
        out = np.full(len(texts), none)
        for d, found in enumerate(self.matches(texts)):
            if found:
                out[d] = 1 - np.prod([1 - self.patterns.get(p, none) for p in found])
        return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word or word beginning, toxic and other ones."""
    for batch in by_size(batches):
        toxic = batch["toxic"].to_numpy()
        words = _names(batch["text"])
        document = np.repeat(np.arange(len(toxic)), np.diff(words.bounds))
        for size in BEGINNINGS:
            hashes = _hashes(words, size)
            order = np.lexsort((document, hashes))
            hashes, marks = hashes[order], document[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (marks[1:] != marks[:-1])
            hashes, marks = hashes[new], toxic[marks[new]]
            cuts = bounds(hashes)[:-1]
            bad = np.add.reduceat(marks, cuts) if len(cuts) else marks
            yield pa.record_batch({"size": pa.array(np.full(len(cuts), size, np.int32)), "word": pa.array(hashes[cuts].view(np.int64)),
                                   "toxic": pa.array(bad.astype(np.int64)), "rows": pa.array(np.diff(np.append(cuts, len(hashes))).astype(np.int64))})


def _leaning(counts: DataFrame, share: float, evidence: float) -> dict[int, np.ndarray]:
    """Words of ``counts`` (``t`` toxic ones of ``n``) that lean to toxic by at
    least ``evidence`` in log-likelihood ratio against the usual ``share``."""
    part, other = F.col("t") / F.col("n"), F.col("n") - F.col("t")
    ratio = 2 * (F.col("t") * F.log(part / share) + F.when(other > 0, other * F.log((1 - part) / (1 - share))).otherwise(0.0))
    lexicon = defaultdict(list)
    for size, word in counts.where((part >= PURITY) & (ratio > evidence)).orderBy(ratio.desc(), "word").limit(LEXICON_ROWS).select("size", "word").collect():
        lexicon[size].append(word)
    return {size: np.array(words, np.int64).view(np.uint64) for size, words in lexicon.items()}


def fit_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn words and pattern weights from at most ``sample_rows`` labelled
    documents, taken in the order of a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out;
    of contradicting rows the toxic one counts).  Without labelled documents
    nothing is learned and every score is low.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(labels), "doc_id")
    sample = sample.select("text", "toxic").checkpoint()
    total = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rows, toxic = total[0], total[1]
    if not toxic or toxic == rows:
        return Grammar({}, {"": 0.01})
    share = toxic / rows
    counts = sample.mapInArrow(_count_words, "size int, word long, toxic long, rows long").groupBy("size", "word").agg(F.sum("toxic").alias("t"), F.sum("rows").alias("n")).checkpoint()
    evidence = 2 * log((counts.count() + 1) / CHANCE_WORDS)
    likely = _leaning(counts, share, evidence)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            words = _names(batch["text"])
            document = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
            for size, known in likely.items():
                hashes = _hashes(words, size)
                at = np.flatnonzero(np.isin(hashes, known))
                yield pa.record_batch({"size": pa.array(np.full(len(at), size, np.int32)), "word": pa.array(hashes[at].view(np.int64)),
                                       "before": pa.array(words.hashes[at - 1].view(np.int64)), "toxic": batch["toxic"].take(pa.array(document[at]))})

    # A text copied with changes repeats its words, but always after the same words.
    contexts = (sample.mapInArrow(count_contexts, "size int, word long, before long, toxic long").groupBy("size", "word", "before").agg(F.max("toxic").alias("toxic"))
                .groupBy("size", "word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")))
    grammar = Grammar(_leaning(contexts, share, evidence), {"": share})

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            found = [(p, t) for ps, t in zip(grammar.matches(batch["text"]), batch["toxic"].to_pylist(), strict=True) for p in set(ps) or {""}]
            yield pa.record_batch({"pattern": pa.array([p for p, _ in found], pa.string()), "toxic": pa.array([t for _, t in found], pa.int64())})

    seen = sample.mapInArrow(count_patterns, "pattern string, toxic long").groupBy("pattern").agg(F.sum("toxic"), F.count("*")).collect()
    by_word = defaultdict(lambda: [0, 0])
    for pattern, t, n in seen:
        by_word[pattern.rpartition(" ")[2]][0] += t
        by_word[pattern.rpartition(" ")[2]][1] += n
    # A rare pattern leans on all patterns with its last symbol.
    usual = {word: (t + share) / (n + 1) for word, (t, n) in by_word.items()}
    return Grammar(grammar.lexicon, {"": usual.get("", share)} | {p: (t + 2 * usual[p.rpartition(" ")[2]]) / (n + 2) for p, t, n in seen})


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of each
    row of ``docs``.  Null and empty texts get the score of texts without any
    pattern; repeated rows are scored each; an empty table gives no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            scores = grammar.scores(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores), "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The rows of ``docs``, with all their columns, that don't read as toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks left in this worker
        for batch in by_size(batches):
            yield batch.filter(pa.array(grammar.scores(batch["text"]) < 0.5))

    return docs.mapInArrow(run, docs.schema)
