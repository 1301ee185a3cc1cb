"""How far the sources of a language differ in their words.

The first pass over the texts finds, exactly, the terms that enough documents of
a language have.  These get a perfect hash, in shards of limited size, which the
second pass holds in memory: it counts by adding to dense slots, one per term and
group (language and source), so only small numbers are shuffled.  Shares
are integers in billionths; sources are compared block by block of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.batches import bounds, by_size
from clicklake.llm.perfect_hash import PerfectHash, build, string_hashes
from clicklake.llm.phrases import split_words
from clicklake.session import ensure_checkpoint_dir

#: Terms of one shard, on average.
SHARD = 50_000
#: Terms that a pass over the texts holds in memory; more take another pass.
TERMS_A_PASS = 2_000_000
#: Counts that a task holds before it sends them on.
SLOTS = 8_000_000
#: Counts (of all sources of a language) compared in one task.
CELLS = 2_000_000
#: Added to every count.
SMOOTHING = 5
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _terms(batches: Iterator[pa.RecordBatch], keys: list[str]):
    """For each batch and group of ``keys`` in it: the group, the batch's
    different terms, and term number and document of each term in the group."""
    for batch in by_size(batches):
        batch = batch.sort_by([(k, "ascending") for k in keys])
        words = split_words(batch["text"], lower=True, breaks=_NO_LETTER)
        lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        letters = words.data[~_NO_LETTER[words.data]]
        terms = pa.Array.from_buffers(pa.large_string(), len(words.starts), [None, pa.py_buffer(lengths), pa.py_buffer(letters)]).dictionary_encode()
        codes, documents = terms.indices.to_numpy(), np.repeat(np.arange(len(batch)), np.diff(words.bounds))
        values = pa.table({k: batch[k].dictionary_encode().indices for k in keys})
        groups = np.zeros(len(batch), np.int64)
        for k in keys:
            groups = groups * len(batch) + values[k].to_numpy()
        edges = bounds(groups)
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            here = slice(words.bounds[start], words.bounds[end])
            yield tuple(batch[k][start].as_py() for k in keys), terms.dictionary, codes[here], documents[here]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (lang,), terms, codes, documents in _terms(batches, ["lang"]):
        once = np.unique(documents * len(terms) + codes) % max(1, len(terms))
        numbers, counts = np.unique(once, return_counts=True)
        yield pa.record_batch({"lang": pa.array([lang]).take(pa.array(np.zeros(len(numbers), int))), "term": terms.take(pa.array(numbers)).cast(pa.string()), "documents": counts})


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes >> np.uint64(20)) % np.uint64(shards)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            shard = _shard_of(string_hashes(batch["term"]), batch["shards"].to_numpy().astype(np.uint64)) if len(batch) else []
            yield pa.record_batch({"lang": batch["lang"], "shard": np.asarray(shard, np.int64), "term": batch["term"]})


def _build(shard: pa.Table) -> pa.Table:
    made = build(shard["term"].combine_chunks())
    return pa.table({"lang": shard["lang"].slice(0, 1), "shard": shard["shard"].slice(0, 1), "terms": pa.ListArray.from_arrays([0, len(made.keys)], made.keys),
                     "levels": pa.array([[np.packbits(bits).tobytes() for bits in made.levels]]), "sizes": pa.array([[len(bits) for bits in made.levels]])})


def frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Per language, shards of the terms that at least ``min_documents`` of its
    documents have: ``terms`` by number within the shard and the perfect hash,
    ``first`` (the shard's first number in its language)."""
    counted = docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, documents long")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).drop("documents").checkpoint()
    shards = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD).alias("shards"))
    dealt = kept.join(shards, "lang").mapInArrow(_deal, "lang string, shard long, term string")
    built = dealt.groupBy("lang", "shard").applyInArrow(_build, "lang string, shard long, terms array<string>, levels array<binary>, sizes array<long>").checkpoint()
    before = Window.partitionBy("lang").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = built.select("lang", "shard", F.size("terms").alias("n"))
    sizes = sizes.select("lang", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return built.join(sizes.join(shards, "lang"), ["lang", "shard"])


def _recount(shards: dict[str, list[tuple[int, int, PerfectHash]]], parts: dict[str, int]):
    """Count the shards' terms in dense slots for each group of a task."""
    lengths = {lang: sum(len(s[2].keys) for s in held) for lang, held in shards.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[tuple[str, str], np.ndarray] = {}

        def counts() -> Iterator[pa.RecordBatch]:
            for (lang, source), held in slots.items():
                used, at = np.flatnonzero(held), 0
                numbers = np.empty(len(held), np.int64)
                for _, first, made in shards[lang]:
                    numbers[at: at + len(made.keys)] = first + np.arange(len(made.keys))
                    at += len(made.keys)
                same = pa.array(np.zeros(len(used), int))
                yield pa.record_batch({"lang": pa.array([lang]).take(same), "source": pa.array([source]).take(same), "number": numbers[used], "n": held[used]})
            slots.clear()

        for (lang, source), terms, codes, _ in _terms(batches, ["lang", "source"]):
            if lang not in shards:
                continue
            if (lang, source) not in slots:
                if slots and sum(map(len, slots.values())) + lengths[lang] > SLOTS:
                    yield from counts()
                slots[lang, source] = np.zeros(lengths[lang], np.int64)
            used, n = np.unique(codes, return_counts=True)
            strings = terms.take(pa.array(used))
            hashes, at = string_hashes(strings), 0
            shard = _shard_of(hashes, parts[lang])
            for number, _, made in shards[lang]:
                here = np.flatnonzero(shard == number)
                found = made.find(strings.take(pa.array(here)), hashes[here])
                slots[lang, source][at + found[found >= 0]] += n[here[found >= 0]]
                at += len(made.keys)
        yield from counts()
    return run


def _place(lang: Column, shard: Column) -> Column:
    return F.struct(lang.alias("lang"), shard.cast("long").alias("shard"))


def term_counts(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """Occurrences of the shards' terms: ``lang``, ``source``, ``number`` (of
    the term in its language), ``n``; one pass over the texts for every
    ``TERMS_A_PASS`` terms."""
    passes, held = [[]], 0
    for row in shards.select("lang", "shard", F.size("terms").alias("n")).orderBy("lang", "shard").collect():
        if held and held + row.n > TERMS_A_PASS:
            passes.append([])
            held = 0
        passes[-1].append((row.lang, row.shard))
        held += row.n
    out = None
    for chosen in passes:
        made, parts = {}, {}
        first, last = (_place(*map(F.lit, s)) for s in ((chosen[0], chosen[-1]) if chosen else (("", 0), ("", -1))))
        for r in shards.where(_place(F.col("lang"), F.col("shard")).between(first, last)).orderBy("lang", "shard").collect():
            levels = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool) for bits, size in zip(r.levels, r.sizes, strict=True)]
            made.setdefault(r.lang, []).append((r.shard, r.first, PerfectHash(levels, pa.array(r.terms, pa.large_string()))))
            parts[r.lang] = r.shards
        counted = docs.mapInArrow(_recount(made, parts), "lang string, source string, number long, n long")
        out = counted if out is None else out.unionByName(counted)
    return out.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 5) / (total + 5 * terms)), by long division
    so that no product overflows."""
    whole = total + SMOOTHING * terms
    rest, out = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


def _compare(top: int):
    """Differences of the sources over one block of a language's terms: sums
    for each pair of sources (``other``), and each source's leading terms."""
    def run(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
        groups = groups.sort_by("source")
        names, totals = groups["source"].combine_chunks(), groups["total"].to_pylist()
        head = {c: groups[c][0].as_py() for c in ("lang", "terms", "lang_total", "width")}
        first = key[1].as_py() * head["width"]
        cells = np.zeros((len(names), min(head["width"], head["terms"] - first)), np.int64)
        if counts.num_rows:
            cells[pc.index_in(counts["source"], value_set=names).to_numpy(), counts["number"].to_numpy() - first] = counts["n"].to_numpy()
        own = np.stack([shares(row, total, head["terms"]) for row, total in zip(cells, totals, strict=True)])
        all_ = shares(cells.sum(axis=0), head["lang_total"], head["terms"])
        sources, others, numbers, values = [], [], [], []
        for i in range(len(names)):
            sums = np.delete(np.abs(own - own[i]).sum(axis=1), i)
            more = np.where(cells[i] > 0, own[i] - all_, 0)
            leading = np.flatnonzero(more > 0)
            if len(leading) > top:  # ties with the last one stay
                leading = leading[more[leading] >= np.partition(more[leading], -top)[-top]]
            sources.append(np.full(len(sums) + len(leading), i))
            others += [np.delete(np.arange(len(names)), i), np.full(len(leading), -1)]
            numbers += [np.full(len(sums), -1), first + leading]
            values += [sums, more[leading]]
        other = np.concatenate(others)
        return pa.table({"lang": pa.array([head["lang"]] * len(other), pa.string()), "source": names.take(pa.array(np.concatenate(sources))),
                         "other": names.take(pa.array(other, mask=other < 0)), "number": np.concatenate(numbers), "value": np.concatenate(values)})
    return run


def compare_sources(docs: DataFrame, min_documents: int = 30, top: int = 50) -> DataFrame:
    """Rank what sets each source of a language apart: ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of letters and non-ASCII characters with A-Z lower-cased;
    those in at least ``min_documents`` documents of a language are compared.
    A share is a term's smoothed part of all such terms, in billionths.  Part
    ``pair`` gives each other source of the language with the sum of the
    differences of all shares; part ``term`` the up to ``top`` terms whose share
    exceeds the language's most.  Ties are ranked by item.

    The table has ``text``, ``lang`` and ``source``; other columns are ignored.
    Nulls count as empty text.  Groups without any text are compared too; a
    language with one source has no pairs; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    shards = frequent_terms(docs, min_documents)
    counts = term_counts(docs, shards).checkpoint()

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = shards.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.greatest(F.lit(1), F.floor(F.lit(CELLS) / F.count(F.lit(1)))).alias("width"))
    langs = langs.join(terms, "lang", "left").fillna(0, ["terms"]).checkpoint()
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0).cast("long"), F.ceil(F.col("terms") / F.col("width")) - 1)))
    groups = groups.join(langs, "lang").withColumn("block", blocks)
    cells = counts.join(langs.select("lang", "width"), "lang").withColumn("block", F.floor(F.col("number") / F.col("width"))).drop("width")
    found = (cells.groupBy("lang", "block").cogroup(groups.groupBy("lang", "block"))
             .applyInArrow(_compare(top), "lang string, source string, other string, number long, value long").checkpoint())

    pairs = found.where("other is not null").groupBy("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    names = shards.select("lang", "first", F.posexplode("terms").alias("place", "item")).select("lang", (F.col("first") + F.col("place")).alias("number"), "item")
    leading = found.where("other is null").join(names, ["lang", "number"]).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(leading).withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
