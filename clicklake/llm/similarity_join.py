"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  Documents with equal sets are one entry throughout.

1. Sort each set by hash, but put tokens that many documents hold last, the most
   common ones at the very end.  Two similar sets share a token within a short
   prefix of both, and share two tokens within a prefix one token longer.  A
   passage common to many documents is only in the prefix of those that consist
   of little else, so it brings no others together.  Rare tokens
   of the prefix are indexed alone; a token that many prefixes hold is indexed
   only in combination with a second token, which keeps its lists short.
2. All sets found under one index key meet under the smallest of them; large
   meetings are dealt out as pairs of blocks.  Counts
   of tokens by hash bin give a lower bound of the difference of two sets;
   what survives the bound forms small candidate groups.
3. The sets of each candidate group are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.llm.batches import binaries, bounds, by_size, groups, lists
from clicklake.llm.components import connected_components
from clicklake.llm.id_maps import split_by_id
from clicklake.llm.phrases import mix, phrase_hashes, split_words
from clicklake.session import ensure_checkpoint_dir

#: Most tokens that can be treated as frequent; bounds the broadcast table.
FREQUENT_TOKENS = 100_000
#: A token is frequent when more prefixes than this hold it.
FREQUENT_FROM = 100
#: A token is common when at least so many texts hold it.
COMMON_FROM = 128
#: Tokens are counted by their first 35 bits, which takes little disk: 11 for the
#: block that counts them and 24, three bytes, within it.
_UNCOUNTED_BITS, _BITS_IN_BLOCK = np.uint64(29), np.uint64(24)
#: Longer sets index frequent tokens alone: their pairs would be too many.
PAIR_UP_TO = 1_000
#: Sets compared in one task at a time; larger candidate groups are dealt out
#: as pairs of blocks.
BLOCK = 20_000
#: The same for sets that meet under one index key.
MEETING = 5_000


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``length`` words
    (A-Z in lower case).  A text with fewer words has one shingle, a text
    without words none."""
    words = split_words(texts, lower=True)
    hashes = phrase_hashes(words.hashes, length)
    out = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if end - start >= length:
            out.append(np.unique(hashes[start: end - length + 1]))
        else:
            short = words.hashes[start:end]
            out.append(phrase_hashes(short, len(short)) + np.uint64(len(short)) if len(short) else short)
    return out


def _bins(tokens: np.ndarray) -> np.ndarray:
    """Counts of tokens by their last bits, modulo 256: about four a bin."""
    bins = 1 << max(4, (len(tokens) // 4).bit_length())
    return np.bincount((mix(tokens) & np.uint64(bins - 1)).astype(np.int64), minlength=bins).astype(np.uint8)


def _in_blocks(tokens: np.ndarray) -> pa.RecordBatch:
    """Tokens on their way to be counted: one row for each block."""
    counted = np.sort(tokens >> _UNCOUNTED_BITS)
    blocks, rest = counted >> _BITS_IN_BLOCK, counted.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    cuts = bounds(blocks)
    return pa.record_batch({"block": pa.array(blocks[cuts[:-1]].astype(np.int64)),
                            "tokens": binaries([rest[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])})


def _text_tokens(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            yield _in_blocks(np.concatenate([*shingle_sets(batch["text"], length), np.empty(0, np.uint64)]))
    return run


def _prefix_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _in_blocks(batch["prefix"].flatten().to_numpy().view(np.uint64))


def _count(least: int):
    """The tokens of each block that come at least ``least`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "block"):
            blocks = table["block"].to_numpy()
            for start, end in zip(bounds(blocks)[:-1].tolist(), bounds(blocks)[1:].tolist(), strict=True):
                sent = np.frombuffer(b"".join(table["tokens"][start:end].to_pylist()), np.uint8).reshape(-1, 3)
                tokens, counts = np.unique(np.pad(sent, ((0, 0), (0, 1))).view("<u4"), return_counts=True)
                often = counts >= least
                yield pa.record_batch({"token": pa.array(tokens[often].astype(np.int64) + (int(blocks[start]) << int(_BITS_IN_BLOCK))),
                                       "count": pa.array(counts[often])})
    return run


def _most_frequent(tokens: DataFrame, least: int) -> np.ndarray:
    """Tokens that come at least ``least`` times, the most frequent first."""
    counts = tokens.repartition("block").sortWithinPartitions("block").mapInArrow(_count(least), "token long, count long")
    return np.array([r.token for r in counts.orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).collect()], np.uint64)


def _find(tokens: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens are among the counted ones in ``known`` (sorted), and where."""
    if not len(known):
        return np.zeros(len(tokens), bool), np.zeros(len(tokens), np.int64)
    counted = tokens >> _UNCOUNTED_BITS
    at = np.minimum(np.searchsorted(known, counted), len(known) - 1)
    return known[at] == counted, at


def _common_last(tokens: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The tokens with those in ``common`` (sorted) at the end, by their rank."""
    known, at = _find(tokens, common)
    return np.concatenate([tokens[~known], tokens[known][np.argsort(ranks[at[known]], kind="stable")]])


def _names(sets: list[np.ndarray]) -> np.ndarray:
    """A hash of each set."""
    sizes = np.array([len(s) for s in sets], np.uint64)
    return (np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64) ^ mix(sizes)).view(np.int64)


def _describe(length: int, percent: int, common: np.ndarray, ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sets = shingle_sets(batch["text"], length)
            sizes = np.array([len(s) for s in sets], np.int64)
            prefixes = [_common_last(s, common, ranks)[: len(s) - -(-percent * len(s) // 100) + 2] for s in sets]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes), "set_id": pa.array(_names(sets)),
                "bins": binaries([_bins(s) for s in sets]),
                "prefix": lists(np.concatenate([*prefixes, np.empty(0, np.uint64)]).view(np.int64),
                                np.array([len(p) for p in prefixes], np.int64))})
    return run


def _index_keys(frequent: np.ndarray, percent: int):
    """Index keys of each set: rare tokens of its prefix alone, frequent ones
    with each later token of the prefix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for size, prefix in zip(batch["n_shingles"].to_pylist(), batch["prefix"], strict=True):
                tokens = prefix.values.to_numpy()
                least = -(-percent * size // 100)
                first = tokens[: size - least + 1]
                known = _find(first.view(np.uint64), frequent)[0]
                out = [first if size > PAIR_UP_TO else first[~known]]
                if size <= PAIR_UP_TO:
                    for at in np.flatnonzero(known):
                        pairs = tokens[at + 1:].view(np.uint64) * np.uint64(3) + mix(first[at: at + 1].view(np.uint64))
                        out.append(mix(pairs).view(np.int64))
                    if size * 100 > PAIR_UP_TO * percent:
                        out.append(first[known])
                keys.append(np.concatenate(out))
            counts = np.array([len(k) for k in keys], np.int64)
            yield pa.record_batch({"key": pa.array(np.concatenate([*keys, np.empty(0, np.int64)])),
                                   "set_id": pa.array(np.repeat(batch["set_id"].to_numpy(), counts))})
    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each index key, its smallest set with each other one; rows come
    sorted by key and set."""
    last_key = last_set = first_set = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, sets = batch["key"].to_numpy(), batch["set_id"].to_numpy()
        cuts = bounds(keys)
        heads = np.repeat(sets[cuts[:-1]], np.diff(cuts))
        if keys[0] == last_key:
            heads[: cuts[1]] = first_set
        new = sets != heads
        new[1:] &= (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
        new[0] &= (keys[0], sets[0]) != (last_key, last_set)
        last_key, last_set, first_set = keys[-1], sets[-1], heads[-1]
        found = np.unique(np.stack([heads[new], sets[new]]), axis=1)
        yield pa.record_batch({"head": pa.array(found[0]), "set_id": pa.array(found[1])})


def _differ_at_least(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Lower bound of the number of tokens only one of two sets has."""
    apart = others - one
    return np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)


def _near(percent: int):
    """Within each meeting, the sets that the bound doesn't tell apart, linked
    in chains to the smallest set of each candidate group."""
    def fold(bins: np.ndarray, to: int) -> np.ndarray:
        while len(bins) > to:
            bins = bins[: len(bins) // 2] + bins[len(bins) // 2:]
        return bins

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "part"):
            parts = table["part"].to_numpy()
            sizes, sets, bins = table["n_shingles"].to_numpy(), table["set_id"].to_numpy(), table["bins"].to_pylist()
            links = []
            for start, end in zip(bounds(parts)[:-1], bounds(parts)[1:], strict=True):
                rest = np.arange(start, end)[np.argsort(sizes[start:end], kind="stable")]
                counts = {}
                for width in {len(bins[i]) for i in rest}:
                    held = [i for i in rest if len(bins[i]) >= width]
                    counts[width] = dict(zip(held, range(len(held)), strict=True)), np.stack(
                        [fold(np.frombuffer(bins[i], np.uint8), width) for i in held])
                # Walk each candidate group: what is near a member joins, and is compared once itself.
                while len(rest):
                    queue, rest = [rest[0]], rest[1:]
                    root = queue[0]
                    while queue and len(rest):
                        one = queue.pop()
                        low, high = np.minimum(sizes[one], sizes[rest]), np.maximum(sizes[one], sizes[rest])
                        fit = np.flatnonzero(100 * low >= percent * high)
                        near = []
                        for same in (True, False):
                            part = fit[np.array([len(bins[i]) >= len(bins[one]) for i in rest[fit]], bool) == same]
                            for width in {len(bins[one])} if same else {len(bins[i]) for i in rest[part]}:
                                some = part if same else part[[len(bins[i]) == width for i in rest[part]]]
                                if len(some):
                                    where, stack = counts[width]
                                    apart = _differ_at_least(stack[where[one]], stack[[where[i] for i in rest[some]]])
                                    # |A xor B| <= (1 - t) / (1 + t) * (|A| + |B|) for similar sets.
                                    near.append(some[apart * (100 + percent) <= (100 - percent) * (sizes[one] + sizes[rest[some]])])
                        near = np.concatenate([*near, np.empty(0, np.int64)]).astype(np.int64)
                        links += [(sets[root], sets[i]) for i in rest[near]]
                        queue += rest[near].tolist()
                        rest = np.delete(rest, near)
            flat = np.array(links, np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": pa.array(flat[:, 0]), "b": pa.array(flat[:, 1])})
    return run


def _exact(length: int, percent: int):
    """Exact links within each block pair, enough to connect what is linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, "group"):
            sets = shingle_sets(table["text"], length)
            # Rows that share an id can have other texts than the one that is meant.
            meant = np.flatnonzero(_names(sets) == table["set_id"].to_numpy())
            keys, ids = table["group"].to_numpy()[meant], table["doc_id"].to_numpy()[meant]
            sets = [sets[i] for i in meant]
            links = []
            for start, end in zip(bounds(keys)[:-1].tolist(), bounds(keys)[1:].tolist(), strict=True):
                members = sets[start:end]
                sizes = np.array([len(s) for s in members])
                codes = np.unique(np.concatenate(members), return_inverse=True)[1]
                flags = np.zeros(codes.max() + 1, np.int64)
                at = np.concatenate([[0], np.cumsum(sizes)])
                rest = np.arange(len(members))
                while len(rest):
                    queue, rest = [int(rest[0])], rest[1:]
                    while queue and len(rest):
                        one = queue.pop()
                        own = codes[at[one]: at[one + 1]]
                        flags[own] = 1
                        fit = rest[100 * np.minimum(sizes[rest], sizes[one]) >= percent * np.maximum(sizes[rest], sizes[one])]
                        shared = np.array([flags[codes[at[i]: at[i + 1]]].sum() for i in fit], np.int64)
                        flags[own] = 0
                        linked = fit[100 * shared >= percent * (sizes[fit] + sizes[one] - shared)]
                        links += [(ids[start + one], ids[start + i]) for i in linked]
                        queue += linked.tolist()
                        rest = np.setdiff1d(rest, linked, assume_unique=True)
            flat = np.array(links, np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": pa.array(flat[:, 0]), "b": pa.array(flat[:, 1])})
    return run


def describe_sets(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """The shingle set of each row: its size, name, counts by bin and prefix."""
    # A text with so many copies that they alone would make its tokens common counts once.
    digest = F.xxhash64("text").alias("digest")
    copied = docs.groupBy(digest).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where(F.col("n") >= COMMON_FROM)
    texts = docs.select("doc_id", "text", digest).join(F.broadcast(copied), "digest", "left").where("first is null or first = doc_id")
    common = _most_frequent(texts.select("text").mapInArrow(_text_tokens(length), "block long, tokens binary"), COMMON_FROM)
    order = np.argsort(common)
    return docs.mapInArrow(_describe(length, percent, common[order], -order), "doc_id long, n_shingles long, set_id long, bins binary, prefix array<long>")


def meetings(sets: DataFrame, percent: int) -> DataFrame:
    """Which sets are to be compared with each other: those of equal ``head``."""
    ensure_checkpoint_dir(sets.sparkSession)
    frequent = np.sort(_most_frequent(sets.select("prefix").mapInArrow(_prefix_tokens, "block long, tokens binary"), FREQUENT_FROM + 1))
    index = sets.select("n_shingles", "set_id", "prefix").mapInArrow(_index_keys(frequent, percent), "key long, set_id long")
    met = index.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_meet, "head long, set_id long").distinct().checkpoint()
    return met.union(met.select("head", F.col("head").alias("set_id")).distinct())


def _dealt(members: DataFrame, group: str, size: int) -> DataFrame:
    """``members`` with a column ``part``: groups of more than ``size`` sets come
    as pairs of blocks, so that any two sets share a part."""
    blocks = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("n_blocks"))
    return (members.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("set_id"), "n_blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumn("part", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))).drop("n_blocks", "own", "other"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    shingle set) and ``component_id``, the smallest doc_id that links reach.

    Only ``doc_id`` and ``text`` are read; other columns may have any name.
    Null, empty and blank texts have no shingles and link with nothing; a text
    with fewer words than a shingle counts as one shingle.  Repeated rows of
    one doc_id are linked like copies.  A row without an id joins the group of
    rows with an equal set, or none (a null component).  An empty table gives no
    rows.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = describe_sets(docs, shingle_words, percent).checkpoint()

    # Equal sets are one entry, named by the smallest document that has it.
    entry = F.min_by(F.struct("doc_id", "n_shingles", "bins", "prefix"), "doc_id")
    chosen = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(entry.alias("e")).select("set_id", "e.*").withColumnRenamed("doc_id", "first_doc").checkpoint()
    entries = chosen.select("set_id", "first_doc")

    met = _dealt(meetings(chosen, percent), "head", MEETING).select("part", "set_id")
    near = (met.join(chosen.select("set_id", "n_shingles", "bins"), "set_id")
            .repartition("part").sortWithinPartitions("part").mapInArrow(_near(percent), "a long, b long"))

    candidates = connected_components(near).withColumnRenamed("node", "set_id").join(entries, "set_id").checkpoint()
    dealt = _dealt(candidates, "root", BLOCK).select("set_id", F.col("first_doc").alias("doc_id"), F.col("part").alias("group"))
    compared = split_by_id(docs, candidates.select(F.col("first_doc").alias("doc_id")))[0]
    links = (compared.withColumn("digest", F.xxhash64("text")).join(dealt, "doc_id")
             .dropDuplicates(["group", "set_id", "digest"]).drop("digest").repartition("group").sortWithinPartitions("group")
             .mapInArrow(_exact(shingle_words, percent), "a long, b long"))

    # Copies and repeated rows follow the first document with their set.
    component = connected_components(links).select(F.col("node").alias("first_doc"), "root")
    named = entries.join(component, "first_doc", "left").select("set_id", F.coalesce("root", "first_doc").alias("root"))
    return (described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("root")), "doc_id").alias("component_id")))
