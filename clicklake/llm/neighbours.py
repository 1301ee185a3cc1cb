"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each table cuts a few random projections of the vectors into cells; vectors
with equal cells share a bucket.  A query visits its own bucket and those its
neighbours most likely fell into: moves to neighbouring cells are taken in the
order of the squared distances to the borders they cross.  How many buckets it
visits is set by the recall on a sample.  Candidates of all tables are ranked
by their exact distance.  Hashing finds neighbours only up to some distance; queries
that lie farther from the others are compared with all vectors, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.batches import lists
from clicklake.llm.phrases import mix
from clicklake.session import ensure_checkpoint_dir

TABLES = 3
#: Vectors the hashing is fitted on, and queries among them.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 300
#: Share of true neighbours to be found in the sample.
RECALL = 0.97
#: Vectors of a bucket on average; larger buckets than PART are dealt out.
BUCKET, PART = 1_000, 50_000
#: Buckets of a table that one query may visit.
MOST_PROBES = 4_000
#: Queries that are compared with a part of all vectors at a time.
QUERY_BLOCK = 2_000


def likely_moves(inside: np.ndarray, most: int) -> np.ndarray:
    """For points at the places ``inside`` their cells (row, function), the
    ``most`` likeliest ways to change cells by -1, 0 or 1: (row, way, function).

    Costs add up over the functions, so the best ways for all of them begin with
    one of the best ways for the first ones; no others are built."""
    rows = len(inside)
    cost, ways = np.zeros((rows, 1)), np.zeros((rows, 1, 0), np.int8)
    for place in inside.T[:, :, None]:
        longer = np.concatenate([cost, cost + (1 - place) ** 2, cost + place**2], axis=1)
        best = np.argsort(longer, axis=1, kind="stable")[:, :most]
        step = np.array([0, 1, -1], np.int8)[best // cost.shape[1]]
        ways = np.concatenate([np.take_along_axis(ways, (best % cost.shape[1])[:, :, None], axis=1), step[:, :, None]], axis=2)
        cost = np.take_along_axis(longer, best, axis=1)
    return ways


@dataclass
class Hashing:
    projections: np.ndarray  # table, function, dimension
    shifts: np.ndarray  # table, function
    probes: int = 1
    #: Distance of a last neighbour up to which the sample's were found.
    reach: float = np.inf

    def buckets(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` likeliest buckets of each vector: (table, row, probe)."""
        out = []
        for table, (directions, shifts) in enumerate(zip(self.projections, self.shifts, strict=True)):
            places = vectors @ directions.T + shifts
            cells = np.floor(places)
            codes = cells[:, None].astype(np.int64)
            if probes > 1:
                codes = codes + likely_moves(places - cells, probes)
            names = np.full(codes.shape[:2], table + 1, np.uint64)
            for k in range(codes.shape[2]):
                names = mix(names * np.uint64(31) + codes[:, :, k].astype(np.uint64))
            out.append(names.view(np.int64))
        return np.stack(out)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1 if len(column) else 1)


def _needed_probes(hashing: Hashing, sample: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For some vectors of the sample, how many buckets they have to visit for
    each of their ``k`` nearest others (one more than allowed if it is in none),
    and the distance of the last of these."""
    own = hashing.buckets(sample, 1)[:, :, 0]
    needed, last = [], []
    for query in sample[:: max(1, len(sample) // SAMPLE_QUERIES)]:
        distance = np.sqrt(((sample - query) ** 2).sum(axis=1))
        nearest = np.argsort(distance)[1: k + 1]
        hit = hashing.buckets(query[None], MOST_PROBES)[:, 0, None, :] == own[:, nearest, None]
        needed.append(np.where(hit.any(axis=2), hit.argmax(axis=2) + 1, MOST_PROBES + 1).min(axis=0))
        last.append(distance[nearest[-1]])
    return np.stack(needed), np.array(last)


def fit_hashing(vectors: DataFrame, count: int, k: int) -> Hashing:
    """Choose cells and the number of visited buckets for ``count`` vectors on a
    sample of at most ``SAMPLE_ROWS``, taken in the order of a hash of their ids.

    The number of projections grows with the table, so that buckets don't, as
    long as the sample's neighbours are found in the buckets a query may visit."""
    place = F.xxhash64("vec_id")
    # Hashes spread evenly: below this bound lie some more vectors than needed.
    bound = int(min(1.0, 1.5 * SAMPLE_ROWS / max(1, count)) * (2**64 - 2**12)) - 2**63
    some = vectors if count <= SAMPLE_ROWS else vectors.where(place <= bound)
    sample = _matrix(some.orderBy(place, "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks())
    functions = max(0, round(np.log2(max(1, count / BUCKET)) / 1.5))
    random = np.random.default_rng(7)
    directions = random.normal(size=(TABLES, functions, sample.shape[1] if sample.size else 1))
    spread = np.array([[max((sample @ d).std(), 1e-9) for d in table] for table in directions]).reshape(TABLES, functions) if sample.size else np.ones((TABLES, functions))
    # Cells of 1.5 standard deviations: about three in use on each projection.
    hashing = Hashing(directions / spread[:, :, None] / 1.5, random.random((TABLES, functions)))
    while hashing.shifts.shape[1] and len(sample) > k:
        needed, last = _needed_probes(hashing, sample, k)
        hashing.probes = int(np.quantile(needed, RECALL, method="higher"))
        if hashing.probes <= MOST_PROBES:
            hashing.reach = float(np.quantile(last[(needed <= hashing.probes).mean(axis=1) > 0.5], 0.99))
            break
        hashing = Hashing(hashing.projections[:, :-1], hashing.shifts[:, :-1])
    return hashing


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list = [np.empty((0, 2), np.int64)]
        scores: list = [np.empty(0)]
        if vectors.num_rows and queries.num_rows:
            ids, matrix = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"].combine_chunks())
            for query, point in zip(queries["query_id"].to_numpy(), _matrix(queries["embedding"].combine_chunks()), strict=True):
                distance = np.sqrt(((matrix - point) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                near = np.flatnonzero(distance <= np.partition(distance, min(k, len(ids)) - 1)[min(k, len(ids)) - 1])
                near = near[np.lexsort((ids[near], distance[near]))][:k]
                near = near[np.isfinite(distance[near])]
                found.append(np.stack([np.full(len(near), query), ids[near]], axis=1))
                scores.append(distance[near])
        pairs = np.concatenate(found)
        return pa.table({"query_id": pa.array(pairs[:, 0]), "vec_id": pa.array(pairs[:, 1]), "score": pa.array(np.concatenate(scores))})
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found vectors of each query, other than itself:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (Euclidean distance
    in double precision); ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do those of another length than most.  Repeated ids count once.
    An empty table on either side gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x)) and exists(embedding, x -> x != 0)"
    vectors, queries = (t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(sound).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    length, count = vectors.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first() or (0, 0)
    vectors, queries = (t.where(F.size("embedding") == length) for t in (vectors, queries))
    hashing = fit_hashing(vectors, count, k)

    def dealt(probes: int, name: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = hashing.buckets(_matrix(batch["embedding"]), probes).transpose(1, 0, 2).reshape(len(batch), -1) if len(batch) else np.empty((0, 1), np.int64)
                yield pa.record_batch({name: batch["vec_id"], "embedding": batch["embedding"], "buckets": lists(names.ravel(), np.full(len(batch), names.shape[1]))})
        return run

    index = vectors.mapInArrow(dealt(1, "vec_id"), "vec_id long, embedding array<double>, buckets array<long>").withColumn("bucket", F.explode("buckets")).drop("buckets")
    probes = queries.mapInArrow(dealt(hashing.probes, "query_id"), "query_id long, embedding array<double>, buckets array<long>").withColumn("bucket", F.explode(F.array_distinct("buckets"))).drop("buckets")
    # A bucket that holds many vectors is searched by several tasks.
    # Files of similar vectors are far smaller than their rows, so that Spark would
    # take either side for small enough to broadcast: all joins here sort instead.
    parts = index.groupBy("bucket").agg(F.ceil(F.count("*") / PART).alias("parts")).hint("merge")
    index = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
    probes = probes.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    result = "query_id long, vec_id long, score double"
    found = index.groupBy("bucket", "part").cogroup(probes.groupBy("bucket", "part")).applyInArrow(_search(k), result).distinct()
    found = _ranked(found, k).checkpoint()

    # Queries with fewer than k finds, or finds beyond the reach, meet all vectors.
    enough = found.where((F.col("rank") == k) & (F.col("score") <= hashing.reach)).select(F.col("query_id").alias("vec_id"))
    apart = queries.join(enough.hint("merge"), "vec_id", "left_anti").select(F.col("vec_id").alias("query_id"), "embedding").checkpoint()
    number = apart.count()
    if not number:
        return found
    parts, blocks = (F.lit(-(-rows // size)) for rows, size in ((count, PART), (number, QUERY_BLOCK)))
    every = lambda of: F.explode(F.sequence(F.lit(0), of - 1))
    dealt_out = vectors.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"), every(blocks).alias("block"))
    asked = apart.select("query_id", "embedding", every(parts).alias("part"), F.pmod(F.xxhash64("query_id"), blocks).cast("int").alias("block"))
    rest = dealt_out.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(_search(k), result)
    return found.join(apart.select("query_id").hint("merge"), "query_id", "left_anti").unionByName(_ranked(rest, k))


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
