"""Page ranks over page transitions, and patterns in whole paths."""

from __future__ import annotations

import uuid

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir, work_folder

DAMPING = 0.85


def _bucketed_edges(transitions: DataFrame) -> DataFrame:
    """(src, dst, w): each page's moves as shares of its outgoing moves, in a
    table bucketed by source page, so that no step shuffles the edges."""
    spark = transitions.sparkSession
    out = transitions.groupBy("from_page").agg(F.sum("transitions").alias("_out"))
    edges = transitions.join(out, "from_page").select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), (F.col("transitions") / F.col("_out")).alias("w"))
    name = f"navigation_edges_{uuid.uuid4().hex}"
    (edges.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "src")
     .option("path", work_folder(spark, "navigation_edges")).saveAsTable(name))
    return spark.table(name)


def navigation_page_rank(transitions: DataFrame, damping: float = DAMPING, rel_tol: float = 1e-5,
                         max_iter: int = 400, steps_per_checkpoint: int = 10) -> DataFrame:
    """PageRank of the page-transition graph weighted by transition counts.

    Nodes are all pages in any transition; a page without successors spreads
    its rank evenly over all pages.  That even share raises every page's base
    alike, so it only scales the fixed point: the steps leave it out, and the
    ranks are scaled to sum to 1 at the end.

    Groups of pages that visitors hardly leave settle slowest: there a step
    removes little more than 1 - ``damping`` of what is missing.  So the first
    step of a block goes as far as all such steps would together.  Where that
    doesn't help, and near the end, blocks are of plain steps only, and only
    such a block can end the iteration.

    Every ``steps_per_checkpoint`` steps the ranks are written as a checkpoint,
    cutting lineage.  Iteration stops when no rank moves by ``rel_tol`` of the
    smallest possible rank over one block of steps; ranks that still move
    after ``max_iter`` steps raise an ``ArithmeticError``."""
    ensure_checkpoint_dir(transitions.sparkSession)
    transitions = transitions.checkpoint()
    edges = _bucketed_edges(transitions)
    nodes = (transitions.select(F.col("from_page").alias("page"))
             .union(transitions.select("to_page")).distinct().checkpoint())
    ranks = previous = nodes.withColumn("rank", F.lit(1.0))
    leap, last_moved = True, float("inf")
    for step in range(1, max_iter + 1):
        inflow = (ranks.join(edges, ranks["page"] == edges["src"])
                  .groupBy(F.col("dst").alias("page")).agg(F.sum(F.col("rank") * F.col("w")).alias("_inflow")))
        rank = 1 + damping * F.coalesce("_inflow", F.lit(0.0))
        if leap and (step - 1) % steps_per_checkpoint == 0:
            ranks = ranks.join(inflow, "page", "left").select("page", (rank + (rank - F.col("rank")) * damping / (1 - damping)).alias("rank"))
        else:
            ranks = nodes.join(inflow, "page", "left").select("page", rank.alias("rank"))
        if step % steps_per_checkpoint == 0:
            ranks = ranks.checkpoint()
            moved = (ranks.join(previous.withColumnRenamed("rank", "_before"), "page")
                     .agg(F.max(F.abs(F.col("rank") - F.col("_before")))).first()[0])
            if moved is None or (moved < rel_tol and not leap):
                total = ranks.agg(F.sum("rank")).scalar()
                return ranks.select(F.col("page").alias("page_url"), (F.col("rank") / total).alias("rank"))
            previous = ranks
            leap = leap and 10 * rel_tol < moved < last_moved * damping**steps_per_checkpoint
            last_moved = moved
    raise ArithmeticError(f"page ranks still move after {max_iter} steps")


def frequent_partial_paths(paths: DataFrame, min_share: float = 0.002, min_sessions: int = 3) -> DataFrame:
    """Page sequences (two or more pages, others may lie between) that at least
    ``min_share`` of all sessions and ``min_sessions`` of them contain:
    ``pattern``, ``sessions`` and ``share``.

    ``paths`` is a ``session_paths`` table.  Patterns are grown page by page
    (PrefixSpan) over the parts of the paths that can still hold one."""
    ensure_checkpoint_dir(paths.sparkSession)
    paths = paths.select(F.transform("path", lambda url: F.array(url)).alias("sequence")).checkpoint()
    count = paths.count()
    if not count:
        return paths.sparkSession.createDataFrame([], "pattern array<string>, sessions long, share double")
    least = max(min_sessions, int(min_share * count))  # exact shares are compared below
    grow = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    share = F.col("freq") / F.lit(count)
    return (grow.findFrequentSequentialPatterns(paths).where((F.size("sequence") > 1) & (share >= min_share))
            .select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("sessions"), share.alias("share")))
