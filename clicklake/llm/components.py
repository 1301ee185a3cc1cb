"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The component of every node that has a link: ``node``, ``root`` (its
    smallest node).

    Each round gives every node its smallest neighbour, then replaces links
    between nodes by links between those; rounds fall with the logarithm of a
    component's diameter.  Every round is checkpointed in the shared folder.
    Links with a null end or to the node itself are left out; an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a != b")
    # Both directions come from one evaluation: links may be chosen by the order of rows, which can change.
    pairs = pairs.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).distinct().checkpoint()
    found = None
    while found is None or not pairs.isEmpty():
        step = pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        step = step.select("node", F.least("node", "near").alias("root")).checkpoint()
        if found is None:
            found = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        names_a, names_b = (step.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        pairs = (pairs.join(names_a, "a").join(names_b, "b").where("root_a != root_b")
                 .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct().checkpoint())
    return found
