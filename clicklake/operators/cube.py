"""Page views and distinct users by any combination of dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("month", "device_type", "country", "referrer")
#: Binary logarithm of a sketch's registers; their relative error is about 0.6 %.
PRECISION = 14


def traffic_cells(page_views: DataFrame) -> DataFrame:
    """The finest cells, one for each combination of all ``DIMENSIONS``:
    ``views``, and ``visitors``, a mergeable sketch of the distinct users (null
    if none is known)."""
    return (page_views.withColumn("month", F.trunc("event_date", "month")).groupBy(*DIMENSIONS)
            .agg(F.count(F.lit(1)).alias("views"), F.when(F.count("user_id") > 0, F.hll_sketch_agg("user_id", PRECISION)).alias("visitors")))


def roll_up(cells: DataFrame) -> DataFrame:
    """``traffic_cells`` by every subset of the dimensions, named in
    ``grouped_by``: ``views`` and the estimated number of distinct ``users``."""
    chosen = F.filter(F.array(*[F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]), lambda d: d.isNotNull())
    users = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0))
    return (cells.cube(*DIMENSIONS).agg(F.array_join(chosen, ",").alias("grouped_by"), F.sum("views").alias("views"), users.cast("long").alias("users"))
            .select("grouped_by", *DIMENSIONS, "views", "users"))


def write_traffic_cube(page_views: DataFrame, out: str) -> DataFrame:
    """Store the finest cells at ``<out>/cells``, from which further roll-ups
    (such as years) need no events, and return all subtotals."""
    traffic_cells(page_views).write.parquet(f"{out}/cells")
    return roll_up(page_views.sparkSession.read.parquet(f"{out}/cells"))
