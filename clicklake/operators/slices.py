"""Ordered work within keys of any size.

A window over a key puts all rows of the key in one task, so one session with
a tenth of all rows would hold up the whole job.  Here rows are first dealt out
by ranges of (keys, order): a slice is one range, and a long key spreads over
many slices by its number of rows, whatever its times are.  Windows then run
within (keys, slice), and what a key gathered in its earlier slices is carried
over from a small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir


def slice_rows(rows: DataFrame, keys: list[str], order: list[str], slices: int | None = None) -> DataFrame:
    """Add ``_slice``, ascending in (keys, order) with nulls first; rows equal
    in all of them share a slice.

    Range bounds come from a sample, so the rows are written as a checkpoint:
    all later steps, and recovery from lost executors, see the same slices.
    ``slices`` defaults to the session's number of shuffle partitions."""
    ensure_checkpoint_dir(rows.sparkSession)
    number = [] if slices is None else [slices]
    return rows.repartitionByRange(*number, *keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def carry_over(sliced: DataFrame, keys: list[str], part: Column, combine: Callable[[Column], Column]) -> DataFrame:
    """Add ``_carried``: ``part``, an aggregate of each (keys, slice), combined
    over the earlier slices of the same keys; null in a key's first slice.

    Only the first key of a slice can have begun in an earlier one, so the
    broadcast table has at most one row per slice."""
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy(*keys, "_slice").agg(part.alias("_part"))
               .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_slice").alias("_of_slice"),
                       combine(F.col("_part")).over(before).alias("_carried"))
               .where(F.col("_carried").isNotNull()))
    same = sliced["_slice"] == carried["_of_slice"]
    for k in keys:
        same = same & sliced[k].eqNullSafe(carried[f"_of_{k}"])
    return sliced.join(F.broadcast(carried), same, "left").select(*sliced.columns, "_carried")


def number_rows(rows: DataFrame, keys: list[str], order: list[str], slices: int | None = None) -> DataFrame:
    """Add ``rn``: the rows of each key numbered from 1 in ``order``, nulls
    first; tied rows take consecutive numbers."""
    sliced = carry_over(slice_rows(rows, keys, order, slices), keys, F.count(F.lit(1)), F.sum)
    here = F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    return sliced.select(*rows.columns, (here + F.coalesce("_carried", F.lit(0))).cast("int").alias("rn"))


def row_before(rows: DataFrame, keys: list[str], order: str, values: list[str], slices: int | None = None) -> DataFrame:
    """Add ``_before``: ``values`` of the row before in ``order`` with the same
    keys, as a struct; null for the first.  ``order`` must be unique per key."""
    sliced = carry_over(slice_rows(rows, keys, [order], slices), keys, F.max(F.struct(order, *values)), F.last)
    here = F.lag(F.struct(order, *values)).over(Window.partitionBy(*keys, "_slice").orderBy(order))
    return sliced.select(*rows.columns, F.coalesce(here, "_carried").alias("_before"))
