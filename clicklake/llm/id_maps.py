"""Rows of a large table that have one of many ids, told apart where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places for hashed ids.  The map of those taken has 8 MB at most, for any number of ids.
PLACES = 1 << 26


def split_by_id(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: all that have one of ``ids``, with a few others
    whose ids share a hash with one, and the rest, with all rows without an id.

    A join of the first part with ``ids`` gives what a join of all rows would,
    but does not move the rest, which matters where rows hold long texts.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(PLACES))
    taken = (ids.where(F.col(column).isNotNull()).select(F.bitmap_bucket_number(place).alias("_block"), F.bitmap_bit_position(place).alias("_bit"))
             .distinct().repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_taken")))
    byte = F.conv(F.hex(F.substring("_taken", (F.bitmap_bit_position(place) / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, F.bitmap_bit_position(place) % 8) == 1, F.lit(False)) & F.col(column).isNotNull()
    looked_up = rows.join(F.broadcast(taken), F.bitmap_bucket_number(place) == F.col("_block"), "left")
    return looked_up.where(marked).select(rows.columns), looked_up.where(~marked).select(rows.columns)
