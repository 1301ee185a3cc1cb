"""Periods in which the price shown for a product held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.commerce import asof_latest
from clicklake.operators.slices import row_before


def price_changes(product_views: DataFrame, slices: int | None = None) -> DataFrame:
    """Per product, each period of one price: ``valid_from``, ``valid_to`` (the
    start of the next one, null for the last) and ``price``.

    The price shown at an instant is the lowest one of its views; views without
    a time, or with a price below zero, show none."""
    shown = (product_views.where(F.col("timestamp").isNotNull() & (F.col("price") >= 0))
             .groupBy("product_id", F.col("timestamp").alias("t")).agg(F.min("price").alias("price")))
    changes = (row_before(shown, ["product_id"], "t", ["price"], slices)
               .where(F.col("_before").isNull() | (F.col("_before.price") != F.col("price"))).drop("_before"))
    # Backwards in time, the row before is the next period.
    backwards = row_before(changes.withColumn("back", -F.unix_micros("t")), ["product_id"], "back", ["t"], slices)
    return backwards.select("product_id", F.col("t").alias("valid_from"), F.col("_before.t").alias("valid_to"), "price")


def price_periods(product_views: DataFrame, cart_events: DataFrame, attributed: DataFrame, slices: int | None = None) -> DataFrame:
    """``price_changes`` with the views, cart adds and purchases of each period.

    Events are counted per product and instant, and each instant finds the latest
    period that began by then (``asof_latest``), so no event is paired with
    periods other than its own."""
    kinds = {"views": product_views.select("product_id", F.col("timestamp").alias("t")),
             "adds": cart_events.where("action = 'add'").select("product_id", F.col("timestamp").alias("t")),
             "purchases": attributed.select("product_id", F.col("purchase_time").alias("t"))}
    stacked = None
    for kind, rows in kinds.items():
        rows = rows.dropna().select("*", F.lit(kind).alias("kind"))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    counted = stacked.groupBy("product_id", "t").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    periods = price_changes(product_views, slices).withColumn("t", F.col("valid_from"))
    # Every period has a view at its start, so it is found among the matches.
    return (asof_latest(counted, periods, ["product_id"], slices).where(F.col("_match").isNotNull())
            .groupBy("product_id", "_match.valid_from")
            .agg(F.any_value("_match.valid_to").alias("valid_to"), F.any_value("_match.price").alias("price"), *[F.sum(k).alias(k) for k in kinds])
            .select("product_id", "valid_from", "valid_to", "price", *kinds))
