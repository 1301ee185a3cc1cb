"""Shoppers behind several user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir


def _are_stars(links: DataFrame) -> bool:
    """Whether every user has at most one smaller neighbour, and then no larger
    one."""
    ends = links.select(F.col("high").alias("user"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("user"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("user").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def shopper_identities(events: DataFrame) -> DataFrame:
    """Users connected by shared sessions, directly or through others, are one
    shopper: ``user_id``, ``identity_id`` (the smallest id among them) and
    ``users`` (their number).

    Every session links its users to the smallest of them.  In each round, each
    user is then linked to the smallest neighbour instead of to the others, in
    turn for the larger neighbours and for the smaller ones, until each shopper is
    a star around its smallest id; the number of rounds grows with the logarithm
    of the longest chain.  No step gathers a user's neighbours: smallest ids are
    aggregates, and joins with them can be split where one user has many."""
    ensure_checkpoint_dir(events.sparkSession)
    seen = events.where("user_id is not null").select("user_id", "session_id").distinct().checkpoint()
    smallest = seen.where("session_id is not null").groupBy("session_id").agg(F.min("user_id").alias("low"))
    links = seen.join(smallest, "session_id").select(F.col("user_id").alias("high"), "low").where("high > low").distinct().checkpoint()
    while not _are_stars(links):
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy(F.col("high").alias("user")).agg(F.min("low").alias("near")).select("user", F.least("user", "near").alias("near"))
        # Larger neighbours of each user move to its smallest neighbour ...
        larger = links.join(nearest, links["low"] == nearest["user"]).select("high", F.col("near").alias("low")).distinct()
        # ... and then smaller ones, with the user itself.
        least = larger.groupBy("high").agg(F.min("low").alias("near"))
        moved = larger.join(least, "high").where("low != near").select(F.col("low").alias("high"), F.col("near").alias("low"))
        links = moved.unionByName(least.select("high", F.col("near").alias("low"))).distinct().checkpoint()
    named = seen.select("user_id").distinct().join(links.select(F.col("high").alias("user_id"), "low"), "user_id", "left")
    named = named.select("user_id", F.coalesce("low", "user_id").alias("identity_id"))
    sizes = named.groupBy("identity_id").agg(F.count(F.lit(1)).alias("users"))
    return named.join(sizes, "identity_id").select("user_id", "identity_id", "users")
