"""Products that are often viewed in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.session import ensure_checkpoint_dir

#: Sessions with more products than this aren't expanded into pairs.
WIDE = 50


def products_viewed_together(product_views: DataFrame, k: int = 10, wide: int = WIDE) -> DataFrame:
    """For each product, the ``k`` others that most sessions viewed as well;
    ties by id.

    Sessions of a few products are expanded into pairs, which are counted
    map-side.  Wide ones (crawlers) would give too many.  For them, each product
    gets the list of wide sessions it is in.  Products with equal lists are
    alike to any other product, so lists are compared instead of products, and of
    each list only its first products can reach the ranks."""
    ensure_checkpoint_dir(product_views.sparkSession)
    views = (product_views.where(F.col("session_id").isNotNull() & F.col("product_id").isNotNull())
             .select("session_id", F.col("product_id").alias("p")).distinct().checkpoint())
    crowded = views.groupBy("session_id").count().where(F.col("count") > wide).select("session_id")

    baskets = views.join(crowded, "session_id", "left_anti").groupBy("session_id").agg(F.collect_list("p").alias("ps"))
    pairs = (baskets.select(F.explode("ps").alias("p"), "ps").select("p", F.explode("ps").alias("other")).where("p < other")
             .groupBy("p", "other").agg(F.count(F.lit(1)).alias("near")))
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("p"), F.col("p").alias("other"), "near"))

    # "group" stands for all products in the same wide sessions.
    lists = views.join(crowded, "session_id", "left_semi").groupBy("p").agg(F.array_sort(F.collect_list("session_id")).alias("sessions"))
    lists = lists.withColumn("group", F.sha2(F.to_json("sessions"), 256)).checkpoint()
    groups = lists.groupBy("group").agg(F.any_value("sessions").alias("sessions")).select("group", F.explode("sessions").alias("session"))
    shared = (groups.join(groups.select(F.col("group").alias("other_group"), "session"), "session")
              .groupBy("group", "other_group").agg(F.count(F.lit(1)).alias("far")))
    first = Window.partitionBy("group").orderBy("p")
    leading = lists.select("group", "p").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    member = lists.select("p", "group")
    other = {c: F.col(c).alias(f"other{c[5:]}" if c == "group" else "other") for c in ("p", "group")}
    far = (shared.join(leading.select(other["p"], F.col("group").alias("other_group")), "other_group")
           .join(member, "group").where("p != other").select("p", "other", "far"))
    near = (pairs.join(member, "p", "left").join(member.select(other["p"], F.col("group").alias("other_group")), "other", "left")
            .join(shared, ["group", "other_group"], "left").select("p", "other", (F.col("near") + F.coalesce("far", F.lit(0))).alias("far")))
    # A pair of both kinds stands here twice; its whole count is the larger one.
    counts = near.unionByName(far).groupBy("p", "other").agg(F.max("far").alias("sessions"))
    order = Window.partitionBy("p").orderBy(F.desc("sessions"), "other")
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("p").alias("product_id"), F.col("other").alias("other_product_id"), "sessions", "rank"))
