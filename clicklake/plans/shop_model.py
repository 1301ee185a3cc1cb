"""The shop's data model as stored tables, with a check of the links between them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.operators.commerce import user_profiles
from clicklake.operators.metrics import session_summary
from clicklake.session import ensure_checkpoint_dir

#: Foreign keys: (entity, column, parent).  A parent's key has the same name.
LINKS = (("sessions", "user_id", "users"), ("transactions", "user_id", "users"), ("events", "user_id", "users"),
         ("transactions", "product_id", "products"), ("events", "product_id", "products"), ("events", "session_id", "sessions"))


def check_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key of ``LINKS``: rows of the entity, those whose key is
    missing, and orphans, whose key stands in no row of the parent.

    Keys of all entities and parents are stacked and grouped once, so frequent
    keys collapse before the shuffle."""
    keys = [tables[parent].select(F.lit(parent).alias("parent"), F.col(key).alias("key"), F.lit(-1).alias("link"))
            for parent, key in dict.fromkeys((parent, key) for _, key, parent in LINKS)]
    keys += [tables[entity].select(F.lit(parent).alias("parent"), F.col(key).alias("key"), F.lit(i).alias("link")) for i, (entity, key, parent) in enumerate(LINKS)]
    stacked = keys[0]
    for more in keys[1:]:
        stacked = stacked.unionByName(more)
    counts = stacked.groupBy("parent", "key").agg(F.max(F.col("link") == -1).alias("known"), *[F.count_if(F.col("link") == i).alias(f"n{i}") for i in range(len(LINKS))])

    def total(i: int, condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col(f"n{i}"))), F.lit(0))

    rows = [F.struct(F.lit(entity).alias("entity"), F.lit(key).alias("foreign_key"), F.lit(parent).alias("parent"), total(i, "true").alias("row_count"),
                     total(i, "key is null").alias("missing"), total(i, "key is not null and not known").alias("orphans"))
            for i, (entity, key, parent) in enumerate(LINKS)]
    return counts.agg(F.array(*rows).alias("links")).select(F.inline("links"))


def build_shop_model(events: DataFrame, page_views: DataFrame, transactions: DataFrame, products: DataFrame, out: str) -> DataFrame:
    """Store users, products, sessions, transactions and events as Parquet tables
    below ``out`` and return ``check_links`` of what was stored.

    ``events`` are cleaned events, ``page_views`` cleaned page views,
    ``transactions`` one current row each.  Events are partitioned by year,
    month, day (null without a time) and event_type, in which an empty text
    reads back as null."""
    spark = events.sparkSession
    parts = ["year", "month", "day", "event_type"]
    dated = events.withColumns({part: getattr(F, of)("timestamp") for part, of in zip(parts, ("year", "month", "dayofmonth"))})
    # Few files a folder: small ones share a task, a busy day is split by size.
    dated.hint("rebalance", *parts).write.partitionBy(*parts).parquet(f"{out}/events")
    # The folders are opened once; the other entities need few columns.
    ensure_checkpoint_dir(spark)
    stored = spark.read.schema(dated.schema).parquet(f"{out}/events").select("user_id", "session_id", "product_id", "timestamp", "event_type").checkpoint()
    entities = {"users": user_profiles(page_views, stored), "products": products, "sessions": session_summary(stored), "transactions": transactions}
    for name, entity in entities.items():
        entity.write.parquet(f"{out}/{name}")
    return check_links({"events": stored} | {name: spark.read.parquet(f"{out}/{name}") for name in entities})
