"""Shoppers' journeys: sessions inferred from pauses, what follows a search,
which referrers lead to purchases, retention by month, and automated visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.timestamps import utc_date
from clicklake.operators.metrics import bounce_rate_by_entry, top_pages, top_paths_of_views
from clicklake.session import ensure_checkpoint_dir

#: A pause longer than this ends an inferred session.
PAUSE_MINUTES = 30


def _block(pause_minutes: int) -> Column:
    """Start of the time block, as long as a pause, that a row lies in."""
    micros = F.unix_micros("timestamp")
    return micros - F.pmod(micros, F.lit(pause_minutes * 60_000_000))


BLOCK_COLUMNS = ("user_id", "block", "first", "last", "events", "page_views", "session_ids")


def block_activity(clean: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Each user's activity per block of time (``BLOCK_COLUMNS``).

    Rows of one block are closer than a pause, so they share a session.  They
    are combined before the shuffle: a user's rows then number at most one per
    block, however many events they sent."""
    rows = clean.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    return (rows.groupBy("user_id", _block(pause_minutes).alias("block"))
            .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                 F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                 F.collect_set("session_id").alias("session_ids")))


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """One row for each user and block again, after tables were put together."""
    return (blocks.groupBy("user_id", "block")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
                 F.sum("page_views").alias("page_views"), F.array_distinct(F.flatten(F.collect_list("session_ids"))).alias("session_ids")))


def with_session_start(blocks: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Add the ``start_time`` of the inferred session each block belongs to."""
    order = Window.partitionBy("user_id").orderBy("block")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.coalesce(pause > pause_minutes * 60_000_000, F.lit(True))
    return (blocks.withColumn("_begin", F.when(begins, F.col("first")))
            .withColumn("start_time", F.last("_begin", ignorenulls=True).over(order)).drop("_begin"))


def activity_blocks(clean: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Each user's activity per block of time, with the ``start_time`` of the
    inferred session it belongs to."""
    return with_session_start(block_activity(clean, pause_minutes), pause_minutes)


def session_time_windows(blocks: DataFrame) -> DataFrame:
    """One row per inferred session of an ``activity_blocks`` table, with the
    session ids that the producer gave its rows."""
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("session_ids"))))
    return (blocks.groupBy("user_id", "start_time")
            .agg(F.max("last").alias("end_time"), F.sum("events").alias("events"),
                 F.sum("page_views").alias("page_views"), ids.alias("session_ids")))


def write_session_windows(clean: DataFrame, out: str, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Compare inferred sessions with the producer's.

    Writes ``<out>/sessions`` (``session_time_windows``), ``<out>/bounces``
    (sessions, bounces and bounce rate by definition) and ``<out>/top_paths``
    (the most frequent page paths by definition); returns the sessions."""
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    clean = clean.select("user_id", "session_id", "timestamp", "event_type", "page_url").checkpoint()
    blocks = activity_blocks(clean, pause_minutes).checkpoint()
    session_time_windows(blocks).write.parquet(f"{out}/sessions")
    sessions = spark.read.parquet(f"{out}/sessions")

    by_id = (clean.where(F.col("session_id").isNotNull()).groupBy("session_id")
             .agg(F.count_if(F.col("event_type") == "page_view").alias("page_views")))
    bounces = [(s.agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("page_views") == 1).alias("bounces"))
                .select(F.lit(name).alias("definition"), "sessions", "bounces", F.try_divide("bounces", "sessions").alias("bounce_rate")))
               for name, s in (("inferred", sessions), ("producer", by_id))]
    bounces[0].unionByName(bounces[1]).write.parquet(f"{out}/bounces")

    views = clean.where(F.col("event_type") == "page_view")
    name = F.concat("user_id", F.lit("/"), F.unix_micros("start_time").cast("string"))
    inferred = (views.where(F.col("timestamp").isNotNull()).withColumn("block", _block(pause_minutes)).drop("session_id")
                .join(blocks.select("user_id", "block", name.alias("session_id")), ["user_id", "block"]))
    paths = [top_paths_of_views(v).withColumn("definition", F.lit(name))
             for name, v in (("inferred", inferred), ("producer", views.where(F.col("session_id").isNotNull())))]
    paths[0].unionByName(paths[1]).write.parquet(f"{out}/top_paths")
    return sessions


def search_to_product_view(searches: DataFrame, clean: DataFrame) -> DataFrame:
    """Per normalized query, its searches and those with a later product view
    in the same session.

    A search is followed exactly if the session's last product view is later,
    so each session brings one row to the join."""
    last_views = (clean.where((F.col("event_type") == "product_view") & F.col("session_id").isNotNull())
                  .groupBy("session_id").agg(F.max("timestamp").alias("_last_view")))
    return (searches.select("query", "session_id", "timestamp").join(last_views, "session_id", "left")
            .groupBy("query").agg(F.count(F.lit(1)).alias("searches"),
                                  F.count_if(F.col("_last_view") > F.col("timestamp")).alias("followed"))
            .withColumn("follow_rate", F.col("followed") / F.col("searches")))


def referrer_conversion(page_views: DataFrame, clean: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per entry referrer, the sessions that reach a product view, a cart add
    and an attributed purchase (``purchase_attribution``).

    The entry referrer is that of a session's earliest page view by timestamp,
    page_url and referrer, nulls first.  The three inputs are stacked and
    grouped by session once."""
    event, none = F.col("event_type"), F.lit(False)
    visits = page_views.select("session_id", F.struct("timestamp", "page_url", "referrer").alias("_entry"),
                               none.alias("_view"), none.alias("_add"), none.alias("_buy"))
    no_entry = F.lit(None).cast(visits.schema["_entry"].dataType).alias("_entry")
    added = (event == "cart_event") & (F.col("action") == "add")
    steps = clean.where((event == "product_view") | added).select(
        "session_id", no_entry, (event == "product_view").alias("_view"), F.coalesce(added, none).alias("_add"), none.alias("_buy"))
    buys = attributed.select("session_id", no_entry, none.alias("_view"), none.alias("_add"), F.lit(True).alias("_buy"))
    sessions = (visits.unionByName(steps).unionByName(buys).where(F.col("session_id").isNotNull()).groupBy("session_id")
                .agg(F.min("_entry").alias("_entry"), *[F.max(c).alias(c) for c in ("_view", "_add", "_buy")])
                .where(F.col("_entry").isNotNull()))
    return (sessions.groupBy(F.col("_entry.referrer").alias("referrer"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("_view").alias("product_view_sessions"),
                 F.count_if("_add").alias("cart_add_sessions"), F.count_if("_buy").alias("purchase_sessions"))
            .withColumn("purchase_rate", F.col("purchase_sessions") / F.col("sessions")))


def user_retention(clean: DataFrame) -> DataFrame:
    """Per month in which users were first seen and number of months later,
    how many of them were active."""
    active = (clean.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
              .select("user_id", F.trunc(utc_date("timestamp"), "month").alias("month")).distinct())
    users = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (users.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("active_users")))
    # Everyone of a cohort is active in its first month.
    first = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_users", first)
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def crawler_sessions(page_views: DataFrame, min_views: int = 20, max_seconds: float = 3.0) -> DataFrame:
    """Sessions that no person makes: at least ``min_views`` page views with a
    known time on page, which is at most ``max_seconds`` on average.

    ``page_views`` are rows as sent, since cleaning fills missing times.
    Negative times are not known times; null session ids take no part."""
    time = F.when(F.col("time_on_page_seconds") >= 0, F.col("time_on_page_seconds").cast("double"))
    return (page_views.where(F.col("session_id").isNotNull()).groupBy("session_id")
            .agg(F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("page_views"),
                 F.count(time).alias("_timed"), F.avg(time).alias("avg_time"))
            .where((F.col("_timed") >= min_views) & (F.col("avg_time") <= max_seconds)).drop("_timed"))


def write_without_crawlers(sent: DataFrame, cleaned: DataFrame, out: str) -> DataFrame:
    """Find the automated sessions among page views as ``sent``; write them to
    ``<out>/sessions``, and the top pages and bounce rates of all other
    ``cleaned`` page views to ``<out>/top_pages`` and ``<out>/bounce_rate``.
    Returns the sessions."""
    crawler_sessions(sent).write.parquet(f"{out}/sessions")
    found = sent.sparkSession.read.parquet(f"{out}/sessions")
    people = cleaned.join(found.select("session_id"), "session_id", "left_anti")
    top_pages(people).write.parquet(f"{out}/top_pages")
    bounce_rate_by_entry(people).write.parquet(f"{out}/bounce_rate")
    return found
