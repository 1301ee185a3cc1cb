"""Web-analytics metrics over cleaned events.

Every metric is an aggregation Spark can pre-aggregate map-side, so a session,
user or page holding a large share of all rows collapses to one partial row
per task before the shuffle.  Where two inputs are combined per key (product
gaps, funnels) they are stacked and grouped once instead of joined, which
costs one shuffle and never pairs rows.  Ties in top-k reports are broken by
the key in code-point order, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions.timestamps import utc_date
from clicklake.operators.slices import carry_over, number_rows, slice_rows


def _stack(df: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Turn one row of named columns into (key, value) rows."""
    return df.unpivot([], names, key, value)


def event_type_counts(events: DataFrame) -> DataFrame:
    """Raw rows per exact event_type (null is its own row)."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("count"))


def top_pages(page_views: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` URLs with the highest mean time on page (null URLs left out)."""
    return (page_views.where(F.col("page_url").isNotNull())
            .groupBy("page_url")
            .agg(F.avg(F.col("time_on_page_seconds").cast("double")).alias("avg_time"))
            .orderBy(F.desc("avg_time"), F.asc("page_url"))
            .limit(k))


def bounce_rate_by_entry(page_views: DataFrame) -> DataFrame:
    """Share of one-page-view sessions by the page type the session entered
    on (its earliest view by timestamp, page_url, page_type; nulls first)."""
    sessions = (page_views.groupBy("session_id")
                .agg(F.count(F.lit(1)).alias("pv"),
                     F.min(F.struct("timestamp", "page_url", "page_type")).alias("entry")))
    return (sessions.groupBy(F.col("entry.page_type").alias("page_type"))
            .agg(F.avg(F.when(F.col("pv") == 1, 1.0).otherwise(0.0)).alias("bounce_rate")))


def referrer_engagement(page_views: DataFrame) -> DataFrame:
    """Per entry referrer (the referrer of a session's earliest page view by
    timestamp, page_url, referrer; nulls first): sessions, one-view sessions,
    their share, and mean page views per session.  Null session_id is one
    session.  Two partial aggregates, so a long session costs one row per
    task."""
    sessions = (page_views.groupBy("session_id")
                .agg(F.count(F.lit(1)).alias("pv"),
                     F.min(F.struct("timestamp", "page_url", "referrer")).alias("entry")))
    return (sessions.groupBy(F.col("entry.referrer").alias("referrer"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("pv") == 1).alias("bounces"),
                 F.avg(F.col("pv").cast("double")).alias("avg_page_views"))
            .select("referrer", "sessions", "bounces", (F.col("bounces") / F.col("sessions")).alias("bounce_rate"),
                    "avg_page_views"))


def bounce_rate_by_page_type(page_views: DataFrame) -> DataFrame:
    """Of the sessions that saw a page type, the share that saw it once."""
    groups = page_views.groupBy("session_id", "page_type").agg(F.count(F.lit(1)).alias("n"))
    return (groups.groupBy("page_type")
            .agg(F.avg(F.when(F.col("n") == 1, 1.0).otherwise(0.0)).alias("bounce_rate")))


def users_by_event_type(clean: DataFrame) -> DataFrame:
    """Exact distinct non-null users per event type present."""
    return clean.groupBy("event_type").agg(F.count_distinct("user_id").alias("users"))


FUNNEL_STAGES = ("page_view", "product_view", "cart_event")


def funnel_stages(page_views: DataFrame, product_views: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Distinct users (null counting as one) at each of the three stages;
    always three rows, 0 for an empty stage."""
    stacked = None
    for stage, frame in zip(FUNNEL_STAGES, (page_views, product_views, cart_events)):
        part = frame.select(F.lit(stage).alias("stage"), "user_id")
        stacked = part if stacked is None else stacked.unionByName(part)
    distinct = stacked.distinct()
    one_row = distinct.agg(*[F.count_if(F.col("stage") == s).alias(s) for s in FUNNEL_STAGES])
    return _stack(one_row, list(FUNNEL_STAGES), "stage", "users")


def product_gap_by_id(clean: DataFrame) -> DataFrame:
    """Product views minus all cart events per product_id, largest gap first.

    Matching ids meet in one group; rows with a null id are grouped apart per
    side, so null views and null carts stay separate rows, as an outer join
    on non-null ids would give."""
    rows = clean.where(F.col("event_type").isin("product_view", "cart_event"))
    side = F.when(F.col("product_id").isNull(), F.col("event_type"))
    return (rows.groupBy("product_id", side.alias("_null_side"))
            .agg(F.count_if(F.col("event_type") == "product_view").alias("views"),
                 F.count_if(F.col("event_type") == "cart_event").alias("carts"))
            .select("product_id", "views", "carts", (F.col("views") - F.col("carts")).alias("gap"))
            .orderBy(F.desc("gap"), F.asc("product_id"), F.desc("views")))


def product_gap_by_name(product_views: DataFrame, cart_events: DataFrame) -> DataFrame:
    """Product views minus cart adds per product name, for viewed names only;
    the null name never takes adds."""
    views = product_views.select("product_name", F.lit(True).alias("_view"), F.lit(False).alias("_add"))
    adds = (cart_events.where(F.col("action") == "add")
            .select("product_name", F.lit(False).alias("_view"), F.lit(True).alias("_add")))
    side = F.when(F.col("product_name").isNull(), F.col("_view"))
    return (views.unionByName(adds)
            .groupBy("product_name", side.alias("_null_side"))
            .agg(F.count_if("_view").alias("views"), F.count_if("_add").alias("adds"))
            .where(F.col("views") > 0)
            .select("product_name", "views", "adds", (F.col("views") - F.col("adds")).alias("gap"))
            .orderBy(F.desc("gap"), F.asc("product_name")))


def sequence_page_views(page_views: DataFrame, slices: int | None = None) -> DataFrame:
    """Number each session's page views from 1 by (timestamp, page_url),
    nulls first; rows tied on both take consecutive numbers."""
    rows = page_views.select("session_id", "user_id", "timestamp", "page_url", "page_type")
    return number_rows(rows, ["session_id"], ["timestamp", "page_url"], slices)


def session_paths(page_views: DataFrame) -> DataFrame:
    """Each session's page URLs in (timestamp, page_url) order; repeats kept,
    null URLs dropped, an all-null session giving an empty path."""
    visit = F.when(F.col("page_url").isNotNull(), F.struct("timestamp", "page_url"))
    return (page_views.groupBy("session_id")
            .agg(F.array_sort(F.collect_list(visit)).alias("_visits"))
            .select("session_id", F.col("_visits.page_url").alias("path")))


def top_paths(paths: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whole paths of a ``session_paths`` table; ties
    by path, element-wise (a proper prefix first)."""
    return (paths.groupBy("path").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("path"))
            .limit(k))


def top_paths_of_views(page_views: DataFrame, k: int = 10, slices: int | None = None) -> DataFrame:
    """The ``k`` most frequent whole paths: equal to
    ``top_paths(session_paths(page_views))``, but a path is built only if it
    ranks, and then once for all its sessions.

    Each session is reduced to a fingerprint: its length and two sums of
    hashes of (position, URL).  The sessions of the leading fingerprints are
    then compared position by position; should two different paths ever share
    a fingerprint, the job fails instead of counting them as one."""
    visits = page_views.select("session_id", F.col("page_url").isNull().alias("_blank"), "timestamp", "page_url")
    visits = number_rows(visits, ["session_id"], ["_blank", "timestamp", "page_url"], slices)

    def total(*of: str) -> Column:
        part = F.when(~F.col("_blank"), F.xxhash64(*of)).cast("decimal(38,0)")
        return F.coalesce(F.sum(part), F.lit(0).cast("decimal(38,0)"))

    sessions = (visits.groupBy("session_id")
                .agg(F.count("page_url").alias("n"), total("rn", "page_url").alias("a"), total("page_url", "rn").alias("b"))
                .select(F.col("session_id").alias("_session"), F.struct("n", "a", "b").alias("_print"))
                .checkpoint())
    counts = sessions.groupBy("_print").agg(F.count(F.lit(1)).alias("count"))
    kth = counts.orderBy(F.desc("count")).limit(k).agg(F.min("count")).scalar()
    leading = sessions.join(counts.where(F.col("count") >= kth), "_print")
    differs = F.raise_error(F.lit("two different paths share a fingerprint")).cast("string")
    steps = (visits.join(leading, visits["session_id"].eqNullSafe(leading["_session"]))
             .groupBy("_print", "count", "rn").agg(F.min("page_url").alias("_low"), F.max("page_url").alias("_high"))
             .withColumn("_url", F.when(F.col("_low") != F.col("_high"), differs).otherwise(F.col("_low"))))
    step = F.when(F.col("_url").isNotNull(), F.struct("rn", "_url"))
    return (steps.groupBy("_print", "count").agg(F.array_sort(F.collect_list(step)).alias("_steps"))
            .select(F.col("_steps._url").alias("path"), "count")
            .orderBy(F.desc("count"), F.asc("path")).limit(k))


def device_country_engagement(page_views: DataFrame) -> DataFrame:
    """Mean time on page per (device_type, country), highest first."""
    return (page_views.groupBy("device_type", "country")
            .agg(F.avg(F.col("time_on_page_seconds").cast("double")).alias("avg_time"))
            .orderBy(F.desc("avg_time"), F.asc("device_type"), F.asc("country")))


def time_anomalies(page_views: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Page views whose |time_z| is strictly above ``threshold``."""
    return (page_views.where(F.abs("time_z") > F.lit(threshold))
            .select("user_id", "session_id", "timestamp", "page_url", "page_type",
                    "time_on_page_seconds", "time_z", "source_file"))


def page_transitions(page_views: DataFrame, slices: int | None = None) -> DataFrame:
    """Counts of consecutive (from_page, to_page) moves within sessions, in
    the same order as ``session_paths``; self-moves included."""
    visits = page_views.where(F.col("page_url").isNotNull()).select("session_id", "timestamp", "page_url")
    keys, order = ["session_id"], ["timestamp", "page_url"]
    visits = carry_over(slice_rows(visits, keys, order, slices), keys, F.max(F.struct(*order)), F.last)
    before = F.lag("page_url").over(Window.partitionBy(*keys, "_slice").orderBy(*order))
    return (visits.select(F.coalesce(before, "_carried.page_url").alias("from_page"), F.col("page_url").alias("to_page"))
            .where(F.col("from_page").isNotNull())
            .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions")))


def session_summary(clean: DataFrame) -> DataFrame:
    """One row per non-null session: its most frequent user (ties to the
    smallest), first and last time, events, page views and duration.

    Aggregates first by (session, user), then by session, so neither level
    holds a whole session in one task."""
    per_user = (clean.where(F.col("session_id").isNotNull())
                .groupBy("session_id", "user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("event_type") == "page_view").alias("pv"),
                     F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")))
    best = F.when(F.col("user_id").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("user_id")))
    out = (per_user.groupBy("session_id")
           .agg(F.min(best).alias("_best"), F.min("t0").alias("start_time"), F.max("t1").alias("end_time"),
                F.sum("n").alias("events"), F.sum("pv").alias("page_views")))
    return out.select(
        "session_id", F.col("_best.user_id").alias("user_id"), "start_time", "end_time", "events",
        "page_views",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / F.lit(1e6))
        .alias("duration_seconds"))


def daily_bounce_rate(page_views: DataFrame) -> DataFrame:
    """Bounce rate per day, dating a session by its earliest page-view time;
    sessions with no parsed time are left out."""
    sessions = (page_views.groupBy("session_id")
                .agg(F.count(F.lit(1)).alias("pv"), F.min("timestamp").alias("first_ts"))
                .where(F.col("first_ts").isNotNull()))
    return (sessions.groupBy(utc_date("first_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("pv") == 1).alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("sessions")))


def daily_event_type_counts(clean: DataFrame) -> DataFrame:
    """Events per UTC day and exact event type (null date or type grouped)."""
    return (clean.groupBy(utc_date("timestamp").alias("event_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def daily_top_pages(page_views: DataFrame, k: int = 20) -> DataFrame:
    """Per day, the ``k`` URLs with the highest mean time on page.

    The rank filter sits on a window partitioned by date over already
    aggregated (date, url) rows, which Spark limits per group before sorting."""
    per_day = (page_views.where(F.col("page_url").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy(utc_date("timestamp").alias("event_date"), "page_url")
               .agg(F.avg(F.col("time_on_page_seconds").cast("double")).alias("avg_time")))
    w = Window.partitionBy("event_date").orderBy(F.desc("avg_time"), F.asc("page_url"))
    return (per_day.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def daily_funnel_stages(clean: DataFrame) -> DataFrame:
    """Distinct non-null users per day at each funnel stage, 0 where a stage
    has none that day; days come from rows of the three stage types."""
    rows = (clean.where(F.col("event_type").isin(*FUNNEL_STAGES))
            .select(utc_date("timestamp").alias("event_date"), F.col("event_type").alias("stage"), "user_id")
            .where(F.col("event_date").isNotNull()))
    distinct = rows.distinct()
    per_day = distinct.groupBy("event_date").agg(
        *[F.count_if((F.col("stage") == s) & F.col("user_id").isNotNull()).alias(s) for s in FUNNEL_STAGES])
    return per_day.unpivot(["event_date"], list(FUNNEL_STAGES), "stage", "users")


def search_terms_zero_results(searches: DataFrame) -> DataFrame:
    """Per normalized query: searches, searches with 0 results and the rate."""
    return (searches.groupBy("query")
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count_if(F.col("results_count") == 0).alias("zero_results"))
            .withColumn("zero_rate", F.col("zero_results") / F.col("searches")))


def click_heatmap(clicks: DataFrame, cell: int = 100) -> DataFrame:
    """Clicks per page on a grid of ``cell``-pixel squares."""
    return (clicks.groupBy("page_url",
                           F.floor(F.col("x_position") / cell).cast("int").alias("cell_x"),
                           F.floor(F.col("y_position") / cell).cast("int").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("clicks")))


def approx_users_by_event_type(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per event type; the
    sketch merges map-side, so its shuffle is a few KB per type and task."""
    return clean.groupBy("event_type").agg(F.approx_count_distinct("user_id", rsd).alias("users_estimate"))


def approx_time_quantiles_by_page(page_views: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of time on page per URL, from a
    mergeable quantile summary (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("time_on_page_seconds").cast("double"), [0.5, 0.9], accuracy)
    return (page_views.where(F.col("page_url").isNotNull())
            .groupBy("page_url").agg(q.alias("_q"))
            .select("page_url", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_top_search_terms(searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized queries.  Counts are combined
    map-side, so the shuffle carries one row per term and task and the
    counts are exact (well within the allowed error)."""
    return (searches.where(F.col("query").isNotNull())
            .groupBy("query").agg(F.count(F.lit(1)).alias("count_estimate"))
            .orderBy(F.desc("count_estimate"), F.asc("query"))
            .limit(k))
