"""Composite cleaners.

``clean_events`` is the whole-table profile: one frame for every event type,
incomplete rows kept and filled, text untouched.  The ``clean_<type>``
functions are the per-type profile: each keeps one event type, drops rows
missing its keys, normalizes its text and deduplicates before and after.
Steps run in a fixed order because the order changes the result (for example
the second deduplication precedes country normalization).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.contract import TYPED_PAGE_VIEW_DEFAULTS, WIDE_DEFAULTS
from clicklake.functions.text import lower_trim, upper_trim
from clicklake.functions.timestamps import utc_date
from clicklake.operators.cleaning import (
    dedupe_events,
    drop_incomplete,
    fill_categoricals,
    fill_numeric_zero,
    impute_mean,
    minmax_scale,
    parse_timestamps,
    select_event_type,
    zscore,
)


def clean_events(events: DataFrame) -> DataFrame:
    """Whole-table cleaning: dedupe raw rows, parse time, fill categorical
    defaults, zero-fill time and price, then add ``time_z`` (fitted on page
    views) and ``price_norm`` (fitted on all rows), both guarded."""
    df = dedupe_events(events)
    df = parse_timestamps(df)
    df = fill_categoricals(df, WIDE_DEFAULTS)
    df = fill_numeric_zero(df)
    df = zscore(df, "time_on_page_seconds", "time_z",
                fit_where=F.col("event_type") == "page_view", guard=True)
    return minmax_scale(df, "price", "price_norm", guard=True)


def page_views_of(clean: DataFrame) -> DataFrame:
    """Page views of a cleaned wide frame (event_type exactly page_view)."""
    return select_event_type(clean, "page_view")


def dedupe_normalized_instants(events: DataFrame) -> DataFrame:
    """Distinct rows after parsing the timestamp, so two spellings of one
    instant collapse; unparseable times compare as null."""
    return dedupe_events(parse_timestamps(events))


#: Columns that a row of the per-type profile must have.
NEEDED = {"page_view": ("page_url", "page_type", "timestamp"), "product_view": ("product_id", "category", "price"),
          "click": ("x_position", "y_position", "element_id"), "search": ("query",), "cart_event": ("product_id", "action")}


def complete_events(events: DataFrame, event_type: str) -> DataFrame:
    """The rows, as sent, that the per-type cleaner of a type keeps.  Enough
    where repeated rows and text forms don't matter, and cheaper: removing
    repeats shuffles every column."""
    return drop_incomplete(select_event_type(events, event_type), NEEDED[event_type])


PAGE_VIEW_COLUMNS = ("event_type", "user_id", "session_id", "timestamp", "page_url", "page_type",
                     "time_on_page_seconds", "referrer", "device_type", "country", "source_file",
                     "event_date", "time_zscore")


def clean_page_views(events: DataFrame) -> DataFrame:
    """Per-type page-view cleaning with a truncated-mean time fill and an
    unguarded ``time_zscore`` over the output rows."""
    df = complete_events(dedupe_events(events), "page_view")
    df = impute_mean(df, "time_on_page_seconds", truncate=True)
    df = fill_categoricals(df, TYPED_PAGE_VIEW_DEFAULTS)
    df = df.withColumns({"page_type": lower_trim("page_type"), "device_type": lower_trim("device_type")})
    df = parse_timestamps(df)
    df = dedupe_events(df)
    df = df.withColumns({"country": upper_trim("country"), "referrer": lower_trim("referrer"),
                         "event_date": utc_date("timestamp")})
    df = zscore(df, "time_on_page_seconds", "time_zscore", guard=False)
    return df.select(*PAGE_VIEW_COLUMNS)


PRODUCT_VIEW_COLUMNS = ("event_type", "user_id", "session_id", "timestamp", "product_id", "product_name",
                        "category", "price", "time_on_page_seconds", "source_file", "event_date",
                        "price_norm")


def clean_product_views(events: DataFrame) -> DataFrame:
    """Per-type product-view cleaning with an untruncated-mean time fill and
    an unguarded ``price_norm`` over the output rows.  Negative prices stay."""
    df = complete_events(dedupe_events(events), "product_view")
    df = df.withColumns({"category": lower_trim("category"),
                         "price": F.col("price").cast("double"),
                         "time_on_page_seconds": F.col("time_on_page_seconds").cast("double")})
    df = parse_timestamps(df)
    df = impute_mean(df, "time_on_page_seconds", truncate=False)
    df = dedupe_events(df).withColumn("event_date", utc_date("timestamp"))
    df = minmax_scale(df, "price", "price_norm", guard=False)
    return df.select(*PRODUCT_VIEW_COLUMNS)


CLICK_COLUMNS = ("event_type", "user_id", "session_id", "timestamp", "element_id", "element_type",
                 "page_url", "x_position", "y_position", "source_file", "event_date")


def clean_clicks(events: DataFrame) -> DataFrame:
    """Per-type click cleaning: positions as INT, element type lower-cased."""
    df = complete_events(dedupe_events(events), "click")
    df = df.withColumns({"x_position": F.col("x_position").try_cast("int"),
                         "y_position": F.col("y_position").try_cast("int")})
    df = parse_timestamps(df).withColumn("element_type", lower_trim("element_type"))
    df = dedupe_events(df).withColumn("event_date", utc_date("timestamp"))
    return df.select(*CLICK_COLUMNS)


SEARCH_COLUMNS = ("event_type", "user_id", "session_id", "timestamp", "query", "results_count",
                  "source_file", "event_date")


def clean_searches(events: DataFrame) -> DataFrame:
    """Per-type search cleaning: the query is trimmed and lower-cased, so
    searches differing only in case or padding collapse."""
    df = complete_events(dedupe_events(events), "search")
    df = df.withColumns({"query": lower_trim("query"),
                         "results_count": F.col("results_count").try_cast("int")})
    df = parse_timestamps(df)
    df = dedupe_events(df).withColumn("event_date", utc_date("timestamp"))
    return df.select(*SEARCH_COLUMNS)


CART_COLUMNS = ("event_type", "user_id", "session_id", "timestamp", "product_id", "product_name",
                "category", "price", "action", "source_file", "event_date")


def clean_cart_events(events: DataFrame) -> DataFrame:
    """Per-type cart cleaning: the action is trimmed and lower-cased; actions
    outside add and remove are kept."""
    df = complete_events(dedupe_events(events), "cart_event")
    df = parse_timestamps(df.withColumn("action", lower_trim("action")))
    df = dedupe_events(df).withColumn("event_date", utc_date("timestamp"))
    return df.select(*CART_COLUMNS)
