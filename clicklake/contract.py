"""The event contract: one place for the event schema, validation rules and
cleaning defaults.  Read schemas, validators and cleaners all derive from it."""

from __future__ import annotations

from pyspark.sql import types as T

# Event types known to the shop's producers.
EVENT_TYPES = ("page_view", "click", "search", "product_view", "cart_event")

# Columns of one wide event row, in lake order, with their read types.
EVENT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("event_type", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("timestamp", T.StringType()),
    ("page_url", T.StringType()),
    ("page_type", T.StringType()),
    ("time_on_page_seconds", T.LongType()),
    ("referrer", T.StringType()),
    ("device_type", T.StringType()),
    ("country", T.StringType()),
    ("element_id", T.StringType()),
    ("element_type", T.StringType()),
    ("x_position", T.LongType()),
    ("y_position", T.LongType()),
    ("query", T.StringType()),
    ("results_count", T.LongType()),
    ("product_id", T.StringType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("price", T.DoubleType()),
    ("action", T.StringType()),
)
EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# Required keys per event type, in the order a missing-field message lists them.
REQUIRED_KEYS: dict[str, tuple[str, ...]] = {
    "page_view": ("user_id", "session_id", "timestamp", "page_url", "page_type",
                  "time_on_page_seconds", "device_type", "country"),
    "click": ("user_id", "session_id", "timestamp", "element_id", "element_type",
              "page_url", "x_position", "y_position"),
    "search": ("user_id", "session_id", "timestamp", "query", "results_count"),
    "product_view": ("user_id", "session_id", "timestamp", "product_id", "category",
                     "price", "time_on_page_seconds"),
    "cart_event": ("user_id", "session_id", "timestamp", "product_id", "action"),
}

# Closed, case-sensitive value sets checked at the landing gate.
DEVICE_TYPES = ("mobile", "desktop", "tablet")
PAGE_TYPES = ("home", "category", "product", "cart", "checkout")
CART_ACTIONS = ("add", "remove")

# Categorical defaults of the whole-table (batch job) cleaning.
WIDE_DEFAULTS = {"country": "unknown", "device_type": "unknown",
                 "page_type": "unknown", "referrer": "direct"}
# Page-view defaults of the per-type (notebook) cleaning, before normalization.
TYPED_PAGE_VIEW_DEFAULTS = {"country": "UNKNOWN", "device_type": "UNKNOWN",
                            "referrer": "DIRECT"}

# Text columns normalized by trim + lower case, and by trim + upper case.
LOWER_TEXT_COLUMNS = ("page_type", "device_type", "referrer", "element_type",
                      "query", "category", "action")
UPPER_TEXT_COLUMNS = ("country",)

# English month names as they appear in lake folder names.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

# Longest file-level error message kept in a verdict.
MAX_ERROR_CHARS = 256
