"""Strict parsing of the ISO instants that producers send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklake.contract import MONTH_NAMES

# YYYY-MM-DD, 'T' or one space, HH:MM:SS, optional fraction, optional 'Z'.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """ISO text to a timestamp; null unless the text has the strict shape and
    names a real instant.  No zone and a trailing 'Z' both mean UTC (the
    session time zone is UTC, see ``clicklake.session.use_utc``)."""
    c = _col(text)
    return F.when(c.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(F.regexp_replace(c, "Z$", "")))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the (UTC) session time zone."""
    return F.to_date(_col(ts))


_KEY_DATE = r"year=([0-9]{4})/([A-Za-z]+)/([0-9]{1,2})/"


def file_date(key: Column | str) -> Column:
    """Date named by ``year=YYYY/<MonthName>/<DD>`` folder segments of a lake
    key; null when the key lacks them or they name no real date."""
    c = _col(key)
    found = F.regexp_extract(c, _KEY_DATE, 0) != ""
    month = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.regexp_extract(c, _KEY_DATE, 2))
    text = F.concat_ws("-", F.regexp_extract(c, _KEY_DATE, 1),
                       F.lpad(month.cast("string"), 2, "0"),
                       F.lpad(F.regexp_extract(c, _KEY_DATE, 3), 2, "0"))
    return F.when(found & (month > 0), F.try_to_date(text, "yyyy-MM-dd"))
