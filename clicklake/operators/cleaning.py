"""Column-level cleaning steps over a wide event frame.

Each step is a lazy ``DataFrame -> DataFrame`` function.  Global statistics
(means, deviations, ranges) are scalar subqueries over a one-row aggregate:
Spark computes them once while running the query, no action runs while the
plan is built, and no row is joined against the statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.contract import LOWER_TEXT_COLUMNS, UPPER_TEXT_COLUMNS
from clicklake.functions.text import lower_trim, upper_trim
from clicklake.functions.timestamps import parse_instant, utc_date


def select_event_type(df: DataFrame, event_type: str = "page_view") -> DataFrame:
    """Rows whose event_type equals ``event_type`` exactly (null never matches)."""
    return df.where(F.col("event_type") == F.lit(event_type))


def dedupe_events(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, nulls equal to nulls.

    Planned as a hash aggregate on every column with a map-side partial
    aggregate, so heavily repeated rows collapse before the shuffle."""
    return df.dropDuplicates()


def parse_timestamps(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the ISO text in ``column`` by a timestamp (null if unparseable)."""
    return df.withColumn(column, parse_instant(column))


def add_event_date(df: DataFrame, column: str = "timestamp", out: str = "event_date") -> DataFrame:
    """Add the UTC calendar date of the event; the time may be text or parsed."""
    field = df.schema[column].dataType.typeName()
    ts = F.col(column) if field in ("timestamp", "timestamp_ntz") else parse_instant(column)
    return df.withColumn(out, utc_date(ts))


DOUBLE_COLUMNS = ("time_on_page_seconds", "price")
INT_COLUMNS = ("x_position", "y_position", "results_count")


def cast_numerics(df: DataFrame, doubles: Iterable[str] = DOUBLE_COLUMNS,
                  ints: Iterable[str] = INT_COLUMNS) -> DataFrame:
    """Times and prices as DOUBLE; coordinates and counts as INT (null when
    out of the INT range)."""
    present = set(df.columns)
    casts = {c: F.col(c).try_cast("double") for c in doubles if c in present}
    casts.update({c: F.col(c).try_cast("int") for c in ints if c in present})
    return df.withColumns(casts)


def drop_incomplete(df: DataFrame, cols: Iterable[str] = ("page_url", "page_type", "timestamp")) -> DataFrame:
    """Rows with a non-null value in every listed column; empty text counts."""
    return df.dropna(how="any", subset=list(cols))


def fill_categoricals(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace null text with fixed defaults; empty strings and case stay."""
    return df.fillna(dict(defaults))


def fill_numeric_zero(df: DataFrame, cols: Iterable[str] = DOUBLE_COLUMNS) -> DataFrame:
    """Cast the listed columns to DOUBLE and replace nulls with 0."""
    cols = list(cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


def _truncate(c: Column) -> Column:
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


def impute_mean(df: DataFrame, column: str = "time_on_page_seconds", truncate: bool = False,
                fit_on: DataFrame | None = None) -> DataFrame:
    """Fill nulls of ``column`` with its mean over ``fit_on`` (default: ``df``);
    with ``truncate`` the mean is cut toward zero.  The column becomes DOUBLE.
    If every value is null the column stays null."""
    fit = df if fit_on is None else fit_on
    mean = fit.select(F.avg(F.col(column).cast("double"))).scalar()
    fill = _truncate(mean).cast("double") if truncate else mean
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), fill))


def normalize_text(df: DataFrame, lower: Iterable[str] = LOWER_TEXT_COLUMNS,
                   upper: Iterable[str] = UPPER_TEXT_COLUMNS) -> DataFrame:
    """Trim U+0020 spaces, then lower-case (or upper-case) with full Unicode
    case mapping.  Columns missing from ``df`` are skipped."""
    present = set(df.columns)
    changes = {c: lower_trim(c) for c in lower if c in present}
    changes.update({c: upper_trim(c) for c in upper if c in present})
    return df.withColumns(changes)


def zscore(df: DataFrame, column: str = "time_on_page_seconds", out: str = "time_z",
           fit_on: DataFrame | None = None, guard: bool = True, fit_where: Column | None = None) -> DataFrame:
    """``(x - mean) / sample stddev`` with statistics over ``fit_on``
    (default ``df``), restricted to rows where ``fit_where`` holds.

    ``fit_where`` is applied inside the aggregate rather than as a filter, so
    the statistics read exactly the frame being scaled and Spark can reuse
    its shuffles (for example a deduplication) instead of repeating them.
    With ``guard`` a null mean becomes 0 and a null or zero deviation 1, so
    the result is always defined; without it the result is null when the
    deviation is null or 0."""
    fit = df if fit_on is None else fit_on
    x = F.col(column).cast("double")
    xf = x if fit_where is None else F.when(fit_where, x)
    stats = fit.select(F.struct(F.avg(xf).alias("m"), F.stddev_samp(xf).alias("s"))).scalar()
    m, s = stats["m"], stats["s"]
    if guard:
        m = F.coalesce(m, F.lit(0.0))
        s = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
    else:
        s = F.when(s != 0, s)
    return df.withColumn(out, (x - m) / s)


def minmax_scale(df: DataFrame, column: str = "price", out: str = "price_norm",
                 fit_on: DataFrame | None = None, guard: bool = True) -> DataFrame:
    """``(x - min) / (max - min)`` with the range over ``fit_on``.

    With ``guard`` a null min becomes 0, a null or zero max 1, and a zero
    range divides by 1; without it the result is null for a zero range."""
    fit = df if fit_on is None else fit_on
    x = F.col(column).cast("double")
    stats = fit.select(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    lo, hi = stats["lo"], stats["hi"]
    if guard:
        lo = F.coalesce(lo, F.lit(0.0))
        hi = F.when(hi.isNull() | (hi == 0), F.lit(1.0)).otherwise(hi)
        span = F.when((hi - lo) == 0, F.lit(1.0)).otherwise(hi - lo)
    else:
        span = F.when((hi - lo) != 0, hi - lo)
    return df.withColumn(out, (x - lo) / span)
