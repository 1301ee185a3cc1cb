"""End-to-end reports: read the lake, clean, compute metrics, export.

Both reports write the cleaned events once as Parquet below the output base
and compute every metric from that table: the cleaning (with its global
statistics and deduplication shuffle) runs once, the metrics read only the
columns they need, and a lost executor never forces the cleaning to rerun.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.operators import metrics as m
from clicklake.operators import profiles as p
from clicklake.sources.events import read_event_files
from clicklake.sources.metric_tables import write_metric_tables


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_counts(written: DataFrame, names: Iterable[str]) -> DataFrame:
    """(metric, rows) for every metric, 0 for one without rows, from the
    per-date counts of the tables written."""
    listed = written.sparkSession.createDataFrame([(name, 0) for name in names], "metric string, rows long")
    return listed.unionByName(written.select("metric", "rows")).groupBy("metric").agg(F.sum("rows").cast("bigint").alias("rows"))


def _lake_events(spark: SparkSession, lake: str, base: str) -> DataFrame:
    """The lake's events.  Lines that are not one JSON object are left out;
    ``<base>/_malformed_lines`` holds their number per source file."""
    lines = read_event_files(spark, lake)
    (lines.where(~F.col("is_event")).groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
     .write.mode("overwrite").parquet(f"{base.rstrip('/')}/_malformed_lines"))
    return lines.where("is_event").drop("is_event", "corrupt_record")


def wide_metrics(clean: DataFrame) -> dict[str, DataFrame]:
    """The batch job's seven metrics over the whole-table cleaning."""
    pv = p.page_views_of(clean)
    return {
        "top_pages": m.top_pages(pv),
        "bounce_rate": m.bounce_rate_by_entry(pv),
        "funnel": m.users_by_event_type(clean),
        "product_perf": m.product_gap_by_id(clean),
        "top_paths": m.top_paths_of_views(pv),
        "device_country": m.device_country_engagement(pv),
        "anomalies": m.time_anomalies(pv),
    }


def metrics_of_events(events: DataFrame, base: str) -> dict[str, DataFrame]:
    """``wide_metrics`` of raw events, cleaned once and kept below ``base``."""
    return wide_metrics(_materialize(p.clean_events(events), f"{base.rstrip('/')}/_clean_events"))


def wide_report(events: DataFrame, base: str, report_date: dt.date | None = None) -> DataFrame:
    """Clean ``events`` once, export the seven metrics below ``base`` and
    return (metric, rows)."""
    report_date = report_date or dt.date.today()
    metrics = metrics_of_events(events, base)
    return _row_counts(write_metric_tables(metrics, base, report_date), metrics)


def typed_metrics(page_views: DataFrame, product_views: DataFrame,
                  cart_events: DataFrame) -> dict[str, DataFrame]:
    """The notebook's six metrics over the per-type cleanings."""
    return {
        "top_pages": m.top_pages(page_views),
        "bounce_rate": m.bounce_rate_by_page_type(page_views),
        "funnel": m.funnel_stages(page_views, product_views, cart_events),
        "product_perf": m.product_gap_by_name(product_views, cart_events),
        "top_paths": m.top_paths_of_views(page_views),
        "device_country": m.device_country_engagement(page_views),
    }


def typed_report(events: DataFrame, base: str, report_date: dt.date | None = None) -> DataFrame:
    """Clean each event type separately, export the six metrics below
    ``base`` and return (metric, rows)."""
    report_date = report_date or dt.date.today()
    root = base.rstrip("/")
    cleaners = {"page_views": p.clean_page_views, "product_views": p.clean_product_views,
                "clicks": p.clean_clicks, "searches": p.clean_searches, "cart_events": p.clean_cart_events}
    cleaned = {name: _materialize(fn(events), f"{root}/_clean_{name}") for name, fn in cleaners.items()}
    metrics = typed_metrics(cleaned["page_views"], cleaned["product_views"], cleaned["cart_events"])
    return _row_counts(write_metric_tables(metrics, base, report_date), metrics)


def run_wide_report(spark: SparkSession, lake: str, base: str, report_date: dt.date | None = None) -> DataFrame:
    """Batch job entry point: read the JSON lake at ``lake`` with the fixed
    event schema and export the wide report below ``base``."""
    return wide_report(_lake_events(spark, lake, base), base, report_date)


def run_typed_report(spark: SparkSession, lake: str, base: str, report_date: dt.date | None = None) -> DataFrame:
    """Notebook entry point: the typed report from the JSON lake at ``lake``."""
    return typed_report(_lake_events(spark, lake, base), base, report_date)
