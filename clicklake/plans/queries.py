"""Named jobs over the shop's tables.

Each function takes a Spark session and the folder holding the tables
(``web_events``, ``landed_files``, ``arrival_notices``, ``transactions``,
``products``, one ``<name>.parquet`` each) and returns a lazy DataFrame.
Jobs that write (reports, lake, quarantine, streams) write below a new
folder in the session's shared root (``clicklake.session.work_folder``) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.contract import WIDE_DEFAULTS
from clicklake.operators import cleaning as c
from clicklake.operators import cube
from clicklake.operators import identities as ids
from clicklake.operators import journeys as j
from clicklake.operators import metrics as m
from clicklake.operators import navigation as nav
from clicklake.operators import prices
from clicklake.operators import profiles as p
from clicklake.operators import segments as seg
from clicklake.operators import suggestions
from clicklake.operators import validation as v
from clicklake.plans import reports
from clicklake.plans import daily_kpis as kpis
from clicklake.plans import replay, shop_model
from clicklake.streaming import bounded
from clicklake.streaming import jobs as st
from clicklake.session import ensure_checkpoint_dir, use_utc, work_folder
from clicklake.sources import tables as t

# Report date stamped on metric rows that carry no date of their own.
DEFAULT_REPORT_DATE = dt.date(2022, 1, 1)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return t.web_events(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.clean_events(_events(spark, data_dir))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with parsed times and repeats: enough, and far cheaper than
    cleaning, for distinct counts, first and last times."""
    return c.parse_timestamps(_events(spark, data_dir))


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned page views.  Other events are left out before cleaning: the
    time statistics are those of page views, so one pass finds both."""
    return p.clean_events(p.page_views_of(_events(spark, data_dir))).drop("price_norm")


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return t.landed_files(spark, data_dir)


# ------------------------------------------------------------ cleaning ----

def select_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.select_event_type(_events(spark, data_dir), "page_view")


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.dedupe_events(_events(spark, data_dir))


def dedupe_normalized_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.dedupe_normalized_instants(_events(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.parse_timestamps(_events(spark, data_dir))


def add_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.add_event_date(_events(spark, data_dir))


def cast_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.cast_numerics(_events(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.drop_incomplete(_events(spark, data_dir))


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.fill_categoricals(_events(spark, data_dir), WIDE_DEFAULTS)


def fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.fill_numeric_zero(_events(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    pv = c.select_event_type(_events(spark, data_dir), "page_view")
    return c.impute_mean(pv, "time_on_page_seconds", truncate=True)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.normalize_text(_events(spark, data_dir))


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    df = c.fill_numeric_zero(_events(spark, data_dir))
    return c.zscore(df, "time_on_page_seconds", "time_z", fit_on=c.select_event_type(df, "page_view"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.minmax_scale(c.fill_numeric_zero(_events(spark, data_dir)), "price", "price_norm")


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def clean_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.clean_page_views(_events(spark, data_dir))


def clean_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.clean_product_views(_events(spark, data_dir))


def clean_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.clean_clicks(_events(spark, data_dir))


def clean_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.clean_searches(_events(spark, data_dir))


def clean_cart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return p.clean_cart_events(_events(spark, data_dir))


# ------------------------------------------------------------- metrics ----

def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.event_type_counts(_events(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.top_pages(_page_views(spark, data_dir))


def bounce_rate_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.bounce_rate_by_entry(_page_views(spark, data_dir))


def bounce_rate_by_page_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.bounce_rate_by_page_type(p.clean_page_views(_events(spark, data_dir)))


def referrer_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic sources ranked by how sessions entering through them behave,
    over the per-type page-view cleaning (referrers lower-cased, 'direct'
    when missing)."""
    return m.referrer_engagement(p.clean_page_views(_events(spark, data_dir)))


def users_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.users_by_event_type(_events(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _events(spark, data_dir)
    return m.funnel_stages(*[p.complete_events(e, stage) for stage in m.FUNNEL_STAGES])


def product_gap_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.product_gap_by_id(_clean(spark, data_dir))


def product_gap_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _events(spark, data_dir)
    return m.product_gap_by_name(p.clean_product_views(e), p.clean_cart_events(e))


def sequence_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.sequence_page_views(_page_views(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.session_paths(_page_views(spark, data_dir))


def top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.top_paths_of_views(_page_views(spark, data_dir))


def device_country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.device_country_engagement(_page_views(spark, data_dir))


def time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.time_anomalies(_page_views(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.page_transitions(_page_views(spark, data_dir))


def navigation_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav.navigation_page_rank(m.page_transitions(_page_views(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.session_summary(_clean(spark, data_dir))


def daily_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_bounce_rate(_page_views(spark, data_dir))


def daily_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_event_type_counts(_clean(spark, data_dir))


def daily_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_top_pages(_page_views(spark, data_dir))


def daily_funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_funnel_stages(_timed(spark, data_dir))


def search_terms_zero_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.search_terms_zero_results(p.clean_searches(_events(spark, data_dir)))


def click_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.click_heatmap(p.clean_clicks(_events(spark, data_dir)))


def approx_users_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.approx_users_by_event_type(_clean(spark, data_dir))


def approx_time_quantiles_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.approx_time_quantiles_by_page(_page_views(spark, data_dir))


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.approx_top_search_terms(p.clean_searches(_events(spark, data_dir)))


def late_event_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.write_late_split(_events(spark, data_dir), work_folder(spark, "late_event_split"))


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.session_segments(_clean(spark, data_dir))


# ------------------------------------------------------------ journeys ----

def session_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return j.write_session_windows(_clean(spark, data_dir), work_folder(spark, "session_time_windows"))


def search_to_product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return j.search_to_product_view(p.clean_searches(_events(spark, data_dir)), _timed(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return j.user_retention(_timed(spark, data_dir))


def incremental_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures, brought up to date by one run per year of lake files."""
    return kpis.refresh_by_year(_events(spark, data_dir), work_folder(spark, "daily_kpis"))


def frequent_partial_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return nav.frequent_partial_paths(m.session_paths(_page_views(spark, data_dir)))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and distinct users by month, device, country and referrer, with all
    subtotals."""
    return cube.write_traffic_cube(p.clean_page_views(_events(spark, data_dir)), work_folder(spark, "traffic_cube"))


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    sent = c.dedupe_events(p.page_views_of(_events(spark, data_dir)))
    return j.write_without_crawlers(sent, _page_views(spark, data_dir), work_folder(spark, "crawler_sessions"))


# ------------------------------------------------------------ commerce ----


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for each product's page."""
    return suggestions.products_viewed_together(c.select_event_type(_events(spark, data_dir), "product_view"))


# ---------------------------------------------------------- landing ----

def scan_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.scan_raw_lines(_landed(spark, data_dir))


def check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.check_json(_landed(spark, data_dir))


def check_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.check_event_type(_landed(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.check_required_fields(_landed(spark, data_dir))


def check_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.check_numeric_types(_landed(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.check_non_negative(_landed(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.check_domains(_landed(spark, data_dir))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.validate_events(_landed(spark, data_dir))


def file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.file_verdicts(_landed(spark, data_dir))


def ingress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.ingress_metrics(v.file_verdicts(_landed(spark, data_dir)))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.rejection_summary(_landed(spark, data_dir))


def arrival_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return v.arrival_manifest(t.arrival_notices(spark, data_dir))


def notice_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.notice_file_reconciliation(v.arrival_manifest(t.arrival_notices(spark, data_dir)),
                                        _landed(spark, data_dir))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events of rejected files, appended to a lake."""
    out = work_folder(spark, "quarantine_replay")
    return replay.replay_quarantine(_landed(spark, data_dir), f"{out}/store", f"{out}/lake")


# ------------------------------------------------------------ sources ----


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wide_report(_events(spark, data_dir), work_folder(spark, "wide_report"), DEFAULT_REPORT_DATE)


def typed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.typed_report(_events(spark, data_dir), work_folder(spark, "typed_report"), DEFAULT_REPORT_DATE)



# ----------------------------------------------------------- streaming ----

def stream_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = work_folder(spark, "stream_event_type_counts")
    events = st.table_stream(spark, data_dir, "web_events")
    return st.stream_to_table(st.running_event_type_counts(events), f"{work}/out", f"{work}/checkpoint")


def stream_users_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = work_folder(spark, "stream_users_by_event_type")
    events = st.table_stream(spark, data_dir, "web_events")
    return st.stream_to_table(st.running_users_by_event_type(events), f"{work}/out", f"{work}/checkpoint")


def stream_hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = work_folder(spark, "stream_hourly_page_views")
    events = st.table_stream(spark, data_dir, "web_events")
    return st.stream_hourly_page_views(events, f"{work}/out", f"{work}/checkpoint")


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = work_folder(spark, "ingest_stream")
    files = st.table_stream(spark, data_dir, "landed_files")
    st.ingest_stream(files, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return st.read_ingest_output(spark, f"{work}/out", "verdicts")


def stream_clean_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    work = work_folder(spark, "stream_clean_to_lake")
    files = st.table_stream(spark, data_dir, "landed_files")
    st.await_all(st.stream_clean_to_lake(files, f"{work}/lake", f"{work}/quarantine", f"{work}/checkpoint"))
    return st.read_lake_events(spark, f"{work}/lake")


def hourly_event_type_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour and type; those more than two days late apart."""
    use_utc(spark)
    work = work_folder(spark, "hourly_event_type_counts")
    bounded.count_hours(st.table_stream(spark, data_dir, "web_events"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return bounded.hourly_counts(spark, f"{work}/out")


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions inferred from pauses while events arrive."""
    use_utc(spark)
    work = work_folder(spark, "live_sessions")
    bounded.infer_sessions(st.table_stream(spark, data_dir, "web_events"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return bounded.live_sessions(spark, f"{work}/out")
