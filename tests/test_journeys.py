"""Outputs that journeys and landing reports write beside their result, on
events made up for the tests."""

import datetime as dt
import json

from clicklake.operators import journeys as j
from clicklake.plans.daily_kpis import daily_figures, refresh_daily_kpis
from clicklake.session import ensure_checkpoint_dir

EVENT = "event_type string, user_id string, session_id string, timestamp timestamp, page_url string"


def at(minute, second=0):
    return dt.datetime(2024, 5, 1, 10) + dt.timedelta(minutes=minute, seconds=second)


def test_pauses_split_sessions_only_above_the_limit(spark, tmp_path):
    rows = [("page_view", "u", "a", at(0), "/1"), ("page_view", "u", "a", at(30), "/2"),
            ("page_view", "u", "a", at(60, 1), "/1"), ("page_view", "u", "b", at(61), "/2"),
            ("click", "u", None, at(62), None), ("page_view", None, "c", at(0), "/3"), ("page_view", "v", "d", None, "/3")]
    out = str(tmp_path / "windows")
    sessions = j.write_session_windows(spark.createDataFrame(rows, EVENT), out)
    found = sorted(tuple(r) for r in sessions.select("events", "page_views", "session_ids").collect())
    assert found == [(2, 2, ["a"]), (3, 2, ["a", "b"])]
    bounces = {r.definition: (r.sessions, r.bounces) for r in spark.read.parquet(f"{out}/bounces").collect()}
    assert bounces == {"inferred": (2, 0), "producer": (4, 3)}
    paths = {(r.definition, *r.path): r["count"] for r in spark.read.parquet(f"{out}/top_paths").collect()}
    assert paths == {("inferred", "/1", "/2"): 2, ("producer", "/1", "/2", "/1"): 1, ("producer", "/2"): 1, ("producer", "/3"): 2}


def test_crawlers_are_told_by_many_short_views(spark):
    views = ([("crawler", "bot", 1)] * 20 + [("reader", "u", 40)] * 30 + [("short", "u", 0)] * 19
             + [("untimed", "u", None)] * 30 + [(None, "u", 1)] * 30 + [("mixed", "u", -1)] * 30)
    found = j.crawler_sessions(spark.createDataFrame(views, "session_id string, user_id string, time_on_page_seconds long")).collect()
    assert [tuple(r) for r in found] == [("crawler", "bot", 20, 1.0)]


def test_repeated_file_dates_change_no_daily_figure(spark, tmp_path):
    ensure_checkpoint_dir(spark)
    schema = "event_type string, user_id string, session_id string, timestamp string, source_file string"
    first = spark.createDataFrame([("page_view", "u", "a", "2024-05-01T10:00:00", "year=2024/May/1/x.json"),
                                   ("click", "v", "b", "2024-05-01T11:00:00", "odd.json"), ("click", "v", "b", "never", "odd.json")], schema)
    late = spark.createDataFrame([("click", "u", "c", "2024-05-01T12:00:00", "year=2024/May/3/x.json"),
                                  ("click", "w", None, "2024-05-03T12:00:00", "year=2024/May/3/x.json")], schema)
    store = str(tmp_path / "kpis")
    refresh_daily_kpis(first, store)
    day = tmp_path / "kpis" / "days" / "event_date=2024-05-03"
    expected = [(dt.date(2024, 5, 1), 3, 1, 2, 3, dt.date(2024, 5, 3)), (dt.date(2024, 5, 3), 1, 0, 1, 0, dt.date(2024, 5, 3))]
    assert sorted(map(tuple, refresh_daily_kpis(late, store).collect())) == expected
    before = sorted(day.iterdir())
    assert sorted(map(tuple, refresh_daily_kpis(first, store).collect())) == expected
    assert sorted(day.iterdir()) == before  # a day that no new file touches stays as it is


def test_daily_figures_hold_no_event_several_times(spark):
    events = spark.createDataFrame([("d", "none", "page_view", "u", "a"), ("d", "2024-05-02", "click", "u", None), ("d", "2024-05-01", None, None, "b"),
                                    ("e", "none", "click", None, None)],
                                   "event_date string, file_date string, event_type string, user_id string, session_id string")
    figures = daily_figures(events)
    assert sorted(map(tuple, figures.collect())) == [("d", 3, 1, 1, 2, dt.date(2024, 5, 2)), ("e", 1, 0, 0, 0, None)]
    plan = figures._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "SortAggregate" not in plan


def view(session, url, **more):
    return json.dumps({"event_type": "page_view", "user_id": "u", "session_id": session, "timestamp": "2024-05-01T10:00:00Z",
                       "page_url": url, "page_type": "home", "time_on_page_seconds": 5, "referrer": "direct",
                       "device_type": "mobile", "country": "NO"} | more)
