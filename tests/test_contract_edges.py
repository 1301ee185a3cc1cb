"""Rows that break the event contract in one way each; all made up."""

from __future__ import annotations

import json
import tempfile

import pytest

from clicklake.functions.timestamps import parse_instant
from clicklake.plans import reports


def landed(spark, lines, key="raw/year=2020/May/01/search/data-1.json"):
    body = "\n".join(lines)
    return spark.createDataFrame([(key, len(body.encode()), None, body)], "file_key string, size_bytes long, landed_at timestamp, body string")


def test_a_trailing_line_break_is_no_instant(spark):
    rows = spark.createDataFrame([("2020-05-01T10:00:00",), ("2020-05-01T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_instant("t")).collect()] == [False, True]


@pytest.mark.parametrize(("report", "count"), [(reports.run_wide_report, 7), (reports.run_typed_report, 6)])
def test_reports_from_a_lake_with_bad_lines(spark, report, count):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    view = {"event_type": "page_view", "user_id": "u", "session_id": "1", "timestamp": "2020-05-01T10:00:00", "page_url": "https://shop/a", "page_type": "home",
            "time_on_page_seconds": 9, "device_type": "mobile", "country": "Chile"}
    spark.createDataFrame([(json.dumps(view),), ('{"event_type": "page_view", "user',), (json.dumps(view) + " tail",)], "value string").coalesce(1).write.text(f"{folder}/lake")
    rows = {r.metric: r.rows for r in report(spark, f"{folder}/lake", f"{folder}/out").collect()}
    assert len(rows) == count and rows["top_pages"] == 1 and rows["product_perf"] == 0
    assert spark.read.parquet(f"{folder}/out/_malformed_lines").agg({"lines": "sum"}).first()[0] == 2
