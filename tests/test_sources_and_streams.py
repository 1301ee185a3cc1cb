"""Readers, writers and streaming jobs: brute-force parsing, round trips,
and streams run in several batches with a restart in the middle."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from clicklake.operators import metrics as m
from clicklake.operators import validation as v
from clicklake.sources import tables
from clicklake.streaming import jobs as st
from tests.conftest import data_root

LONG_COLUMNS = {"time_on_page_seconds", "x_position", "y_position", "results_count"}


def _expected_value(rec, col):
    """What the fixed-schema reader gives for one key of a JSON object."""
    if col not in rec or rec[col] is None:
        return None, False
    x = rec[col]
    if col == "price":
        ok = isinstance(x, (int, float)) and not isinstance(x, bool)
        return (float(x), False) if ok else (None, True)
    if col in LONG_COLUMNS:
        ok = isinstance(x, int) and not isinstance(x, bool)
        return (x, False) if ok else (None, True)
    if isinstance(x, str):
        return x, False
    if col == "session_id" and isinstance(x, int) and not isinstance(x, bool):
        return str(x), False
    return None, True


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _staged_events(spark, parts: int) -> tuple[str, object]:
    """Split the odd sample into ``parts`` files landing in one folder."""
    events = tables.web_events(spark, str(data_root() / "odd"))
    folder = _folder() + "/landing"
    events.repartition(parts).write.parquet(folder)
    return folder, events


def test_running_counts_survive_restart(spark):
    folder, events = _staged_events(spark, 6)
    work = _folder()
    stream = st.folder_stream(spark, folder, events.schema, max_files_per_trigger=2)
    counts = st.running_event_type_counts(stream)
    users = st.running_users_by_event_type(stream)
    # First run stops after one batch; the restart resumes from the checkpoint.
    q1 = st.run_aggregate(counts, f"{work}/counts", f"{work}/ck_counts", once=False)
    q2 = st.run_aggregate(users, f"{work}/users", f"{work}/ck_users", once=False)
    for q in (q1, q2):
        while q.lastProgress is None:
            q.awaitTermination(1)
        q.stop()
    st.stream_to_table(counts, f"{work}/counts", f"{work}/ck_counts")
    st.stream_to_table(users, f"{work}/users", f"{work}/ck_users")
    got = {r.event_type: r["count"] for r in spark.read.parquet(f"{work}/counts").collect()}
    want = {r.event_type: r["count"] for r in m.event_type_counts(events).collect()}
    assert got == want
    got_u = {r.event_type: r.users for r in spark.read.parquet(f"{work}/users").collect()}
    want_u = {r.event_type: r.users for r in m.users_by_event_type(events).collect()}
    assert got_u == want_u


def test_hourly_page_views_stream(spark):
    folder, events = _staged_events(spark, 4)
    work = _folder()
    stream = st.folder_stream(spark, folder, events.schema, max_files_per_trigger=1)
    got = {r.window_start: (r.page_views, r.users)
           for r in st.stream_hourly_page_views(stream, f"{work}/out", f"{work}/ck").collect()}
    from clicklake.functions.timestamps import parse_instant
    pv = (events.where(F.col("event_type") == "page_view")
          .select(F.date_trunc("hour", parse_instant("timestamp")).alias("h"), "user_id")
          .where("h IS NOT NULL").groupBy("h").agg(F.count(F.lit(1)).alias("n"),
                                                    F.count_distinct("user_id").alias("u")))
    want = {r.h: (r.n, r.u) for r in pv.collect()}
    assert got == want


def test_ingest_stream_equals_batch_after_restart(spark):
    landed = tables.landed_files(spark, str(data_root() / "odd"))
    folder = _folder() + "/landing"
    landed.orderBy("landed_at").repartition(5).write.parquet(folder)
    work = _folder()
    stream = st.folder_stream(spark, folder, landed.schema, max_files_per_trigger=2)
    q = st.ingest_stream(stream, f"{work}/out", f"{work}/ck", once=False)
    while q.lastProgress is None:
        q.awaitTermination(1)
    q.stop()
    st.ingest_stream(stream, f"{work}/out", f"{work}/ck").awaitTermination()
    got = st.read_ingest_output(spark, f"{work}/out", "verdicts")
    want = v.file_verdicts(landed)
    assert got.count() == want.count() == landed.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    totals = {r.metric: r.value for r in st.ingress_totals(spark, f"{work}/out").collect()}
    assert totals == {r.metric: r.value for r in v.ingress_metrics(want).collect()}
    accepted = st.read_ingest_output(spark, f"{work}/out", "accepted")
    quarantined = st.read_ingest_output(spark, f"{work}/out", "quarantine")
    routed = v.route_quarantine(landed)
    assert accepted.count() + quarantined.count() == routed.count()


def test_lake_stream_adds_one_file_to_a_folder(spark):
    """Rows made up for the test: many landed files with events of one day."""
    line = '{{"event_type": "search", "user_id": "u{0}", "session_id": "s{0}", "timestamp": "2024-05-01T10:00:00Z", "query": "tea", "results_count": 1}}'
    rows = [(f"raw/{i}.json", len(line), dt.datetime(2024, 5, 1), line.format(i)) for i in range(40)]
    folder, work = _folder() + "/landing", _folder()
    landed = spark.createDataFrame(rows, "file_key string, size_bytes long, landed_at timestamp, body string")
    landed.repartition(8).write.parquet(folder)
    st.await_all(st.stream_clean_to_lake(st.folder_stream(spark, folder, landed.schema), f"{work}/lake", f"{work}/q", f"{work}/ck"))
    lake = st.read_lake_events(spark, f"{work}/lake")
    assert lake.select("file_key").distinct().count() == 40
    assert len(list(Path(f"{work}/lake").rglob("part-*"))) == 1
