"""Queries without a plain-SQL statement: checked against brute force,
stated error bounds, held-out accuracy, round trips and invariants."""

import datetime as dt
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from clicklake.operators import metrics as m
from clicklake.operators import navigation as nav
from clicklake.operators import profiles as p
from clicklake.operators.slices import slice_rows
from clicklake.plans import reports
from clicklake.sources import tables
from tests.conftest import data_root


def _sample(spark, name="sf0.01"):
    return tables.web_events(spark, str(data_root() / name))


def test_page_rank_matches_power_iteration(spark):
    pv = p.page_views_of(p.clean_events(_sample(spark, "sf0.001")))
    trans = m.page_transitions(pv)
    edges = trans.collect()
    pages = sorted({e.from_page for e in edges} | {e.to_page for e in edges})
    idx = {u: i for i, u in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e.from_page], idx[e.to_page]] += e.transitions
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        nxt = 0.15 / n + 0.85 * (flow + r[~has].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.page_url: row.rank for row in nav.navigation_page_rank(trans).collect()}
    assert set(got) == set(pages)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for u in pages:
        assert abs(got[u] - r[idx[u]]) <= 1e-4 * r[idx[u]], u


def test_approximate_metrics_within_bounds(spark):
    clean = p.clean_events(_sample(spark))
    exact = {r.event_type: r.users for r in m.users_by_event_type(clean).collect()}
    approx = {r.event_type: r.users_estimate for r in m.approx_users_by_event_type(clean).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k
    pv = p.page_views_of(clean).where("page_url IS NOT NULL")
    times = {}
    for r in pv.select("page_url", "time_on_page_seconds").collect():
        times.setdefault(r.page_url, []).append(r.time_on_page_seconds)
    for r in m.approx_time_quantiles_by_page(pv).collect():
        values = times[r.page_url]
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            n = len(values)
            assert got in values
            assert sum(x <= got for x in values) >= (q - 0.01) * n
            assert sum(x < got for x in values) <= (q + 0.01) * n
    searches = p.clean_searches(_sample(spark))
    total = searches.count()
    counts = {r.query: r["count"] for r in searches.groupBy("query").count().collect()}
    top = m.approx_top_search_terms(searches).collect()
    assert len(top) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for r in top:
        assert abs(r.count_estimate - counts[r.query]) <= 0.01 * total
    must = {q for q, c in counts.items() if c > twentieth + 0.01 * total}
    assert must <= {r.query for r in top}


def test_sequence_numbers_follow_time_order(spark):
    pv = p.page_views_of(p.clean_events(_sample(spark)))
    seqs = m.sequence_page_views(pv).collect()
    by_session = {}
    for r in seqs:
        by_session.setdefault(r.session_id, []).append(r)
    assert len(seqs) == pv.count()
    def order(r):
        return (r.timestamp is not None, r.timestamp or dt.datetime.min, r.page_url is not None, r.page_url or "")
    for rows in by_session.values():
        rows.sort(key=lambda r: r.rn)
        assert [r.rn for r in rows] == list(range(1, len(rows) + 1))
        keys = [order(r) for r in rows]
        assert keys == sorted(keys)


def _metric_table(spark, base, name):
    return spark.read.parquet(f"{base}/{name}").drop("event_date")


def test_reports_write_every_metric(spark):
    events = _sample(spark, "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wide"
    out = {r.metric: r.rows for r in reports.wide_report(events, base, dt.date(2022, 1, 1)).collect()}
    assert set(out) == {"top_pages", "bounce_rate", "funnel", "product_perf", "top_paths", "device_country",
                        "anomalies"}
    clean = p.clean_events(events)
    pv = p.page_views_of(clean)
    assert _metric_table(spark, base, "top_pages").exceptAll(m.top_pages(pv)).count() == 0
    assert out["top_pages"] == 20 and out["anomalies"] == m.time_anomalies(pv).count()
    assert _metric_table(spark, base, "funnel").count() == out["funnel"]
    typed = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    got = {r.metric: r.rows for r in reports.typed_report(events, typed, dt.date(2022, 1, 1)).collect()}
    assert got["funnel"] == 3 and len(got) == 6
    # Rerunning replaces only the dates written and leaves the tables the same.
    reports.typed_report(events, typed, dt.date(2022, 1, 1))
    assert spark.read.parquet(f"{typed}/top_pages").count() == got["top_pages"]


@pytest.mark.parametrize("parts", [1, 7])
def test_metrics_ignore_partitioning(spark, parts):
    events = _sample(spark, "odd").repartition(parts)
    clean = p.clean_events(events)
    pv = p.page_views_of(clean)
    base = p.page_views_of(p.clean_events(_sample(spark, "odd")))
    for fn in (m.top_pages, m.bounce_rate_by_entry, lambda d: m.top_paths(m.session_paths(d))):
        a, b = fn(pv), fn(base)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _one_long_session(spark):
    """Page views made up for the test: one session of 600 views within ten
    minutes, one view of it dated 1971, some without time or page, and short
    sessions beside it."""
    at = dt.datetime(2021, 5, 1)
    rows = [("long", at + dt.timedelta(seconds=i), f"/p{i % 7}") for i in range(600)]
    rows += [("long", dt.datetime(1971, 1, 1), "/old")] + [("long", None, f"/n{i}") for i in range(40)]
    rows += [("long", at + dt.timedelta(seconds=i), None) for i in range(40)]
    rows += [(s, at + dt.timedelta(seconds=i), f"/p{i}") for s in ("a", "b", "z", None) for i in range(3)]
    rows += [("blank", at, None), ("same", at, "/p1"), ("same", at, "/p1"), ("same", at, "/p0")]
    return (spark.createDataFrame(rows, "session_id string, timestamp timestamp, page_url string")
            .withColumns({"user_id": F.lit("u"), "page_type": F.lit("home")}))


def _paths_by_hand(rows):
    sessions = {}
    for r in rows:
        sessions.setdefault(r.session_id, []).append((r.timestamp or dt.datetime.min, r.page_url or ""))
    return {s: sorted(v) for s, v in sessions.items()}


@pytest.mark.parametrize("slices", [None, 1, 30])
def test_long_sessions_are_numbered_across_slices(spark, slices):
    views = _one_long_session(spark)
    visits = _paths_by_hand(views.collect())
    got = {}
    for r in m.sequence_page_views(views, slices).collect():
        got.setdefault(r.session_id, []).append((r.rn, (r.timestamp or dt.datetime.min, r.page_url or "")))
    assert {s: sorted(v) for s, v in got.items()} == {s: list(enumerate(v, 1)) for s, v in visits.items()}
    moves = Counter()
    for v in visits.values():
        path = [url for _, url in v if url]
        moves.update(zip(path, path[1:]))
    assert {(r.from_page, r.to_page): r.transitions for r in m.page_transitions(views, slices).collect()} == moves


def test_a_long_session_spreads_over_slices(spark):
    rows = slice_rows(_one_long_session(spark), ["session_id"], ["timestamp", "page_url"], 30)
    assert rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 120


@pytest.mark.parametrize("sample,k,slices", [("odd", 10, None), ("odd", 3, 40), ("sf0.001", 25, 20), ("long", 4, 30)])
def test_top_paths_from_fingerprints_equal_built_paths(spark, sample, k, slices):
    pv = _one_long_session(spark) if sample == "long" else p.page_views_of(p.clean_events(_sample(spark, sample)))
    want = m.top_paths(m.session_paths(pv), k).collect()
    got = m.top_paths_of_views(pv, k, slices).collect()
    assert [(list(r.path), r["count"]) for r in got] == [(list(r.path), r["count"]) for r in want]


def test_page_rank_that_does_not_settle_is_an_error(spark):
    moves = spark.createDataFrame([("a", "b", 1), ("b", "c", 1)], "from_page string, to_page string, transitions long")
    with pytest.raises(ArithmeticError):
        nav.navigation_page_rank(moves, max_iter=1)
    assert nav.navigation_page_rank(moves.limit(0)).count() == 0


@pytest.mark.parametrize("moves", [
    # Pages that visitors never leave, beside a way through and pages in turn.
    [("a", "a", 3), ("b", "b", 1), ("c", "b", 1), ("c", "d", 2), ("d", "e", 1), ("f", "g", 1), ("g", "f", 1), ("g", "g", 9)],
    # Visitors go back and forth, so ranks swing from step to step.
    [("a", "b", 9), ("b", "a", 9), ("b", "c", 1), ("c", "a", 1), ("d", "a", 1), ("e", "d", 1)],
])
def test_page_rank_settles_soon_where_visitors_stay(spark, moves):
    pages = sorted({page for move in moves for page in move[:2]})
    flow = np.zeros((len(pages), len(pages)))
    for src, dst, n in moves:
        flow[pages.index(dst), pages.index(src)] = n / sum(m[2] for m in moves if m[0] == src)
    exact = np.linalg.solve(np.eye(len(pages)) - 0.85 * flow, np.ones(len(pages)))
    ranks = nav.navigation_page_rank(spark.createDataFrame(moves, "from_page string, to_page string, transitions long"), max_iter=80)
    got = {r.page_url: r.rank for r in ranks.collect()}
    assert [got[page] for page in pages] == pytest.approx(exact / exact.sum(), rel=1e-5)
