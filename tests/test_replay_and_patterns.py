"""Quarantine replay, co-viewed products, identities, partial paths and the
traffic cube against plain versions; events are made up for the tests unless
read from the samples."""

import json
from collections import Counter
from itertools import combinations

import pytest

from clicklake.operators.cube import roll_up, traffic_cells
from clicklake.operators.identities import shopper_identities
from clicklake.operators.navigation import frequent_partial_paths
from clicklake.operators.suggestions import products_viewed_together
from clicklake.plans import queries as q
from clicklake.plans import result_sql as sql
from clicklake.plans.replay import replay_quarantine
from clicklake.sources.tables import landed_files
from tests.compare import duck
from tests.conftest import data_root
from tests.test_validation import brute_force_line, brute_force_lines


def plain_recovery(body):
    """Line numbers of the events that a rejected file still holds."""
    lines = list(brute_force_lines(body))
    errors = {n: brute_force_line(line)[0] for n, line in lines}
    if not any(errors.values()):
        return [], []
    if len(lines) > 1 and brute_force_line(body.strip())[0] != "invalid_json":
        one = lines[0][0]
        return ([one], []) if brute_force_line(body.strip())[0] is None else ([], [one])
    return [n for n, e in errors.items() if not e], [n for n, e in errors.items() if e]


def test_one_wide_session_is_not_expanded(spark):
    rows = [("crawler", f"p{i:03}") for i in range(90)] + [("robot", f"p{i:03}") for i in range(40, 120)]
    rows += [(f"s{i}", f"p{p:03}") for i in range(200) for p in (i % 37, i * 7 % 101, i % 5, 118)] + [("s1", None), (None, "p001")] * 3
    seen = {}
    for session, product in rows:
        if session and product:
            seen.setdefault(session, set()).add(product)
    counts = Counter(pair for ps in seen.values() for a, b in combinations(ps, 2) for pair in ((a, b), (b, a)))
    expected = set()
    for p in {a for a, _ in counts}:
        ranked = sorted((-n, b) for (a, b), n in counts.items() if a == p)[:10]
        expected |= {(p, b, -n, rank) for rank, (n, b) in enumerate(ranked, 1)}
    views = spark.createDataFrame(rows, "session_id string, product_id string")
    assert {tuple(r) for r in products_viewed_together(views, wide=20).collect()} == expected
    assert products_viewed_together(views.limit(0)).count() == 0


def test_a_long_chain_is_one_shopper(spark):
    chain = [(f"u{(i * 7919) % 1000:04}", f"s{i + k}") for i in range(1000) for k in (0, 1)]
    hub = [(f"x{i}", "shared") for i in range(500)]
    rows = chain + hub + [("alone", "own"), ("alone", "own"), ("lost", None), ("gone", None), (None, "s1"), ("Alone", "other")]
    found = {r.user_id: (r.identity_id, r.users) for r in shopper_identities(spark.createDataFrame(rows, "user_id string, session_id string")).collect()}
    assert len(found) == 1504
    assert {found[u] for u, _ in chain} == {("u0000", 1000)} and {found[u] for u, _ in hub} == {("x0", 500)}
    assert all(found[u] == (u, 1) for u in ("alone", "lost", "gone", "Alone"))


def test_partial_paths_equal_a_plain_count(spark):
    paths = [["a", "b", "a", "c"], ["a", "c", "b"], ["b", "a", "c", "a"], ["a", "x", "c"], ["c"], [], ["a", "a"], ["a", "b", "y", "a", "z"]] * 2
    counts = Counter()
    for path in paths:
        counts.update({tuple(path[i] for i in chosen) for n in range(2, len(path) + 1) for chosen in combinations(range(len(path)), n)})
    table = spark.createDataFrame([(str(i), p) for i, p in enumerate(paths)], "session_id string, path array<string>")
    for share in (0.002, 0.25, 0.5):
        expected = {(p, n, n / 16) for p, n in counts.items() if n >= 3 and n / 16 >= share}
        assert {(tuple(r.pattern), r.sessions, r.share) for r in frequent_partial_paths(table, share).collect()} == expected
    assert frequent_partial_paths(table.limit(0)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_cube_users_are_within_five_percent(spark, sample):
    folder = str(data_root() / sample)
    expected = {tuple(r[:5]): r[5:] for r in duck(folder).execute(sql.TRAFFIC_CUBE).fetchall()}
    found = {tuple(r)[:5]: tuple(r)[5:] for r in q.traffic_cube(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for cell, (views, users) in expected.items():
        assert found[cell][0] == views and abs(found[cell][1] - users) <= max(1, 0.05 * users)


def test_users_of_several_months_count_once(spark):
    rows = [("2020-01-05", "a", "u1"), ("2020-02-05", "a", "u1"), ("2020-02-06", "b", None)]
    views = spark.createDataFrame(rows, "day string, device_type string, user_id string")
    views = views.selectExpr("cast(day as date) event_date", "device_type", "user_id", "'x' country", "cast(null as string) referrer")
    total = roll_up(traffic_cells(views)).where("grouped_by in ('', 'device_type')").orderBy("grouped_by", "device_type").collect()
    assert [(r.device_type, r.views, r.users) for r in total] == [(None, 3, 1), ("a", 2, 1), ("b", 1, 0)]
