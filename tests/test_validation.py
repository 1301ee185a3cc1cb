"""Landing-gate validation: fixed cases, edge cases, and a brute-force
line-by-line validator compared with the Spark jobs over whole samples."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from clicklake.contract import CART_ACTIONS, DEVICE_TYPES, EVENT_TYPES, PAGE_TYPES, REQUIRED_KEYS
from clicklake.operators import validation as v
from clicklake.sources import tables
from tests.conftest import data_root

# ----------------------------------------------------------- brute force ----


class _Invalid(Exception):
    pass


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise _Invalid(name)


def written_values(line):
    """The text of each value of a JSON object, by key."""
    decoder, spaces, out, at = json.JSONDecoder(), re.compile(r"[\s,:]*"), {}, 1
    while line[at := spaces.match(line, at).end()] != "}":
        key, at = decoder.raw_decode(line, at)
        start = spaces.match(line, at).end()
        _, at = decoder.raw_decode(line, start)
        out[key] = line[start:at]
    return out


def _text(value, line, key):
    if value is None:
        return "None"
    return value if isinstance(value, str) else written_values(line)[key]


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def brute_force_line(line):
    """(error_code, error) of one stripped, non-blank line, one rule at a time."""
    try:
        rec = json.loads(line, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except (ValueError, _Invalid):
        return "invalid_json", None
    if not isinstance(rec, dict):
        return "invalid_json", None
    et = rec.get("event_type")
    if not (isinstance(et, str) and et in EVENT_TYPES):
        return "unknown_type", f"Unknown event type: {_text(et, line, 'event_type')}"
    missing = [k for k in REQUIRED_KEYS[et] if k not in rec]
    if missing:
        return "missing_fields", "Missing fields: [" + ", ".join(f"'{k}'" for k in missing) + "]"
    if et == "page_view":
        t = rec["time_on_page_seconds"]
        if not _is_number(t):
            return "bad_time", "Invalid time_on_page_seconds"
        if t < 0:
            return "negative_time", "Negative time_on_page_seconds"
        d = rec["device_type"]
        if not (isinstance(d, str) and d in DEVICE_TYPES):
            return "bad_device", f"Invalid device_type: {_text(d, line, 'device_type')}"
        p = rec["page_type"]
        if not (isinstance(p, str) and p in PAGE_TYPES):
            return "bad_page_type", f"Invalid page_type: {_text(p, line, 'page_type')}"
    if et == "cart_event":
        a = rec["action"]
        if not (isinstance(a, str) and a in CART_ACTIONS):
            return "bad_action", f"Invalid action: {_text(a, line, 'action')}"
    if et == "product_view":
        p = rec["price"]
        if not _is_number(p):
            return "bad_price", "Invalid price type"
        if p < 0:
            return "negative_price", "Negative price"
    return None, None


def brute_force_lines(body):
    for i, raw in enumerate(re.split(r"\r\n|\r|\n", body), start=1):
        line = raw.strip()
        if line:
            yield i, line


def brute_force_verdict(body):
    for n, line in brute_force_lines(body):
        code, msg = brute_force_line(line)
        if code:
            return n, code
    return None, None


# --------------------------------------------------------------- fixtures ----

def _landed(spark, bodies):
    rows = [(k, len(b.encode("utf-8")), dt.datetime(2021, 1, 2), b) for k, b in bodies.items()]
    return spark.createDataFrame(rows, "file_key string, size_bytes bigint, landed_at timestamp, body string")


# Complete records of each type, made up for these tests.
PAGE_VIEW = {"event_type": "page_view", "user_id": "u1", "session_id": "s1", "timestamp": "2021-01-01T10:00:00Z",
             "page_url": "https://shop.example/home", "page_type": "home", "time_on_page_seconds": 30,
             "device_type": "mobile", "country": "Chile"}
PRODUCT_VIEW = {"event_type": "product_view", "user_id": "u1", "session_id": "s1",
                "timestamp": "2021-01-01T10:00:00Z", "product_id": "prod_0001", "category": "garden",
                "price": 12.5, "time_on_page_seconds": 40}
CART_EVENT = {"event_type": "cart_event", "user_id": "u1", "session_id": "s1", "timestamp": "2021-01-01T10:00:00Z",
              "product_id": "prod_0001", "action": "add"}


def _with(base, drop=(), **changes):
    rec = {k: val for k, val in base.items() if k not in drop}
    rec.update(changes)
    return json.dumps(rec)


def _raw(base, key, written):
    """A record in which ``key`` has exactly this JSON text."""
    return _with(base, **{key: "@"}).replace('"@"', written)


CASES = [
    # Types: one of five exact strings.
    (_with(CART_EVENT), None, None),
    (_with(CART_EVENT, event_type="refund"), "unknown_type", "Unknown event type: refund"),
    (_with(CART_EVENT, event_type="Click"), "unknown_type", "Unknown event type: Click"),
    (_with(CART_EVENT, event_type=None), "unknown_type", "Unknown event type: None"),
    (_with(CART_EVENT, drop=("event_type",)), "unknown_type", "Unknown event type: None"),
    # Values other than strings keep their spelling, and nested keys aren't taken for the record's own.
    (_raw(CART_EVENT, "event_type", "7.10"), "unknown_type", "Unknown event type: 7.10"),
    (_raw(PAGE_VIEW, "device_type", "[ 1,2 , {\"b\": \"]\", \"a\":1E2}]"), "bad_device", 'Invalid device_type: [ 1,2 , {"b": "]", "a":1E2}]'),
    ('{"x": {"action": "add", "y": [[], "\\"}"]}, ' + _raw(CART_EVENT, "action", "{ }")[1:], "bad_action", "Invalid action: { }"),
    (_raw(PAGE_VIEW, "page_type", "true"), "bad_page_type", "Invalid page_type: true"),
    (_raw(CART_EVENT, "action", '"\\u0067ift"'), "bad_action", "Invalid action: gift"),
    # Required keys come before all value rules; null counts as present.
    (_with(PRODUCT_VIEW, drop=("category", "session_id"), price="free"), "missing_fields", "Missing fields: ['session_id', 'category']"),
    (_with(PRODUCT_VIEW, category=None), None, None),
    # Numbers.
    (_with(PAGE_VIEW, time_on_page_seconds="12"), "bad_time", "Invalid time_on_page_seconds"),
    (_with(PAGE_VIEW, time_on_page_seconds=False), "bad_time", "Invalid time_on_page_seconds"),
    (_with(PAGE_VIEW, time_on_page_seconds=-0.25, device_type="kiosk"), "negative_time", "Negative time_on_page_seconds"),
    (_with(PAGE_VIEW, time_on_page_seconds=0.0), None, None),
    (_with(PRODUCT_VIEW, price=None), "bad_price", "Invalid price type"),
    (_with(PRODUCT_VIEW, price=-3), "negative_price", "Negative price"),
    # Value sets: the device comes before the page type.
    (_with(PAGE_VIEW, device_type="kiosk", page_type="blog"), "bad_device", "Invalid device_type: kiosk"),
    (_with(PAGE_VIEW, page_type="blog"), "bad_page_type", "Invalid page_type: blog"),
    (_with(CART_EVENT, action=" add"), "bad_action", "Invalid action:  add"),
    # Exactly one strict JSON object.
    (_with(CART_EVENT)[:-1], "invalid_json", None),
    (_with(CART_EVENT) + ",", "invalid_json", None),
    (_with(CART_EVENT) + " {}", "invalid_json", None),
    ('"text"', "invalid_json", None),
    ('{"price": -Infinity}', "invalid_json", None),
    ('{"k": 1, "k": 1}', "invalid_json", None),
]


def test_fixed_and_edge_cases(spark):
    body = "\n".join(line for line, _, _ in CASES)
    out = v.validate_events(_landed(spark, {"raw/cases.json": body})).orderBy("line_no").collect()
    assert len(out) == len(CASES)
    for row, (line, code, message) in zip(out, CASES):
        assert row.error_code == code, line
        if code == "invalid_json":
            assert row.error.startswith("Invalid JSON")
        else:
            assert row.error == message, line


def test_file_verdicts_and_routing(spark):
    good = _with(PAGE_VIEW)
    bodies = {
        "raw/year=2021/January/01/page_view/a.json": f"{good}\n   \n{_with(PAGE_VIEW, device_type='tv')}\n{{oops\n",
        "raw/year=2021/January/01/page_view/b.json": f"{good}\r\n{good}\r\n",
        "raw/empty.json": "",
        "raw/blank.json": "  \n\t\n",
        "raw/pretty.json": json.dumps(CART_EVENT, indent=2),
    }
    landed = _landed(spark, bodies)
    verdicts = {r.key: r for r in v.file_verdicts(landed).collect()}
    a = verdicts["raw/year=2021/January/01/page_view/a.json"]
    assert (a.valid, a.line_no) == (False, 3)
    assert a.error == "Line 3: Validation error - Invalid device_type: tv"
    assert verdicts["raw/year=2021/January/01/page_view/b.json"].valid
    assert verdicts["raw/empty.json"].valid and verdicts["raw/blank.json"].valid
    pretty = verdicts["raw/pretty.json"]
    assert not pretty.valid and pretty.line_no == 1 and pretty.error.startswith("Line 1: Invalid JSON - ")
    routed = v.route_quarantine(landed).collect()
    assert len(routed) == 3 + 2 + len(json.dumps(CART_EVENT, indent=2).splitlines())
    bad_a = [r for r in routed if r.original_key.endswith("a.json")]
    assert {r.route for r in bad_a} == {"quarantined"} and [r.line_no for r in bad_a] == [1, 3, 4]
    assert all(r.quarantine_key == "quarantine/" + r.original_key for r in bad_a)
    metrics = {r.metric: (r.value, r.unit) for r in v.ingress_metrics(v.file_verdicts(landed)).collect()}
    valid_bytes = sum(len(bodies[k].encode()) for k in bodies if verdicts[k].valid)
    assert metrics == {"FilesProcessed": (3, "Count"), "BytesProcessed": (valid_bytes, "Bytes"),
                       "InvalidFiles": (2, "Count")}
    summary = v.rejection_summary(landed).collect()
    by_code = {(r.file_date, r.error_code): (r.files, r.lines) for r in summary}
    pretty_lines = len(json.dumps(CART_EVENT, indent=2).splitlines())
    assert by_code == {(dt.date(2021, 1, 1), "bad_device"): (1, 3), (None, "invalid_json"): (1, pretty_lines)}


def test_arrival_manifest_decoding(spark):
    rec = "array<struct<s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint>>>>"
    rows = [(1, dt.datetime(2021, 1, 1), [{"s3": {"bucket": {"name": "b"}, "object": {"key": "year%3D2020/a+b.json", "size": None}}},
                                          {"s3": {"bucket": {"name": "b"}, "object": {"key": "quarantine/x", "size": 5}}}])]
    notices = spark.createDataFrame(rows, f"notice_id bigint, received_at timestamp, records {rec}")
    out = v.arrival_manifest(notices).collect()
    assert [(r.notice_id, r.record_no, r.bucket, r.key, r.size) for r in out] == [(1, 1, "b", "year=2020/a b.json", 0)]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_lines_and_verdicts_match_brute_force(spark, sample):
    landed = tables.landed_files(spark, str(data_root() / sample))
    files = landed.select("file_key", "body").collect()
    expected_lines = {(f.file_key, n): line for f in files for n, line in brute_force_lines(f.body)}
    got_lines = {(r.file_key, r.line_no): r.line for r in v.scan_raw_lines(landed).collect()}
    assert got_lines == expected_lines
    expected = {k: brute_force_line(line) for k, line in expected_lines.items()}
    got = {(r.file_key, r.line_no): (r.error_code, r.error) for r in v.validate_events(landed).collect()}
    assert got.keys() == expected.keys()
    for k, (code, msg) in expected.items():
        assert got[k][0] == code, (k, expected_lines[k])
        if code and code != "invalid_json":
            assert got[k][1] == msg, (k, expected_lines[k])
    verdicts = {r.key: (r.line_no, r.valid) for r in v.file_verdicts(landed).collect()}
    for f in files:
        n, code = brute_force_verdict(f.body)
        assert verdicts[f.file_key] == (n, n is None), f.file_key


def test_check_tables_follow_rule_order(spark):
    landed = tables.landed_files(spark, str(data_root() / "odd"))
    json_ok = v.check_json(landed)
    typed = v.check_event_type(landed)
    assert typed.count() == json_ok.where("is_json").count()
    complete = v.check_required_fields(landed).where(F.size("missing") == 0).count()
    assert v.check_numeric_types(landed).count() == complete
    assert v.check_domains(landed).count() == complete
    assert v.check_non_negative(landed).count() == v.check_numeric_types(landed).where("numeric_ok").count()
