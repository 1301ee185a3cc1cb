"""Landing gate: line and file validation of landed JSON-lines files.

A landed file is one row ``(file_key, size_bytes, landed_at, body)``.  Its
lines are numbered, stripped and checked with built-in expressions only:

* strict JSON: ``try_parse_json`` rejects repeated keys and NaN, but accepts
  trailing text, so the line is parsed inside ``[<line>,"<sha256 of line>"]``
  and element 1 must come back as the hash.  Trailing text, a second value or
  a truncated line all break that shape;
* key presence uses the parsed variant: an absent key is SQL NULL, a JSON
  null is a variant null, so a null value counts as present;
* JSON types come from ``schema_of_variant``.

File verdicts, quarantine routing and rejection counts are computed per file
with higher-order array functions over the file's own lines, so they need no
shuffle: a file is validated whole inside the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.contract import (
    CART_ACTIONS,
    DEVICE_TYPES,
    EVENT_TYPES,
    MAX_ERROR_CHARS,
    PAGE_TYPES,
    REQUIRED_KEYS,
)
from clicklake.functions.text import json_value_text, python_list_text, strip_whitespace
from clicklake.functions.timestamps import file_date

LINE_BREAK = r"\r\n|\r|\n"
INVALID_JSON_DETAIL = "expected exactly one JSON object per line"


# ---------------------------------------------------------------- lines ----

def numbered_lines(body: Column) -> Column:
    """Array of ``struct(line_no, line)`` for the non-blank lines of a body:
    split at CR, LF or CRLF, numbered from 1, stripped of white space."""
    parts = F.split(body, LINE_BREAK, -1)
    numbered = F.transform(parts, lambda text, i: F.struct((i + 1).cast("int").alias("line_no"),
                                                           strip_whitespace(text).alias("line")))
    return F.filter(numbered, lambda x: x["line"] != F.lit(""))


def scan_raw_lines(landed: DataFrame) -> DataFrame:
    """One row per non-blank line: file_key, size, line_no, line."""
    return spread_files(landed).select("file_key", F.col("size_bytes").alias("size"),
                                       F.inline(numbered_lines(F.col("body"))))


# -------------------------------------------------------------- parsing ----

def parsed_line(line: Column) -> Column:
    """``struct(line, ok, obj)``: ``ok`` is true when the line is exactly one
    strict JSON object, ``obj`` is its parsed variant (null otherwise)."""
    return _parsed_with_digest(line, F.sha2(line, 256))


def _parsed_with_digest(line: Column, digest: Column) -> Column:
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')))
    ok = F.coalesce((F.try_variant_get(wrapped, "$[1]", "string") == digest)
                    & (F.substring(line, 1, 1) == F.lit("{")), F.lit(False))
    obj = F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))
    return F.struct(line.alias("line"), ok.alias("ok"), obj.alias("obj"))


def _get(obj: Column, key: str, type_: str = "variant") -> Column:
    return F.try_variant_get(obj, f"$.{key}", type_)


def _present(obj: Column, key: str) -> Column:
    return _get(obj, key).isNotNull()


def _is_number(obj: Column, key: str) -> Column:
    kind = F.schema_of_variant(_get(obj, key))
    return F.coalesce(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
                      | kind.startswith("DECIMAL"), F.lit(False))


def _in_domain(obj: Column, key: str, values: tuple[str, ...]) -> Column:
    kind = F.schema_of_variant(_get(obj, key))
    return F.coalesce((kind == "STRING") & _get(obj, key, "string").isin(*values), F.lit(False))


def _below_zero(obj: Column, key: str) -> Column:
    return F.coalesce(_get(obj, key, "double") < 0, F.lit(False))


def _value_text(p: Column, key: str) -> Column:
    kind = F.schema_of_variant(_get(p["obj"], key))
    return json_value_text(p["line"], key, _get(p["obj"], key, "string"), F.coalesce(kind == "STRING", F.lit(True)))


def line_checks(p: Column) -> Column:
    """All rule outcomes of one parsed line (a ``parsed_line`` struct)."""
    obj = p["obj"]
    event_type = _get(obj, "event_type", "string")
    type_ok = F.coalesce((F.schema_of_variant(_get(obj, "event_type")) == "STRING")
                         & event_type.isin(*EVENT_TYPES), F.lit(False))
    missing = F.lit(None).cast("array<string>")
    for etype in reversed(EVENT_TYPES):
        keys = REQUIRED_KEYS[etype]
        absent = F.array_compact(F.array(*[F.when(~_present(obj, k), F.lit(k)) for k in keys]))
        missing = F.when(event_type == etype, absent).otherwise(missing)
    is_pv = event_type == "page_view"
    is_prod = event_type == "product_view"
    is_cart = event_type == "cart_event"
    return F.struct(
        p["ok"].alias("is_json"),
        F.when(p["ok"], type_ok).alias("type_ok"),
        event_type.alias("event_type"),
        F.when(p["ok"] & type_ok, missing).alias("missing"),
        F.when(is_pv, _is_number(obj, "time_on_page_seconds"))
        .when(is_prod, _is_number(obj, "price")).otherwise(F.lit(True)).alias("numeric_ok"),
        F.when(is_pv, ~_below_zero(obj, "time_on_page_seconds"))
        .when(is_prod, ~_below_zero(obj, "price")).otherwise(F.lit(True)).alias("non_negative_ok"),
        F.when(is_pv, _in_domain(obj, "device_type", DEVICE_TYPES)).otherwise(F.lit(True)).alias("device_ok"),
        F.when(is_pv, _in_domain(obj, "page_type", PAGE_TYPES)).otherwise(F.lit(True)).alias("page_type_ok"),
        F.when(is_cart, _in_domain(obj, "action", CART_ACTIONS)).otherwise(F.lit(True)).alias("action_ok"),
        _value_text(p, "event_type").alias("event_type_text"),
        _value_text(p, "device_type").alias("device_text"),
        _value_text(p, "page_type").alias("page_type_text"),
        _value_text(p, "action").alias("action_text"),
    )


def line_error(c: Column) -> Column:
    """``struct(error_code, error)`` of the first failing rule, both null when
    the line is valid (``c`` is a ``line_checks`` struct)."""
    pv = c["event_type"] == "page_view"
    prod = c["event_type"] == "product_view"
    cart = c["event_type"] == "cart_event"
    rules = [
        (~c["is_json"], "invalid_json", F.lit("Invalid JSON - " + INVALID_JSON_DETAIL)),
        (~c["type_ok"], "unknown_type", F.concat(F.lit("Unknown event type: "), c["event_type_text"])),
        (F.size(c["missing"]) > 0, "missing_fields",
         F.concat(F.lit("Missing fields: "), python_list_text(c["missing"]))),
        (pv & ~c["numeric_ok"], "bad_time", F.lit("Invalid time_on_page_seconds")),
        (pv & ~c["non_negative_ok"], "negative_time", F.lit("Negative time_on_page_seconds")),
        (pv & ~c["device_ok"], "bad_device", F.concat(F.lit("Invalid device_type: "), c["device_text"])),
        (pv & ~c["page_type_ok"], "bad_page_type", F.concat(F.lit("Invalid page_type: "), c["page_type_text"])),
        (cart & ~c["action_ok"], "bad_action", F.concat(F.lit("Invalid action: "), c["action_text"])),
        (prod & ~c["numeric_ok"], "bad_price", F.lit("Invalid price type")),
        (prod & ~c["non_negative_ok"], "negative_price", F.lit("Negative price")),
    ]
    first_cond, first_name, first_text = rules[0]
    code, message = F.when(first_cond, F.lit(first_name)), F.when(first_cond, first_text)
    for cond, name, text in rules[1:]:
        code = code.when(cond, F.lit(name))
        message = message.when(cond, text)
    return F.struct(code.alias("error_code"), message.alias("error"))


def file_error_text(line_no: Column, error_code: Column, error: Column) -> Column:
    """File-level message for the earliest failing line, cut to 256 chars."""
    kind = F.when(error_code == "invalid_json", F.lit("")).otherwise(F.lit("Validation error - "))
    text = F.concat(F.lit("Line "), line_no.cast("string"), F.lit(": "), kind, error)
    return F.substring(text, 1, MAX_ERROR_CHARS)


# ------------------------------------------------------- per-line tables ----

def _checked_lines(landed: DataFrame) -> DataFrame:
    return checked_lines(scan_raw_lines(landed))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Lines (with file_key, line_no, line) plus ``c``, their rule outcomes."""
    return (lines.withColumn("_p", parsed_line(F.col("line")))
            .withColumn("c", line_checks(F.col("_p"))).drop("_p"))


def line_errors(lines: DataFrame) -> DataFrame:
    """Lines (with file_key, line_no, line) plus error_code and error."""
    e = line_error(F.col("c"))
    return checked_lines(lines).select(*lines.columns, e["error_code"].alias("error_code"),
                                       e["error"].alias("error"))


def check_json(landed: DataFrame) -> DataFrame:
    """Per non-blank line: is it exactly one strict JSON object?"""
    return _checked_lines(landed).select("file_key", "line_no", F.col("c.is_json").alias("is_json"))


def check_event_type(landed: DataFrame) -> DataFrame:
    """Per JSON line: is event_type one of the five known strings?"""
    return (_checked_lines(landed).where("c.is_json")
            .select("file_key", "line_no", F.col("c.type_ok").alias("type_ok")))


def check_required_fields(landed: DataFrame) -> DataFrame:
    """Per typed JSON line: required keys that are absent, in contract order."""
    return (_checked_lines(landed).where("c.is_json AND c.type_ok")
            .select("file_key", "line_no", F.col("c.missing").alias("missing")))


def _complete(df: DataFrame) -> DataFrame:
    return df.where("c.is_json AND c.type_ok AND size(c.missing) = 0")


def check_numeric_types(landed: DataFrame) -> DataFrame:
    """Per complete typed line: page-view time / product-view price are numbers."""
    return _complete(_checked_lines(landed)).select("file_key", "line_no",
                                                    F.col("c.numeric_ok").alias("numeric_ok"))


def check_non_negative(landed: DataFrame) -> DataFrame:
    """Per line passing the numeric check: the value is not below zero."""
    return (_complete(_checked_lines(landed)).where("c.numeric_ok")
            .select("file_key", "line_no", F.col("c.non_negative_ok").alias("non_negative_ok")))


def check_domains(landed: DataFrame) -> DataFrame:
    """Per complete typed line: closed value sets of device, page type, action."""
    return _complete(_checked_lines(landed)).select(
        "file_key", "line_no", F.col("c.device_ok").alias("device_ok"),
        F.col("c.page_type_ok").alias("page_type_ok"), F.col("c.action_ok").alias("action_ok"))


def validate_events(landed: DataFrame) -> DataFrame:
    """Per non-blank line: the first failing rule's code and message."""
    return line_errors(scan_raw_lines(landed)).select("file_key", "line_no", "error_code", "error")


def verdicts_from_lines(errors: DataFrame, files: DataFrame) -> DataFrame:
    """File verdicts from validated lines (``line_errors``) and the file list
    (file_key, size_bytes), for files read line by line.  Only failing lines
    and one row per file are shuffled: they are stacked and grouped by file
    once, keeping the earliest failing line."""
    bad = (errors.where(F.col("error_code").isNotNull())
           .select("file_key", F.lit(None).cast("bigint").alias("_size"),
                   F.struct("line_no", "error_code", "error").alias("_bad")))
    listed = files.select("file_key", F.col("size_bytes").alias("_size"),
                          F.lit(None).cast(bad.schema["_bad"].dataType).alias("_bad"))
    per_file = (listed.unionByName(bad).groupBy("file_key")
                .agg(F.max("_size").alias("size"), F.min("_bad").alias("_bad")))
    return per_file.select(
        F.col("file_key").alias("key"), "size", F.col("_bad").isNull().alias("valid"),
        F.col("_bad.line_no").alias("line_no"), F.col("_bad.error_code").alias("error_code"),
        file_error_text(F.col("_bad.line_no"), F.col("_bad.error_code"), F.col("_bad.error")).alias("error"))


def route_lines(lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Route lines read line by line with their file verdicts (one row per
    file, joined on the file key; Spark broadcasts it when it is small)."""
    bad = ~F.col("valid")
    v = verdicts.select(F.col("key").alias("file_key"), "valid", "error")
    return lines.join(v, "file_key", "left").select(
        F.col("file_key").alias("original_key"), "line_no", "line",
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("accepted")).alias("route"),
        F.when(bad, F.concat(F.lit("quarantine/"), F.col("file_key"))).alias("quarantine_key"),
        F.when(bad, F.col("error")).alias("validation_error"))


# ------------------------------------------------------- per-file tables ----

def spread_files(landed: DataFrame) -> DataFrame:
    """Deal landed files out to as many tasks as the session shuffles with:
    validation is heavy for each byte, and a table of files may have few
    large parts."""
    if landed.isStreaming:
        return landed
    return landed.repartition(int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_key")


def validated_files(landed: DataFrame) -> DataFrame:
    """Per landed file: its non-blank lines with their errors, and the file
    verdict (earliest failing line).  Computed inside each file's row, in
    stages so every per-line value (hash, parse, rule outcomes) is computed
    once: expressions inside array lambdas share no common subexpressions."""
    lines = numbered_lines(F.col("body"))
    hashed = F.transform(lines, lambda x: F.struct(x["line_no"].alias("line_no"), x["line"].alias("line"),
                                                   F.sha2(x["line"], 256).alias("h")))
    parsed = F.transform(hashed, lambda x: F.struct(x["line_no"].alias("line_no"),
                                                    _parsed_with_digest(x["line"], x["h"]).alias("p")))
    checked = F.transform(parsed, lambda x: F.struct(x["line_no"].alias("line_no"), x["p"]["line"].alias("line"),
                                                     line_checks(x["p"]).alias("c")))
    flat = F.transform(checked, lambda x: F.struct(
        x["line_no"].alias("line_no"), x["line"].alias("line"),
        line_error(x["c"])["error_code"].alias("error_code"), line_error(x["c"])["error"].alias("error")))
    first_bad = F.array_min(F.filter(F.col("_lines"), lambda x: x["error_code"].isNotNull()))
    return (spread_files(landed).select("file_key", "size_bytes", flat.alias("_lines"))
            .select("file_key", F.col("size_bytes").alias("size"), "_lines", first_bad.alias("_bad"))
            .select("file_key", "size", F.col("_lines").alias("lines"),
                    F.col("_bad").isNull().alias("valid"),
                    F.col("_bad.line_no").alias("line_no"),
                    F.col("_bad.error_code").alias("error_code"),
                    file_error_text(F.col("_bad.line_no"), F.col("_bad.error_code"),
                                    F.col("_bad.error")).alias("error")))


def verdicts_of(files: DataFrame) -> DataFrame:
    """The verdict columns of a ``validated_files`` frame."""
    return files.select(F.col("file_key").alias("key"), "size", "valid", "line_no", "error")


def file_verdicts(landed: DataFrame) -> DataFrame:
    """Accept or reject each landed file whole; empty or blank files pass."""
    return verdicts_of(validated_files(landed))


def route_quarantine(landed: DataFrame) -> DataFrame:
    """Every non-blank line, routed 'accepted' (valid file) or 'quarantined'
    (every line of an invalid file, tagged with the file's error)."""
    return route_validated(validated_files(landed))


def route_validated(files: DataFrame) -> DataFrame:
    """Routing of the lines of a ``validated_files`` frame."""
    bad = ~F.col("valid")
    return files.select(
        F.col("file_key").alias("original_key"),
        F.inline(F.transform("lines", lambda x: F.struct(x["line_no"].alias("line_no"), x["line"].alias("line")))),
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("accepted")).alias("route"),
        F.when(bad, F.concat(F.lit("quarantine/"), F.col("file_key"))).alias("quarantine_key"),
        F.when(bad, F.col("error")).alias("validation_error"),
    )


def ingress_metrics(verdicts: DataFrame) -> DataFrame:
    """Three counters: FilesProcessed and BytesProcessed over valid files,
    InvalidFiles over the rest."""
    one = verdicts.agg(
        F.count_if("valid").cast("bigint").alias("FilesProcessed"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("size"))), F.lit(0)).cast("bigint").alias("BytesProcessed"),
        F.count_if(~F.col("valid")).cast("bigint").alias("InvalidFiles"))
    units = F.when(F.col("metric") == "BytesProcessed", F.lit("Bytes")).otherwise(F.lit("Count"))
    return (one.unpivot([], ["FilesProcessed", "BytesProcessed", "InvalidFiles"], "metric", "value")
            .withColumn("unit", units))


def rejection_summary(landed: DataFrame) -> DataFrame:
    """Invalid files and their quarantined lines per file date and the
    error code of each file's earliest failing line."""
    files = validated_files(landed)
    bad = ~F.col("valid")
    # Conditional aggregates rather than a filter: a filter on the verdict
    # would be pushed below it and validate every file twice.
    return (files.groupBy(file_date("file_key").alias("file_date"), "error_code")
            .agg(F.count_if(bad).alias("files"),
                 F.sum(F.when(bad, F.size("lines")).otherwise(0)).cast("bigint").alias("lines"))
            .where(F.col("files") > 0))


# ---------------------------------------------------------- notices ----

def arrival_records(notices: DataFrame) -> DataFrame:
    """Flatten notices to (notice_id, record_no, bucket, key, size,
    size_known): keys URL-decoded ('+' is a space), null sizes 0 with
    ``size_known`` false, quarantine keys dropped."""
    rec = notices.select("notice_id", F.posexplode("records").alias("_pos", "_r"))
    raw_key = F.col("_r.s3.object.key")
    key = F.coalesce(F.try_url_decode(raw_key), raw_key)
    raw_size = F.col("_r.s3.object.size")
    return (rec.select("notice_id", (F.col("_pos") + 1).cast("int").alias("record_no"),
                       F.col("_r.s3.bucket.name").alias("bucket"), key.alias("key"),
                       F.coalesce(raw_size, F.lit(0)).cast("bigint").alias("size"),
                       raw_size.isNotNull().alias("size_known"))
            .where(~F.coalesce(F.col("key").startswith("quarantine/"), F.lit(False))))


def arrival_manifest(notices: DataFrame) -> DataFrame:
    """Flatten notices to (notice_id, record_no, bucket, key, size): keys
    URL-decoded ('+' is a space), null sizes 0, quarantine keys dropped."""
    return arrival_records(notices).drop("size_known")


def notice_file_reconciliation(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Per key notified or landed: notices, landed, and a status of
    missing_object, never_notified, redelivered or ok.  The two sides are
    stacked and grouped once instead of outer-joined."""
    notified = manifest.select("key", F.lit(1).alias("_n"), F.lit(False).alias("_landed"))
    files = landed.select(F.col("file_key").alias("key"), F.lit(0).alias("_n"), F.lit(True).alias("_landed"))
    per_key = (notified.unionByName(files).groupBy("key")
               .agg(F.sum("_n").cast("bigint").alias("notices"), F.max("_landed").alias("landed")))
    status = (F.when(~F.col("landed"), "missing_object")
              .when(F.col("notices") == 0, "never_notified")
              .when(F.col("notices") > 1, "redelivered").otherwise("ok"))
    return per_key.withColumn("status", status)


def first_notices(manifest: DataFrame) -> DataFrame:
    """Per notified key, the size from its earliest (notice_id, record_no)."""
    return (manifest.groupBy("key")
            .agg(F.min(F.struct("notice_id", "record_no", "size")).alias("_first"))
            .select("key", F.col("_first.size").alias("size")))
