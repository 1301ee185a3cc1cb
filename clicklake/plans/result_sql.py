"""DuckDB SQL stating what the named queries return, over the same tables
registered as views under their names (``web_events``, ``transactions``,
``products``, ``arrival_notices``, ``landed_files``).  Tests run each
statement and compare it with the Spark query.

The statements are written for clarity, not speed: they restate each result
in plain SQL, including the cleaning steps it depends on.
"""

from __future__ import annotations

# Strict ISO instant: YYYY-MM-DD, 'T' or one space, HH:MM:SS, optional
# fraction, optional 'Z'; anything else (or an impossible date) is null.
_PARSE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:"
          "[0-9]{{2}}([.][0-9]+)?Z?') THEN TRY_CAST(replace(regexp_replace({c}, 'Z$', ''), 'T', ' ') "
          "AS TIMESTAMP) END")


def _parse(c: str) -> str:
    return _PARSE.format(c=c)


_COLS = ("event_type, user_id, session_id, timestamp, page_url, page_type, time_on_page_seconds, referrer, "
         "device_type, country, element_id, element_type, x_position, y_position, query, results_count, "
         "product_id, product_name, category, price, action, source_file")


def _cols_with(**repl: str) -> str:
    out = []
    for c in _COLS.split(", "):
        out.append(f"{repl[c]} AS {c}" if c in repl else c)
    return ", ".join(out)


_TS = _parse("timestamp")

# The whole-table cleaning, as a CTE named clean_events.
CLEAN_EVENTS_CTE = f"""
dedup AS (SELECT DISTINCT * FROM web_events),
filled AS (
  SELECT {_cols_with(timestamp=_TS,
                     page_type="COALESCE(page_type, 'unknown')",
                     device_type="COALESCE(device_type, 'unknown')",
                     country="COALESCE(country, 'unknown')",
                     referrer="COALESCE(referrer, 'direct')",
                     time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), 0.0)",
                     price="COALESCE(CAST(price AS DOUBLE), 0.0)")}
  FROM dedup),
stats AS (
  SELECT COALESCE(avg(time_on_page_seconds) FILTER (WHERE event_type = 'page_view'), 0.0) AS m,
         stddev_samp(time_on_page_seconds) FILTER (WHERE event_type = 'page_view') AS s,
         COALESCE(min(price), 0.0) AS lo,
         CASE WHEN max(price) IS NULL OR max(price) = 0 THEN 1.0 ELSE max(price) END AS hi
  FROM filled),
clean_events AS (
  SELECT filled.*,
         (time_on_page_seconds - m) / CASE WHEN s IS NULL OR s = 0 THEN 1.0 ELSE s END AS time_z,
         (price - lo) / CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS price_norm
  FROM filled, stats),
page_views AS (SELECT * FROM clean_events WHERE event_type = 'page_view')
"""

SELECT_PAGE_VIEWS = "SELECT * FROM web_events WHERE event_type = 'page_view'"

DISTINCT_EVENT_ROWS = "SELECT DISTINCT * FROM web_events"

PARSED_TIMESTAMPS = f"SELECT {_cols_with(timestamp=_TS)} FROM web_events"

EVENT_DATES = f"SELECT *, CAST({_TS} AS DATE) AS event_date FROM web_events"

CAST_NUMERICS = "SELECT " + _cols_with(
    time_on_page_seconds="CAST(time_on_page_seconds AS DOUBLE)", price="CAST(price AS DOUBLE)",
    x_position="TRY_CAST(x_position AS INTEGER)", y_position="TRY_CAST(y_position AS INTEGER)",
    results_count="TRY_CAST(results_count AS INTEGER)") + " FROM web_events"

COMPLETE_PAGE_ROWS = ("SELECT * FROM web_events WHERE page_url IS NOT NULL AND page_type IS NOT NULL "
                      "AND timestamp IS NOT NULL")

FILLED_CATEGORICALS = "SELECT " + _cols_with(
    page_type="COALESCE(page_type, 'unknown')", device_type="COALESCE(device_type, 'unknown')",
    country="COALESCE(country, 'unknown')", referrer="COALESCE(referrer, 'direct')") + " FROM web_events"

ZERO_FILLED_NUMERICS = "SELECT " + _cols_with(
    time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), 0.0)",
    price="COALESCE(CAST(price AS DOUBLE), 0.0)") + " FROM web_events"

MEAN_IMPUTED_TIMES = """
WITH pv AS (SELECT * FROM web_events WHERE event_type = 'page_view'),
m AS (SELECT trunc(avg(time_on_page_seconds)) AS m FROM pv)
SELECT """ + _cols_with(time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), m)") + """
FROM pv, m"""

NORMALIZED_TEXT = "SELECT " + _cols_with(**{
    c: f"lower(trim({c}, ' '))" for c in
    ("page_type", "device_type", "referrer", "element_type", "query", "category", "action")},
    country="upper(trim(country, ' '))") + " FROM web_events"

TIME_ZSCORES = """
WITH f AS (SELECT """ + _cols_with(
    time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), 0.0)",
    price="COALESCE(CAST(price AS DOUBLE), 0.0)") + """ FROM web_events),
s AS (SELECT COALESCE(avg(time_on_page_seconds) FILTER (WHERE event_type = 'page_view'), 0.0) AS m,
             stddev_samp(time_on_page_seconds) FILTER (WHERE event_type = 'page_view') AS s FROM f)
SELECT f.*, (time_on_page_seconds - m) / CASE WHEN s IS NULL OR s = 0 THEN 1.0 ELSE s END AS time_z FROM f, s"""

PRICE_SCALED = """
WITH f AS (SELECT """ + _cols_with(
    time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), 0.0)",
    price="COALESCE(CAST(price AS DOUBLE), 0.0)") + """ FROM web_events),
s AS (SELECT COALESCE(min(price), 0.0) AS lo,
             CASE WHEN max(price) IS NULL OR max(price) = 0 THEN 1.0 ELSE max(price) END AS hi FROM f)
SELECT f.*, (price - lo) / CASE WHEN hi - lo = 0 THEN 1.0 ELSE hi - lo END AS price_norm FROM f, s"""

CLEAN_EVENTS = f"WITH {CLEAN_EVENTS_CTE} SELECT * FROM clean_events"

DISTINCT_PARSED_ROWS = f"SELECT DISTINCT {_cols_with(timestamp=_TS)} FROM web_events"

CLEAN_PAGE_VIEWS = f"""
WITH d AS (SELECT DISTINCT * FROM web_events),
pv AS (SELECT * FROM d WHERE event_type = 'page_view' AND page_url IS NOT NULL
       AND page_type IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT trunc(avg(time_on_page_seconds)) AS m FROM pv),
t AS (SELECT DISTINCT {_cols_with(
    time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), m)",
    country="COALESCE(country, 'UNKNOWN')",
    device_type="lower(trim(COALESCE(device_type, 'UNKNOWN'), ' '))",
    referrer="COALESCE(referrer, 'DIRECT')",
    page_type="lower(trim(page_type, ' '))",
    timestamp=_TS)} FROM pv, m),
u AS (SELECT event_type, user_id, session_id, timestamp, page_url, page_type, time_on_page_seconds,
             lower(trim(referrer, ' ')) AS referrer, device_type, upper(trim(country, ' ')) AS country,
             source_file, CAST(timestamp AS DATE) AS event_date FROM t),
s AS (SELECT avg(time_on_page_seconds) AS mu, stddev_samp(time_on_page_seconds) AS sd FROM u)
SELECT u.*, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (time_on_page_seconds - mu) / sd END AS time_zscore
FROM u, s"""

CLEAN_PRODUCT_VIEWS = f"""
WITH d AS (SELECT DISTINCT * FROM web_events),
p AS (SELECT * FROM d WHERE event_type = 'product_view' AND product_id IS NOT NULL
      AND category IS NOT NULL AND price IS NOT NULL),
m AS (SELECT avg(time_on_page_seconds) AS m FROM p),
t AS (SELECT DISTINCT {_cols_with(
    time_on_page_seconds="COALESCE(CAST(time_on_page_seconds AS DOUBLE), m)",
    category="lower(trim(category, ' '))", price="CAST(price AS DOUBLE)", timestamp=_TS)} FROM p, m),
u AS (SELECT event_type, user_id, session_id, timestamp, product_id, product_name, category, price,
             time_on_page_seconds, source_file, CAST(timestamp AS DATE) AS event_date FROM t),
s AS (SELECT min(price) AS lo, max(price) AS hi FROM u)
SELECT u.*, CASE WHEN hi = lo THEN NULL ELSE (price - lo) / (hi - lo) END AS price_norm FROM u, s"""

CLEAN_CLICKS = f"""
WITH d AS (SELECT DISTINCT * FROM web_events),
c AS (SELECT * FROM d WHERE event_type = 'click' AND x_position IS NOT NULL AND y_position IS NOT NULL
      AND element_id IS NOT NULL),
t AS (SELECT DISTINCT {_cols_with(
    x_position="TRY_CAST(x_position AS INTEGER)", y_position="TRY_CAST(y_position AS INTEGER)",
    element_type="lower(trim(element_type, ' '))", timestamp=_TS)} FROM c)
SELECT event_type, user_id, session_id, timestamp, element_id, element_type, page_url, x_position, y_position,
       source_file, CAST(timestamp AS DATE) AS event_date FROM t"""

CLEAN_SEARCHES = f"""
WITH d AS (SELECT DISTINCT * FROM web_events),
s AS (SELECT * FROM d WHERE event_type = 'search' AND query IS NOT NULL),
t AS (SELECT DISTINCT {_cols_with(
    query="lower(trim(query, ' '))", results_count="TRY_CAST(results_count AS INTEGER)", timestamp=_TS)} FROM s)
SELECT event_type, user_id, session_id, timestamp, query, results_count, source_file,
       CAST(timestamp AS DATE) AS event_date FROM t"""

CLEAN_CART_EVENTS = f"""
WITH d AS (SELECT DISTINCT * FROM web_events),
c AS (SELECT * FROM d WHERE event_type = 'cart_event' AND product_id IS NOT NULL AND action IS NOT NULL),
t AS (SELECT DISTINCT {_cols_with(action="lower(trim(action, ' '))", timestamp=_TS)} FROM c)
SELECT event_type, user_id, session_id, timestamp, product_id, product_name, category, price, action,
       source_file, CAST(timestamp AS DATE) AS event_date FROM t"""

EVENT_TYPE_COUNTS = "SELECT event_type, count(*) AS count FROM web_events GROUP BY event_type"

TOP_PAGES = f"""WITH {CLEAN_EVENTS_CTE}
SELECT page_url, avg(time_on_page_seconds) AS avg_time FROM page_views WHERE page_url IS NOT NULL
GROUP BY page_url ORDER BY avg_time DESC, page_url LIMIT 20"""

BOUNCE_RATE_BY_ENTRY = f"""WITH {CLEAN_EVENTS_CTE},
o AS (SELECT session_id, page_type,
             row_number() OVER (PARTITION BY session_id ORDER BY timestamp ASC NULLS FIRST,
                                page_url ASC NULLS FIRST, page_type ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY session_id) AS pv FROM page_views)
SELECT page_type, avg(CASE WHEN pv = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate FROM o WHERE rn = 1
GROUP BY page_type"""

_CLEAN_PV_CTE = "cpv AS (" + CLEAN_PAGE_VIEWS + ")"

BOUNCE_RATE_BY_PAGE_TYPE = f"""WITH {_CLEAN_PV_CTE},
g AS (SELECT session_id, page_type, count(*) AS n FROM cpv GROUP BY session_id, page_type)
SELECT page_type, avg(CASE WHEN n = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate FROM g GROUP BY page_type"""

USERS_BY_EVENT_TYPE = f"""WITH {CLEAN_EVENTS_CTE}
SELECT event_type, count(DISTINCT user_id) AS users FROM clean_events GROUP BY event_type"""

FUNNEL_STAGES = f"""WITH {_CLEAN_PV_CTE}, cprod AS ({CLEAN_PRODUCT_VIEWS}), ccart AS ({CLEAN_CART_EVENTS})
SELECT 'page_view' AS stage, (SELECT count(DISTINCT COALESCE(user_id, chr(0) || 'null')) FROM cpv) AS users
UNION ALL SELECT 'product_view', (SELECT count(DISTINCT COALESCE(user_id, chr(0) || 'null')) FROM cprod)
UNION ALL SELECT 'cart_event', (SELECT count(DISTINCT COALESCE(user_id, chr(0) || 'null')) FROM ccart)"""

PRODUCT_GAP_BY_ID = f"""WITH {CLEAN_EVENTS_CTE},
v AS (SELECT product_id, count(*) AS views FROM clean_events WHERE event_type = 'product_view' GROUP BY 1),
c AS (SELECT product_id, count(*) AS carts FROM clean_events WHERE event_type = 'cart_event' GROUP BY 1)
SELECT COALESCE(v.product_id, c.product_id) AS product_id, COALESCE(views, 0) AS views,
       COALESCE(carts, 0) AS carts, COALESCE(views, 0) - COALESCE(carts, 0) AS gap
FROM v FULL OUTER JOIN c ON v.product_id = c.product_id"""

PRODUCT_GAP_BY_NAME = f"""WITH cprod AS ({CLEAN_PRODUCT_VIEWS}), ccart AS ({CLEAN_CART_EVENTS}),
v AS (SELECT product_name, count(*) AS views FROM cprod GROUP BY 1),
a AS (SELECT product_name, count(*) AS adds FROM ccart WHERE action = 'add' GROUP BY 1)
SELECT v.product_name, views, COALESCE(adds, 0) AS adds, views - COALESCE(adds, 0) AS gap
FROM v LEFT JOIN a ON v.product_name = a.product_name"""

SESSION_PATHS = f"""WITH {CLEAN_EVENTS_CTE}
SELECT session_id,
       COALESCE(list(page_url ORDER BY timestamp ASC NULLS FIRST, page_url ASC NULLS FIRST)
                FILTER (WHERE page_url IS NOT NULL), []) AS path
FROM page_views GROUP BY session_id"""

TOP_PATHS = f"""WITH p AS ({SESSION_PATHS})
SELECT path, count(*) AS count FROM p GROUP BY path ORDER BY count DESC, path LIMIT 10"""

DEVICE_COUNTRY_ENGAGEMENT = f"""WITH {CLEAN_EVENTS_CTE}
SELECT device_type, country, avg(time_on_page_seconds) AS avg_time FROM page_views GROUP BY 1, 2"""

TIME_ANOMALIES = f"""WITH {CLEAN_EVENTS_CTE}
SELECT user_id, session_id, timestamp, page_url, page_type, time_on_page_seconds, time_z, source_file
FROM page_views WHERE abs(time_z) > 3"""

PAGE_TRANSITIONS = f"""WITH p AS ({SESSION_PATHS}),
e AS (SELECT path[i] AS from_page, path[i + 1] AS to_page
      FROM p, range(1, len(p.path)) AS r(i))
SELECT from_page, to_page, count(*) AS transitions FROM e GROUP BY 1, 2"""

SESSION_SUMMARY = f"""WITH {CLEAN_EVENTS_CTE},
u AS (SELECT session_id, user_id, count(*) AS n FROM clean_events
      WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2),
best AS (SELECT session_id, arg_min(user_id, (-n, user_id)) AS user_id FROM u GROUP BY 1),
s AS (SELECT session_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS events,
             count(*) FILTER (WHERE event_type = 'page_view') AS page_views
      FROM clean_events WHERE session_id IS NOT NULL GROUP BY 1)
SELECT s.session_id, best.user_id, start_time, end_time, events, page_views,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds
FROM s LEFT JOIN best ON s.session_id = best.session_id"""

DAILY_BOUNCE_RATE = f"""WITH {CLEAN_EVENTS_CTE},
s AS (SELECT session_id, count(*) AS pv, min(timestamp) AS t FROM page_views GROUP BY session_id)
SELECT CAST(t AS DATE) AS event_date, count(*) AS sessions, count(*) FILTER (WHERE pv = 1) AS bounces,
       (count(*) FILTER (WHERE pv = 1)) / count(*) AS bounce_rate
FROM s WHERE t IS NOT NULL GROUP BY 1"""

DAILY_EVENT_TYPE_COUNTS = f"""WITH {CLEAN_EVENTS_CTE}
SELECT CAST(timestamp AS DATE) AS event_date, event_type, count(*) AS events FROM clean_events GROUP BY 1, 2"""

DAILY_TOP_PAGES = f"""WITH {CLEAN_EVENTS_CTE},
a AS (SELECT CAST(timestamp AS DATE) AS event_date, page_url, avg(time_on_page_seconds) AS avg_time
      FROM page_views WHERE page_url IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY avg_time DESC, page_url) AS rank FROM a)
SELECT * FROM r WHERE rank <= 20"""

DAILY_FUNNEL_STAGES = f"""WITH {CLEAN_EVENTS_CTE},
r AS (SELECT CAST(timestamp AS DATE) AS event_date, event_type, user_id FROM clean_events
      WHERE event_type IN ('page_view', 'product_view', 'cart_event') AND timestamp IS NOT NULL),
d AS (SELECT DISTINCT event_date FROM r),
st AS (SELECT * FROM (VALUES ('page_view'), ('product_view'), ('cart_event')) AS t(stage))
SELECT d.event_date, st.stage,
       (SELECT count(DISTINCT user_id) FROM r WHERE r.event_date = d.event_date AND r.event_type = st.stage)
       AS users
FROM d, st"""

SEARCH_TERMS_ZERO_RESULTS = f"""WITH cs AS ({CLEAN_SEARCHES})
SELECT query, count(*) AS searches, count(*) FILTER (WHERE results_count = 0) AS zero_results,
       (count(*) FILTER (WHERE results_count = 0)) / count(*) AS zero_rate FROM cs GROUP BY query"""

CLICK_HEATMAP = f"""WITH cc AS ({CLEAN_CLICKS})
SELECT page_url, CAST(floor(x_position / 100) AS INTEGER) AS cell_x,
       CAST(floor(y_position / 100) AS INTEGER) AS cell_y, count(*) AS clicks FROM cc GROUP BY 1, 2, 3"""

_FILE_DATE = ("TRY_CAST(regexp_extract(source_file, 'year=([0-9]{4})/', 1) || '-' || "
              "lpad(CAST(list_position(['January','February','March','April','May','June','July','August',"
              "'September','October','November','December'], "
              "regexp_extract(source_file, 'year=[0-9]{4}/([A-Za-z]+)/', 1)) AS VARCHAR), 2, '0') || '-' || "
              "lpad(regexp_extract(source_file, 'year=[0-9]{4}/[A-Za-z]+/([0-9]{1,2})/', 1), 2, '0') AS DATE)")

LATE_EVENTS = f"""WITH x AS (SELECT *, {_FILE_DATE} AS file_date, CAST({_TS} AS DATE) AS event_date FROM web_events)
SELECT source_file, file_date, event_date, CAST(file_date - event_date AS INTEGER) AS lateness_days,
       event_type, user_id, session_id, timestamp FROM x WHERE event_date < file_date"""

_STATUS_CTE = """
log AS (SELECT DISTINCT transaction_id, user_id, product_id, CAST(timestamp AS TIMESTAMP) AS timestamp,
               lower(trim(status, ' ')) AS status
        FROM (SELECT DISTINCT * FROM transactions) WHERE status IS NOT NULL),
ranked AS (SELECT *, CASE status WHEN 'refunded' THEN 4 WHEN 'completed' THEN 3 WHEN 'failed' THEN 2
                  WHEN 'pending' THEN 1 ELSE 0 END AS rk FROM log),
current AS (
  SELECT transaction_id,
         arg_max(user_id, timestamp) FILTER (WHERE user_id IS NOT NULL) AS user_id,
         arg_min(product_id, (-epoch_us(timestamp), product_id)) AS product_id,
         arg_max(status, (timestamp, rk, status)) AS status,
         max(timestamp) AS status_time, min(timestamp) AS first_time
  FROM ranked GROUP BY transaction_id)
"""

TRANSACTION_CURRENT_STATUS = f"WITH {_STATUS_CTE} SELECT * FROM current"

CART_TO_PURCHASE = f"""WITH {CLEAN_EVENTS_CTE}, {_STATUS_CTE},
a AS (SELECT product_id, count(*) AS adds FROM clean_events
      WHERE event_type = 'cart_event' AND action = 'add' AND product_id IS NOT NULL GROUP BY 1),
b AS (SELECT product_id, count(*) AS purchases FROM current WHERE status = 'completed' GROUP BY 1)
SELECT COALESCE(a.product_id, b.product_id) AS product_id, COALESCE(adds, 0) AS adds,
       COALESCE(purchases, 0) AS purchases,
       CASE WHEN COALESCE(adds, 0) = 0 THEN NULL ELSE COALESCE(purchases, 0) / adds END AS conversion
FROM a FULL OUTER JOIN b ON a.product_id = b.product_id"""

CATEGORY_ENGAGEMENT = f"""WITH {CLEAN_EVENTS_CTE}, {_STATUS_CTE},
cat AS (SELECT product_id, lower(trim(category, ' ')) AS category FROM products),
e AS (SELECT product_id,
             CASE WHEN event_type = 'product_view' THEN 1 ELSE 0 END AS v,
             CASE WHEN event_type = 'cart_event' AND action = 'add' THEN 1 ELSE 0 END AS a,
             CASE WHEN event_type = 'cart_event' AND action = 'remove' THEN 1 ELSE 0 END AS r,
             0 AS p FROM clean_events WHERE product_id IS NOT NULL
      UNION ALL SELECT product_id, 0, 0, 0, 1 FROM current WHERE status = 'completed'),
j AS (SELECT COALESCE(cat.category, 'unknown') AS category, v, a, r, p FROM e LEFT JOIN cat USING (product_id))
SELECT category, sum(v) AS product_views, sum(a) AS adds, sum(r) AS removes, sum(p) AS purchases
FROM j GROUP BY category HAVING sum(v) + sum(a) + sum(r) + sum(p) > 0"""

CATALOG_CONFORMANCE = """
WITH e AS (SELECT * FROM web_events WHERE event_type IN ('product_view', 'cart_event') AND product_id IS NOT NULL)
SELECT e.product_id, count(*) AS events, bool_or(p.product_id IS NOT NULL) AS in_catalog,
       count(*) FILTER (WHERE e.product_name <> p.product_name) AS name_mismatches,
       count(*) FILTER (WHERE lower(trim(e.category, ' ')) <> lower(trim(p.category, ' '))) AS category_mismatches,
       count(*) FILTER (WHERE abs(e.price - p.price) > 0.005) AS price_mismatches
FROM e LEFT JOIN products p ON e.product_id = p.product_id GROUP BY e.product_id"""

PURCHASE_ATTRIBUTION = f"""WITH {CLEAN_EVENTS_CTE}, {_STATUS_CTE},
pt AS (SELECT transaction_id, min(timestamp) AS purchase_time FROM log WHERE status = 'completed'
       GROUP BY 1),
pur AS (SELECT c.transaction_id, c.user_id, c.product_id, pt.purchase_time FROM current c
        JOIN pt USING (transaction_id) WHERE c.status = 'completed'),
adds AS (SELECT user_id, product_id, timestamp AS t, session_id FROM clean_events
         WHERE event_type = 'cart_event' AND action = 'add' AND user_id IS NOT NULL
           AND product_id IS NOT NULL AND timestamp IS NOT NULL),
m AS (SELECT pur.transaction_id, max(adds.t) AS cart_time
      FROM pur JOIN adds ON pur.user_id = adds.user_id AND pur.product_id = adds.product_id
       AND adds.t <= pur.purchase_time AND adds.t >= pur.purchase_time - INTERVAL 24 HOUR
      GROUP BY 1),
best AS (SELECT pur.transaction_id, min(adds.session_id) AS session_id
         FROM pur JOIN m USING (transaction_id) JOIN adds ON pur.user_id = adds.user_id
          AND pur.product_id = adds.product_id AND adds.t = m.cart_time GROUP BY 1)
SELECT pur.transaction_id, pur.user_id, pur.product_id, pur.purchase_time, best.session_id, m.cart_time,
       (epoch_us(pur.purchase_time) - epoch_us(m.cart_time)) / 6e7 AS minutes_to_purchase
FROM pur LEFT JOIN m USING (transaction_id) LEFT JOIN best USING (transaction_id)"""

CART_AFTER_VIEW_DELAY = f"""WITH {CLEAN_EVENTS_CTE},
adds AS (SELECT session_id, product_id, timestamp AS t FROM clean_events
         WHERE event_type = 'cart_event' AND action = 'add' AND session_id IS NOT NULL
           AND product_id IS NOT NULL AND timestamp IS NOT NULL),
views AS (SELECT session_id, product_id, timestamp AS t FROM clean_events
          WHERE event_type = 'product_view' AND timestamp IS NOT NULL),
m AS (SELECT adds.product_id, adds.t AS add_t,
             (SELECT max(views.t) FROM views WHERE views.session_id = adds.session_id
               AND views.product_id = adds.product_id AND views.t <= adds.t) AS view_t FROM adds)
SELECT product_id, count(*) AS adds, count(view_t) AS adds_after_view,
       avg((epoch_us(add_t) - epoch_us(view_t)) / 1e6) AS avg_delay_seconds FROM m GROUP BY product_id"""

USER_PROFILES = f"""WITH {CLEAN_EVENTS_CTE}, {_CLEAN_PV_CTE},
c AS (SELECT user_id, country, count(*) AS n FROM cpv WHERE user_id IS NOT NULL AND country IS NOT NULL
      GROUP BY 1, 2),
best AS (SELECT user_id, arg_min(country, (-n, country)) AS country FROM c GROUP BY 1),
u AS (SELECT user_id, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
             count(DISTINCT session_id) AS sessions FROM clean_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, best.country, first_seen, last_seen, sessions FROM u LEFT JOIN best USING (user_id)"""

ARRIVAL_MANIFEST = """
WITH r AS (SELECT notice_id, unnest(records) AS rec, generate_subscripts(records, 1) AS record_no
           FROM arrival_notices),
k AS (SELECT notice_id, CAST(record_no AS INTEGER) AS record_no, rec.s3.bucket.name AS bucket,
             url_decode(replace(rec.s3.object.key, '+', ' ')) AS key,
             COALESCE(rec.s3.object.size, 0) AS size FROM r)
SELECT * FROM k WHERE NOT starts_with(key, 'quarantine/')"""

NOTICE_FILE_RECONCILIATION = f"""WITH m AS ({ARRIVAL_MANIFEST}),
n AS (SELECT key, count(*) AS notices FROM m GROUP BY key),
f AS (SELECT file_key AS key FROM landed_files),
a AS (SELECT COALESCE(n.key, f.key) AS key, COALESCE(notices, 0) AS notices, f.key IS NOT NULL AS landed
      FROM n FULL OUTER JOIN f ON n.key = f.key)
SELECT key, notices, landed,
       CASE WHEN NOT landed THEN 'missing_object' WHEN notices = 0 THEN 'never_notified'
            WHEN notices > 1 THEN 'redelivered' ELSE 'ok' END AS status FROM a"""

REFERRER_ENGAGEMENT = f"""WITH {_CLEAN_PV_CTE},
o AS (SELECT session_id, referrer,
             row_number() OVER (PARTITION BY session_id ORDER BY timestamp ASC NULLS FIRST,
                                page_url ASC NULLS FIRST, referrer ASC NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY session_id) AS pv FROM cpv)
SELECT referrer, count(*) AS sessions, count(*) FILTER (WHERE pv = 1) AS bounces,
       (count(*) FILTER (WHERE pv = 1)) / count(*) AS bounce_rate, avg(pv) AS avg_page_views
FROM o WHERE rn = 1 GROUP BY referrer"""

SESSION_TIME_WINDOWS = f"""WITH {CLEAN_EVENTS_CTE},
e AS (SELECT *, lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS before
      FROM clean_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR timestamp - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY timestamp) AS number FROM e)
SELECT user_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       COALESCE(list_sort(list(DISTINCT session_id) FILTER (WHERE session_id IS NOT NULL)), []) AS session_ids
FROM n GROUP BY user_id, number"""

SEARCH_TO_PRODUCT_VIEW = f"""WITH {CLEAN_EVENTS_CTE}, cs AS ({CLEAN_SEARCHES}),
f AS (SELECT query, EXISTS (SELECT 1 FROM clean_events e WHERE e.event_type = 'product_view'
                            AND e.session_id = cs.session_id AND e.timestamp > cs.timestamp) AS followed FROM cs)
SELECT query, count(*) AS searches, count(*) FILTER (WHERE followed) AS followed,
       (count(*) FILTER (WHERE followed)) / count(*) AS follow_rate FROM f GROUP BY query"""

REFERRER_CONVERSION = f"""WITH {_CLEAN_PV_CTE}, {CLEAN_EVENTS_CTE}, attributed AS ({PURCHASE_ATTRIBUTION}),
o AS (SELECT session_id, referrer,
             row_number() OVER (PARTITION BY session_id ORDER BY timestamp ASC NULLS FIRST,
                                page_url ASC NULLS FIRST, referrer ASC NULLS FIRST) AS rn
      FROM cpv WHERE session_id IS NOT NULL),
s AS (SELECT referrer,
             session_id IN (SELECT session_id FROM clean_events
                            WHERE event_type = 'product_view' AND session_id IS NOT NULL) AS viewed,
             session_id IN (SELECT session_id FROM clean_events WHERE event_type = 'cart_event' AND action = 'add'
                            AND session_id IS NOT NULL) AS added,
             session_id IN (SELECT session_id FROM attributed WHERE session_id IS NOT NULL) AS bought
      FROM o WHERE rn = 1)
SELECT referrer, count(*) AS sessions, count(*) FILTER (WHERE viewed) AS product_view_sessions,
       count(*) FILTER (WHERE added) AS cart_add_sessions, count(*) FILTER (WHERE bought) AS purchase_sessions,
       (count(*) FILTER (WHERE bought)) / count(*) AS purchase_rate FROM s GROUP BY referrer"""

USER_RETENTION = f"""WITH {CLEAN_EVENTS_CTE},
a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timestamp) AS DATE) AS month FROM clean_events
      WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY user_id),
z AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS active_users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users) AS retention
FROM a JOIN c USING (user_id) JOIN z USING (cohort_month) GROUP BY 1, 2"""

ABANDONED_CARTS = f"""WITH {CLEAN_EVENTS_CTE}, {_STATUS_CTE},
r AS (SELECT user_id, session_id, product_id, timestamp, action,
             row_number() OVER (PARTITION BY user_id, session_id, product_id
                                ORDER BY timestamp DESC, action DESC) AS rn
      FROM clean_events WHERE event_type = 'cart_event' AND action IN ('add', 'remove') AND user_id IS NOT NULL
       AND session_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT user_id, session_id, product_id, timestamp AS added_at FROM r
WHERE rn = 1 AND action = 'add' AND NOT EXISTS (
  SELECT 1 FROM log JOIN current USING (transaction_id)
  WHERE log.status = 'completed' AND log.product_id = r.product_id AND current.user_id = r.user_id
    AND log.timestamp >= r.timestamp AND log.timestamp <= r.timestamp + INTERVAL 24 HOUR)"""

DAILY_SALES = f"""WITH {_STATUS_CTE},
s AS (SELECT transaction_id, status, CAST(min(timestamp) AS DATE) AS sales_date FROM log
      WHERE status IN ('completed', 'refunded') GROUP BY 1, 2),
j AS (SELECT s.sales_date, s.status, p.price, COALESCE(lower(trim(p.category, ' ')), 'unknown') AS category
      FROM s JOIN current USING (transaction_id) LEFT JOIN products p ON p.product_id = current.product_id)
SELECT sales_date, category, count(*) FILTER (WHERE status = 'completed') AS purchases,
       count(*) FILTER (WHERE status = 'refunded') AS refunds,
       COALESCE(sum(price) FILTER (WHERE status = 'completed'), 0) AS sales_value,
       COALESCE(sum(price) FILTER (WHERE status = 'refunded'), 0) AS refund_value,
       count(*) FILTER (WHERE price IS NULL) AS unpriced FROM j GROUP BY 1, 2"""

INCREMENTAL_DAILY_KPIS = f"""WITH x AS (
  SELECT *, {_FILE_DATE} AS file_date, CAST({_TS} AS DATE) AS event_date FROM (SELECT DISTINCT * FROM web_events))
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions, max(file_date) AS refreshed_by
FROM x WHERE event_date IS NOT NULL GROUP BY event_date"""


HOURLY_COUNTS_WITHIN_BOUND = f"""WITH x AS (
  SELECT date_trunc('hour', {_TS}) AS window_start, event_type, {_FILE_DATE} AS file_date FROM web_events),
l AS (SELECT *, COALESCE(window_start + INTERVAL 1 HOUR <= file_date - INTERVAL 2 DAY, false) AS late
      FROM x WHERE window_start IS NOT NULL)
SELECT window_start, event_type, count(*) FILTER (WHERE NOT late) AS events, count(*) FILTER (WHERE late) AS late_events
FROM l GROUP BY ALL"""

LIVE_SESSIONS = f"""WITH x AS (
  SELECT user_id, session_id, event_type, {_TS} AS time, {_FILE_DATE} AS file_date FROM (SELECT DISTINCT * FROM web_events)),
e AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS before FROM x
      WHERE user_id IS NOT NULL AND time IS NOT NULL AND NOT COALESCE(time < file_date - INTERVAL 2 DAY, false)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY time) AS number FROM e)
SELECT user_id, min(time) AS start_time, max(time) AS end_time, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
       COALESCE(list_sort(list(DISTINCT session_id) FILTER (WHERE session_id IS NOT NULL)), []) AS session_ids
FROM n GROUP BY user_id, number"""

PRODUCTS_VIEWED_TOGETHER = """WITH v AS (
  SELECT DISTINCT session_id, product_id FROM web_events
  WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS sessions
      FROM v a JOIN v b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id) AS rank
FROM n QUALIFY rank <= 10"""

ORDERED_PURCHASE_FUNNEL = f"""WITH {CLEAN_EVENTS_CTE}, attributed AS ({PURCHASE_ATTRIBUTION}),
e AS (SELECT session_id, timestamp AS t, CASE WHEN event_type = 'page_view' THEN 1 WHEN event_type = 'product_view' THEN 2
             WHEN event_type = 'cart_event' AND action = 'add' THEN 3 END AS step
      FROM clean_events UNION ALL SELECT session_id, purchase_time, 4 FROM attributed),
s1 AS (SELECT session_id, min(t) AS t FROM e WHERE step = 1 AND session_id IS NOT NULL GROUP BY 1 HAVING min(t) IS NOT NULL),
s2 AS (SELECT session_id, min(e.t) AS t FROM e JOIN s1 USING (session_id) WHERE step = 2 AND e.t > s1.t GROUP BY 1),
s3 AS (SELECT session_id, min(e.t) AS t FROM e JOIN s2 USING (session_id) WHERE step = 3 AND e.t > s2.t GROUP BY 1),
s4 AS (SELECT session_id, min(e.t) AS t FROM e JOIN s3 USING (session_id) WHERE step = 4 AND e.t > s3.t GROUP BY 1),
d AS (SELECT CAST(s1.t AS DATE) AS entry_date, count(*) AS a, count(s2.t) AS b, count(s3.t) AS c, count(s4.t) AS d
      FROM s1 LEFT JOIN s2 USING (session_id) LEFT JOIN s3 USING (session_id) LEFT JOIN s4 USING (session_id) GROUP BY 1)
SELECT entry_date, 'page_view' AS step, a AS sessions, 1.0::DOUBLE AS step_rate FROM d
UNION ALL SELECT entry_date, 'product_view', b, b / a FROM d
UNION ALL SELECT entry_date, 'cart_add', c, c / nullif(b, 0) FROM d
UNION ALL SELECT entry_date, 'purchase', d, d / nullif(c, 0) FROM d"""

PRICE_PERIODS = f"""WITH v AS ({CLEAN_PRODUCT_VIEWS}), c AS ({CLEAN_CART_EVENTS}), b AS ({PURCHASE_ATTRIBUTION}),
shown AS (SELECT product_id, timestamp AS t, min(price) AS price FROM v WHERE timestamp IS NOT NULL AND price >= 0 GROUP BY ALL),
changed AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY t) AS before FROM shown),
p AS (SELECT product_id, t AS valid_from, lead(t) OVER (PARTITION BY product_id ORDER BY t) AS valid_to, price
      FROM changed WHERE before IS NULL OR before <> price),
e AS (SELECT product_id, timestamp AS t, 1 AS v, 0 AS a, 0 AS b FROM v
      UNION ALL SELECT product_id, timestamp, 0, 1, 0 FROM c WHERE action = 'add'
      UNION ALL SELECT product_id, purchase_time, 0, 0, 1 FROM b)
SELECT p.product_id, valid_from, valid_to, p.price, sum(e.v) AS views, sum(e.a) AS adds, sum(e.b) AS purchases
FROM p JOIN e ON e.product_id = p.product_id AND e.t >= valid_from AND (valid_to IS NULL OR e.t < valid_to) GROUP BY ALL"""

#: ``users`` is exact here; the stored sketches estimate it.
TRAFFIC_CUBE = f"""WITH {_CLEAN_PV_CTE}, v AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month FROM cpv)
SELECT array_to_string(list_filter([CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(device_type) = 0 THEN 'device_type' END,
                                    CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(referrer) = 0 THEN 'referrer' END],
                                   lambda x: x IS NOT NULL), ',') AS grouped_by,
       month, device_type, country, referrer, count(*) AS views, count(DISTINCT user_id) AS users
FROM v GROUP BY CUBE (month, device_type, country, referrer)"""

CHANNEL_CREDIT = f"""WITH {_CLEAN_PV_CTE}, b AS ({PURCHASE_ATTRIBUTION}),
o AS (SELECT user_id, session_id, timestamp AS start, referrer,
             row_number() OVER (PARTITION BY user_id, session_id ORDER BY timestamp, page_url, referrer ASC NULLS FIRST) AS rn
      FROM cpv WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND timestamp IS NOT NULL),
j AS (SELECT b.transaction_id, o.referrer, row_number() OVER w AS place, count(*) OVER (PARTITION BY b.transaction_id) AS visits
      FROM b LEFT JOIN o ON o.rn = 1 AND o.user_id = b.user_id AND o.start <= b.purchase_time AND o.start >= b.purchase_time - INTERVAL 720 HOUR
      WINDOW w AS (PARTITION BY b.transaction_id ORDER BY o.start, o.session_id))
SELECT referrer, count(*) FILTER (WHERE place = 1) AS first_credit, count(*) FILTER (WHERE place = visits) AS last_credit,
       sum(1 / visits) AS shared_credit FROM j GROUP BY referrer"""

SHOP_MODEL_LINKS = f"""WITH {CLEAN_EVENTS_CTE}, {_STATUS_CTE}, s AS ({SESSION_SUMMARY}),
k AS (SELECT 'sessions' AS entity, 'user_id' AS foreign_key, 'users' AS parent, user_id AS key FROM s
      UNION ALL SELECT 'transactions', 'user_id', 'users', user_id FROM current
      UNION ALL SELECT 'events', 'user_id', 'users', user_id FROM clean_events
      UNION ALL SELECT 'transactions', 'product_id', 'products', product_id FROM current
      UNION ALL SELECT 'events', 'product_id', 'products', product_id FROM clean_events
      UNION ALL SELECT 'events', 'session_id', 'sessions', session_id FROM clean_events),
p AS (SELECT DISTINCT 'users' AS parent, user_id AS key FROM clean_events UNION SELECT 'products', product_id FROM products
      UNION SELECT 'sessions', session_id FROM clean_events)
SELECT entity, foreign_key, parent, count(*) AS row_count, count(*) FILTER (WHERE k.key IS NULL) AS missing,
       count(*) FILTER (WHERE k.key IS NOT NULL AND p.key IS NULL) AS orphans
FROM k LEFT JOIN p USING (parent, key) GROUP BY ALL"""
