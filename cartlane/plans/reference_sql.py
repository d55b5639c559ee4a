"""Reference SQL (DuckDB) for the queries, used to check them independently.

Each constant is one DuckDB query over views named after the input tables
(`cart_messages`, `recovery_log`, `engagement_events`, `stream_recovery_log`). They restate the
rules in plain SQL, in a different shape from the Spark plans where that
helps: the JSON rules are spelled out by JSON type, sessions are deduplicated
with a window, and the hourly table is built from three aggregations joined
together. Times come out as UTC timestamps without a zone.
"""

from __future__ import annotations

# Parsed records: the nine payload fields by the JSON rules, per broker record.
_PARSED = r"""
raw AS (
    SELECT "partition", "offset",
           timezone('UTC', "timestamp") AS kafka_timestamp,
           decode("value") AS raw_event
    FROM cart_messages
),
obj AS (
    SELECT *, CASE WHEN json_type(try_cast(raw_event AS JSON)) = 'OBJECT'
                   THEN try_cast(raw_event AS JSON) END AS j
    FROM raw
),
typed AS (
    SELECT "partition", "offset", kafka_timestamp, raw_event,
        CASE WHEN json_type(j->'user_id') = 'VARCHAR' THEN j->>'user_id'
             WHEN json_type(j->'user_id') <> 'NULL'
             THEN CAST(j->'user_id' AS VARCHAR) END AS user_id,
        CASE WHEN json_type(j->'session_id') = 'VARCHAR' THEN j->>'session_id'
             WHEN json_type(j->'session_id') <> 'NULL'
             THEN CAST(j->'session_id' AS VARCHAR) END AS session_id,
        CASE WHEN json_type(j->'product_id') = 'VARCHAR' THEN j->>'product_id'
             WHEN json_type(j->'product_id') <> 'NULL'
             THEN CAST(j->'product_id' AS VARCHAR) END AS product_id,
        CASE WHEN json_type(j->'product_name') = 'VARCHAR' THEN j->>'product_name'
             WHEN json_type(j->'product_name') <> 'NULL'
             THEN CAST(j->'product_name' AS VARCHAR) END AS product_name,
        CASE WHEN json_type(j->'category') = 'VARCHAR' THEN j->>'category'
             WHEN json_type(j->'category') <> 'NULL'
             THEN CAST(j->'category' AS VARCHAR) END AS category,
        CASE WHEN json_type(j->'price') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN CAST(j->>'price' AS DOUBLE)
             WHEN json_type(j->'price') = 'VARCHAR' AND j->>'price' = 'NaN'
             THEN CAST('NaN' AS DOUBLE) END AS price,
        CASE WHEN json_type(j->'quantity') IN ('BIGINT','UBIGINT','HUGEINT')
                  AND try_cast(j->>'quantity' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
             THEN CAST(j->>'quantity' AS INTEGER) END AS quantity,
        CASE WHEN json_type(j->'event_type') = 'VARCHAR' THEN j->>'event_type'
             WHEN json_type(j->'event_type') <> 'NULL'
             THEN CAST(j->'event_type' AS VARCHAR) END AS event_type,
        CASE WHEN json_type(j->'timestamp') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN make_timestamp(CAST(CAST(j->>'timestamp' AS DECIMAL(30,6)) * 1000000 AS BIGINT))
             WHEN json_type(j->'timestamp') = 'VARCHAR'
                  AND regexp_full_match(j->>'timestamp',
                      '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', try_cast(
                  CASE WHEN regexp_matches(j->>'timestamp', '(Z|[+-]\d{2}:\d{2})$')
                       THEN j->>'timestamp' ELSE (j->>'timestamp') || '+00:00' END
                  AS TIMESTAMPTZ)) END AS event_timestamp
    FROM obj
)"""

# Clean events: required fields present, one row per event key, fixed survivor.
_SILVER = _PARSED + r""",
complete AS (
    SELECT * FROM typed
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, session_id, event_type, event_timestamp
        ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
                 price NULLS FIRST, quantity NULLS FIRST) AS rn
    FROM complete
),
silver AS (
    SELECT user_id, session_id, product_id, product_name, category, price, quantity,
           event_type, event_timestamp,
           CASE WHEN price IS NOT NULL AND NOT isnan(price) AND quantity IS NOT NULL
                THEN try_cast(price AS DECIMAL(24,6)) * CAST(quantity AS DECIMAL(10,0))
           END AS amount,
           epoch_us(event_timestamp) AS t_us
    FROM ranked WHERE rn = 1
)"""

# Sessions and their abandoned carts.
_CARTS = _SILVER + r""",
sess AS (
    SELECT session_id, user_id,
           sum(amount) AS value_exact,
           count(*) AS event_count,
           count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_count,
           count(*) FILTER (WHERE event_type = 'cart_view') AS cart_view_count,
           count(*) FILTER (WHERE event_type = 'checkout_start') AS checkout_start_count,
           count(*) FILTER (WHERE event_type = 'checkout_complete') AS checkout_count,
           min(event_timestamp) AS first_event_time,
           max(event_timestamp) AS last_event_time,
           sum(amount) FILTER (WHERE event_type = 'add_to_cart') AS add_value_exact,
           coalesce(sum(quantity) FILTER (WHERE event_type = 'add_to_cart'), 0) AS add_quantity,
           min(event_timestamp) FILTER (WHERE event_type = 'add_to_cart') AS first_add_event_time
    FROM silver GROUP BY session_id, user_id
),
carts AS (
    SELECT session_id, user_id,
           CAST(round(value_exact, 2) AS DOUBLE) AS cart_value,
           CAST(event_count AS BIGINT) AS item_count,
           first_event_time AS first_add_time,
           last_event_time,
           floor((floor(epoch_us(last_event_time) / 1000000)
                  - floor(epoch_us(first_event_time) / 1000000) + 3) / 6) / 10.0
               AS minutes_inactive,
           false AS recovery_sent,
           last_event_time AS abandoned_at,
           (floor(epoch_us(last_event_time) / 1000000)
                  - floor(epoch_us(first_event_time) / 1000000)) AS span_seconds,
           checkout_start_count
    FROM sess WHERE add_count > 0 AND checkout_count = 0
)"""

_CART_COLUMNS = """session_id, user_id, cart_value, item_count, first_add_time, last_event_time,
       CAST(minutes_inactive AS DOUBLE) AS minutes_inactive, recovery_sent, abandoned_at"""

EVENTS_PARSED_SQL = "WITH " + _PARSED + """
SELECT "partition", "offset", kafka_timestamp, raw_event, user_id, session_id, product_id,
       product_name, category, price, quantity, event_type, event_timestamp
FROM typed"""

CLEANING_AUDIT_SQL = "WITH " + _SILVER + """
SELECT CAST((SELECT count(*) FROM typed) AS BIGINT) AS bronze_rows,
       CAST((SELECT count(*) FROM typed) AS BIGINT) AS parsed_rows,
       CAST((SELECT count(*) FROM complete) AS BIGINT) AS non_null_rows,
       CAST((SELECT count(*) FROM silver) AS BIGINT) AS deduplicated_rows,
       CAST((SELECT count(*) FROM typed) - (SELECT count(*) FROM complete) AS BIGINT)
           AS dropped_null,
       CAST((SELECT count(*) FROM complete) - (SELECT count(*) FROM silver) AS BIGINT)
           AS dropped_duplicates"""

REJECTED_MESSAGES_SQL = "WITH " + _PARSED + """
SELECT t."partition", t."offset", t.kafka_timestamp, t.raw_event,
       CASE WHEN o.j IS NULL THEN 'unreadable'
            WHEN t.user_id IS NULL THEN 'no_user_id'
            WHEN t.session_id IS NULL THEN 'no_session_id'
            ELSE 'no_event_type' END AS reason
FROM typed t JOIN obj o USING ("partition", "offset")
WHERE t.user_id IS NULL OR t.session_id IS NULL OR t.event_type IS NULL"""

RAW_SAMPLE_SQL = """
SELECT "partition", "offset", timezone('UTC', "timestamp") AS kafka_timestamp,
       decode("value") AS raw_event
FROM cart_messages ORDER BY "offset", "partition" LIMIT 5"""

LATE_EVENT_REPORT_SQL = "WITH " + _PARSED + """
SELECT CAST(kafka_timestamp AS DATE) AS broker_date,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE event_timestamp IS NULL) AS BIGINT) AS no_event_time,
       CAST(count(*) FILTER (WHERE epoch_us(kafka_timestamp) - epoch_us(event_timestamp)
                                   > 600000000) AS BIGINT) AS late_records,
       CAST(count(*) FILTER (WHERE event_timestamp > kafka_timestamp) AS BIGINT) AS ahead_records,
       CAST(max(floor((epoch_us(kafka_timestamp) - epoch_us(event_timestamp)) / 1000000))
            AS BIGINT) AS max_delay_seconds
FROM typed
WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
GROUP BY 1 ORDER BY 1"""

SESSION_ROLLUP_SQL = "WITH " + _CARTS + """
SELECT session_id, user_id, CAST(round(value_exact, 2) AS DOUBLE) AS cart_value,
       CAST(event_count AS BIGINT) AS event_count, CAST(add_count AS BIGINT) AS add_count,
       CAST(cart_view_count AS BIGINT) AS cart_view_count,
       CAST(checkout_start_count AS BIGINT) AS checkout_start_count,
       CAST(checkout_count AS BIGINT) AS checkout_count,
       first_event_time, last_event_time,
       add_count > 0 AND checkout_count = 0 AS abandoned
FROM sess"""

ABANDONED_CARTS_SQL = "WITH " + _CARTS + "\nSELECT " + _CART_COLUMNS + "\nFROM carts"

ABANDONED_CARTS_GATED_SQL = (
    "WITH " + _CARTS + "\nSELECT " + _CART_COLUMNS + "\nFROM carts WHERE span_seconds >= 30 * 60"
)

ABANDONED_CARTS_ADDS_SQL = "WITH " + _CARTS + """
SELECT session_id, user_id, CAST(round(add_value_exact, 2) AS DOUBLE) AS cart_value,
       CAST(add_quantity AS BIGINT) AS item_count,
       first_add_event_time AS first_add_time, last_event_time,
       CAST(floor((floor(epoch_us(last_event_time) / 1000000)
                  - floor(epoch_us(first_add_event_time) / 1000000) + 3) / 6) / 10.0
            AS DOUBLE) AS minutes_inactive,
       false AS recovery_sent, last_event_time AS abandoned_at
FROM sess WHERE add_count > 0 AND checkout_count = 0"""

IDLE_CARTS_SQL = "WITH " + _CARTS + """,
clock AS (SELECT max(event_timestamp) AS as_of FROM silver)
SELECT session_id, user_id, cart_value, last_event_time,
       CAST(floor((epoch_us(as_of) - epoch_us(last_event_time) + 3000000) / 6000000) / 10.0
            AS DOUBLE) AS idle_minutes
FROM carts, clock
WHERE last_event_time IS NOT NULL
  AND epoch_us(as_of) - epoch_us(last_event_time) >= 30 * 60000000"""

TOP_CARTS_SQL = "WITH " + _CARTS + """
SELECT session_id, user_id, cart_value, CAST(minutes_inactive AS DOUBLE) AS minutes_inactive,
       abandoned_at,
       CAST(row_number() OVER (ORDER BY cart_value DESC NULLS LAST, session_id, user_id)
            AS INTEGER) AS position
FROM carts ORDER BY position LIMIT 10"""

# Hourly statistics in three branches joined by hour.
_HOURLY = _SILVER + r""",
bucketed AS (SELECT *, CAST(extract(hour FROM event_timestamp) AS INTEGER) AS bucket FROM silver),
totals AS (
    SELECT bucket, count(DISTINCT session_id) AS total_sessions FROM bucketed GROUP BY bucket
),
session_hours AS (
    SELECT session_id, bucket,
           bool_or(event_type = 'add_to_cart') AS has_add,
           bool_or(event_type = 'checkout_complete') AS has_complete,
           sum(amount) AS value_exact
    FROM bucketed GROUP BY session_id, bucket
),
lost AS (
    SELECT bucket, count(*) AS abandoned_sessions, sum(value_exact) AS revenue
    FROM session_hours WHERE has_add AND NOT has_complete GROUP BY bucket
),
converted AS (
    SELECT bucket, count(*) AS converted_sessions
    FROM session_hours WHERE has_complete GROUP BY bucket
),
hourly AS (
    SELECT t.bucket AS hour,
           CAST(t.total_sessions AS BIGINT) AS total_sessions,
           CAST(coalesce(l.abandoned_sessions, 0) AS BIGINT) AS abandoned_sessions,
           CAST(coalesce(c.converted_sessions, 0) AS BIGINT) AS converted_sessions,
           CAST(round(CAST(coalesce(l.abandoned_sessions, 0) AS DECIMAL(20,0)) * 100
                      / t.total_sessions, 2) AS DOUBLE) AS abandonment_rate,
           CAST(coalesce(round(l.revenue, 2), 0) AS DOUBLE) AS revenue_lost
    FROM totals t
    LEFT JOIN lost l ON l.bucket = t.bucket
    LEFT JOIN converted c ON c.bucket = t.bucket
)"""

HOURLY_STATS_SQL = "WITH " + _HOURLY + "\nSELECT * FROM hourly ORDER BY hour NULLS FIRST"

HOURLY_REPORT_SQL = "WITH " + _HOURLY + """
SELECT hour, total_sessions, abandoned_sessions, abandonment_rate, revenue_lost
FROM hourly ORDER BY hour NULLS FIRST"""

HOURLY_STATS_BY_TIMESTAMP_SQL = "WITH " + _HOURLY.replace(
    "CAST(extract(hour FROM event_timestamp) AS INTEGER) AS bucket",
    "date_trunc('hour', event_timestamp) AS bucket",
) + """
SELECT hour AS hour_start, total_sessions, abandoned_sessions, converted_sessions,
       abandonment_rate, revenue_lost
FROM hourly ORDER BY hour_start NULLS FIRST"""

RUN_SUMMARY_SQL = "WITH " + _CARTS + """,
figures AS (
    SELECT (SELECT count(DISTINCT session_id) FROM silver) AS total_sessions,
           (SELECT count(*) FROM carts) AS abandoned_sessions,
           (SELECT count(DISTINCT session_id) FROM silver
             WHERE event_type = 'checkout_complete') AS completed_sessions
)
SELECT CAST(total_sessions AS BIGINT) AS total_sessions,
       CAST(abandoned_sessions AS BIGINT) AS abandoned_sessions,
       CAST(total_sessions - abandoned_sessions AS BIGINT) AS converted_sessions,
       CAST(CASE WHEN total_sessions = 0 THEN 0
                 -- printf rounds by the exact value of the double, a tie to the even digit.
                 ELSE CAST(printf('%.2f', CAST(abandoned_sessions AS DOUBLE) / total_sessions * 100)
                           AS DOUBLE) END AS DOUBLE) AS abandonment_rate,
       CAST(completed_sessions AS BIGINT) AS completed_sessions
FROM figures"""

TABLE_ROW_COUNTS_SQL = "WITH " + _CARTS.replace("silver AS (", "silver AS (", 1) + """,
hours AS (SELECT DISTINCT CAST(extract(hour FROM event_timestamp) AS INTEGER) FROM silver)
SELECT 'silver' AS table_name, CAST((SELECT count(*) FROM silver) AS BIGINT) AS row_count
UNION ALL SELECT 'abandoned_carts', CAST((SELECT count(*) FROM carts) AS BIGINT)
UNION ALL SELECT 'hourly_stats', CAST((SELECT count(*) FROM hours) AS BIGINT)"""

FUNNEL_COUNTS_SQL = "WITH " + _SILVER + """,
steps(step, event_type) AS (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'cart_view'),
                                   (4, 'checkout_start'), (5, 'checkout_complete'))
SELECT CAST(s.step AS INTEGER) AS step, s.event_type,
       CAST(count(e.event_type) AS BIGINT) AS events,
       CAST(count(DISTINCT e.session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT e.user_id) AS BIGINT) AS shoppers
FROM steps s LEFT JOIN silver e ON e.event_type = s.event_type
GROUP BY s.step, s.event_type ORDER BY s.step"""

BUSIEST_SESSIONS_SQL = "WITH " + _SILVER + """
SELECT session_id, user_id, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT event_type) AS BIGINT) AS event_types,
       min(event_timestamp) AS first_event_time, max(event_timestamp) AS last_event_time,
       CAST(row_number() OVER (ORDER BY count(*) DESC, session_id, user_id) AS INTEGER)
           AS position
FROM silver GROUP BY session_id, user_id ORDER BY position LIMIT 20"""

SHOPPER_SUMMARY_SQL = "WITH " + _CARTS + """
SELECT user_id, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE add_count > 0 AND checkout_count = 0) AS BIGINT)
           AS abandoned_carts,
       CAST(count(*) FILTER (WHERE checkout_count > 0) AS BIGINT) AS completed_sessions,
       CAST(sum(event_count) AS BIGINT) AS events,
       min(first_event_time) AS first_seen, max(last_event_time) AS last_seen,
       CAST(round(sum(value_exact), 2) AS DOUBLE) AS total_value
FROM sess GROUP BY user_id"""

GAP_SESSIONS_SQL = "WITH " + _SILVER + """,
ordered AS (
    SELECT *, lag(t_us) OVER (PARTITION BY session_id, user_id ORDER BY t_us) AS prev_us
    FROM silver WHERE event_timestamp IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_us IS NULL OR t_us - prev_us > 30 * 60000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY session_id, user_id ORDER BY t_us
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
    FROM ordered
)
SELECT session_id, user_id, min(event_timestamp) AS visit_start,
       max(event_timestamp) AS visit_end, CAST(count(*) AS BIGINT) AS events,
       bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'checkout_complete')
           AS abandoned,
       CAST(round(sum(amount), 2) AS DOUBLE) AS cart_value
FROM numbered GROUP BY session_id, user_id, visit_no"""

RETURNING_OFFERS_SQL = "WITH " + _CARTS + """,
ranked_sessions AS (
    SELECT session_id, user_id,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY first_event_time NULLS LAST, session_id) AS nth
    FROM sess
)
SELECT c.session_id, c.user_id, c.cart_value, r.nth > 1 AS returning,
       CASE WHEN c.cart_value IS NULL THEN 'unpriced'
            WHEN c.cart_value > 100 AND r.nth > 1 THEN 'discount'
            WHEN c.cart_value < 30 AND r.nth = 1 THEN 'urgency'
            ELSE 'standard' END AS tier
FROM carts c JOIN ranked_sessions r USING (session_id, user_id)"""

_PENDING = _CARTS + """,
pending AS (
    SELECT c.* FROM carts c
    WHERE NOT EXISTS (SELECT 1 FROM recovery_log l
                      WHERE l.session_id = c.session_id AND l.user_id = c.user_id)
),
tiered AS (
    SELECT *, CASE WHEN cart_value IS NULL THEN 'unpriced'
                   WHEN cart_value > 100 THEN 'discount'
                   WHEN cart_value < 30 THEN 'urgency'
                   ELSE 'standard' END AS tier
    FROM pending
)"""

RECOVERY_PENDING_SQL = "WITH " + _PENDING + """
SELECT session_id, user_id, cart_value, CAST(minutes_inactive AS DOUBLE) AS minutes_inactive,
       abandoned_at
FROM pending ORDER BY cart_value DESC NULLS LAST, session_id, user_id"""

RECOVERY_ACTIONS_SQL = "WITH " + _PENDING + """,
acted AS (
    SELECT session_id, user_id, cart_value, tier,
           CASE tier WHEN 'urgency' THEN 'push' WHEN 'unpriced' THEN NULL ELSE 'email' END
               AS channel,
           CASE tier WHEN 'discount' THEN '10% discount — complete your order'
                     WHEN 'urgency' THEN 'Your cart is waiting — items selling fast!'
                     WHEN 'standard' THEN 'You left something behind' END AS message
    FROM tiered
)
SELECT *, CASE WHEN channel IS NOT NULL THEN
          '$' || rpad(printf('%.2f', cart_value), 8, ' ') || ' → ' || rpad(channel, 5, ' ')
          || '  "' || message || '"  user=' || left(user_id, 8) END AS action_line
FROM acted ORDER BY cart_value DESC NULLS LAST, session_id, user_id"""

RECOVERY_SUMMARY_SQL = "WITH " + _PENDING + """
SELECT CAST(count(*) FILTER (WHERE tier <> 'unpriced') AS BIGINT) AS total_actioned,
       CAST(count(*) FILTER (WHERE tier IN ('discount', 'standard')) AS BIGINT) AS email_count,
       CAST(count(*) FILTER (WHERE tier = 'urgency') AS BIGINT) AS push_count,
       CAST(count(*) FILTER (WHERE tier = 'discount') AS BIGINT) AS discount_count,
       CAST(count(*) FILTER (WHERE tier = 'standard') AS BIGINT) AS standard_count,
       CAST(count(*) FILTER (WHERE tier = 'urgency') AS BIGINT) AS urgency_count,
       CAST(count(*) FILTER (WHERE tier = 'unpriced') AS BIGINT) AS unpriced_count
FROM tiered"""

RECOVERY_MARKED_SQL = "WITH " + _CARTS + """
SELECT session_id, user_id, cart_value, item_count, first_add_time, last_event_time,
       CAST(minutes_inactive AS DOUBLE) AS minutes_inactive,
       EXISTS (SELECT 1 FROM recovery_log l
               WHERE l.session_id = c.session_id AND l.user_id = c.user_id) AS recovery_sent,
       abandoned_at
FROM carts c"""

CHECKOUT_DROPOFF_SQL = "WITH " + _PENDING + """
SELECT session_id, user_id, cart_value, checkout_start_count > 0 AS checkout_started,
       CASE WHEN checkout_start_count > 0 THEN 'help' ELSE tier END AS tier,
       CASE WHEN checkout_start_count > 0 THEN 'email'
            WHEN tier = 'urgency' THEN 'push' WHEN tier = 'unpriced' THEN NULL
            ELSE 'email' END AS channel
FROM tiered ORDER BY cart_value DESC NULLS LAST, session_id, user_id"""

CHANNEL_ESCALATION_SQL = """
WITH emailed AS (
    SELECT session_id, min(user_id) AS user_id, max(sent_at) AS last_email_at
    FROM recovery_log WHERE channel = 'email' GROUP BY session_id
),
opened AS (
    SELECT session_id, min(ts) AS first_open_at
    FROM engagement_events WHERE kind = 'open' AND channel = 'email' GROUP BY session_id
)
SELECT e.session_id, e.user_id, timezone('UTC', e.last_email_at) AS last_email_at,
       timezone('UTC', o.first_open_at) AS first_open_at, 'push' AS follow_up_channel
FROM emailed e JOIN opened o USING (session_id)
WHERE NOT EXISTS (SELECT 1 FROM engagement_events c
                  WHERE c.session_id = e.session_id AND c.kind = 'click')"""

RECOVERY_ENGAGEMENT_RATES_SQL = """
WITH reached AS (SELECT DISTINCT tier, channel, session_id FROM recovery_log),
flags AS (
    SELECT r.tier, r.channel, r.session_id,
           bool_or(e.kind = 'delivered') AS d, bool_or(e.kind = 'open') AS o,
           bool_or(e.kind = 'click') AS c, bool_or(e.kind = 'bounce') AS b
    FROM reached r LEFT JOIN engagement_events e
      ON e.session_id = r.session_id AND e.channel = r.channel
    GROUP BY r.tier, r.channel, r.session_id
)
SELECT tier, channel, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE d) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE o) AS BIGINT) AS opened,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS clicked,
       CAST(count(*) FILTER (WHERE b) AS BIGINT) AS bounced,
       count(*) FILTER (WHERE o) / count(*) AS open_rate,
       count(*) FILTER (WHERE c) / count(*) AS click_rate
FROM flags GROUP BY tier, channel ORDER BY tier, channel"""

RECOVERY_ATTRIBUTION_SQL = "WITH " + _SILVER + """,
msgs AS (
    SELECT DISTINCT session_id, user_id, tier, channel, run_id,
           timezone('UTC', sent_at) AS sent_at
    FROM recovery_log
),
checkouts AS (
    SELECT user_id, event_timestamp AS t FROM silver
    WHERE event_type = 'checkout_complete' AND event_timestamp IS NOT NULL
),
flagged AS (
    SELECT m.*, EXISTS (SELECT 1 FROM checkouts c
                        WHERE c.user_id = m.user_id AND c.t > m.sent_at
                          AND c.t <= m.sent_at + INTERVAL 7 DAY) AS won
    FROM msgs m
),
per_cart AS (
    SELECT tier, channel, session_id, user_id, count(*) AS n, bool_or(won) AS won
    FROM flagged GROUP BY tier, channel, session_id, user_id
)
SELECT tier, channel, CAST(sum(n) AS BIGINT) AS messages, CAST(count(*) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE won) AS BIGINT) AS won_back,
       CAST(round(CAST(count(*) FILTER (WHERE won) AS DECIMAL(20,0)) * 100 / count(*), 2)
            AS DOUBLE) AS win_rate
FROM per_cart GROUP BY tier, channel ORDER BY tier, channel"""

CATEGORY_ABANDONMENT_SQL = "WITH " + _CARTS + """,
adds AS (
    SELECT session_id, user_id, category, sum(amount) AS v FROM silver
    WHERE event_type = 'add_to_cart' GROUP BY session_id, user_id, category
)
SELECT a.category, CAST(count(*) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE s.add_count > 0 AND s.checkout_count = 0) AS BIGINT)
           AS abandoned_carts,
       CAST(round(CAST(count(*) FILTER (WHERE s.add_count > 0 AND s.checkout_count = 0)
                       AS DECIMAL(20,0)) * 100 / count(*), 2) AS DOUBLE) AS abandonment_rate,
       CAST(coalesce(round(sum(a.v) FILTER (WHERE s.add_count > 0 AND s.checkout_count = 0), 2),
                     0) AS DOUBLE) AS value_left
FROM adds a JOIN sess s USING (session_id, user_id)
GROUP BY a.category"""

LEDGER_MERGED_SQL = """
WITH sends AS (
    SELECT DISTINCT 'daily' AS source, * FROM recovery_log
    UNION ALL SELECT DISTINCT 'stream' AS source, * FROM stream_recovery_log
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id
                                 ORDER BY sent_at, source, run_id, user_id NULLS LAST) AS n
    FROM sends
)
SELECT s.source, s.run_id, s.session_id, s.user_id, s.cart_value, s.tier, s.channel, s.message,
       timezone('UTC', s.sent_at) AS sent_at, CAST(s.n AS BIGINT) AS send_number,
       timezone('UTC', p.sent_at) AS previous_sent_at,
       EXISTS (SELECT 1 FROM numbered o WHERE o.session_id = s.session_id AND o.n < s.n
                                          AND o.source <> s.source) AS other_source_before
FROM numbered s LEFT JOIN numbered p ON p.session_id = s.session_id AND p.n = s.n - 1"""

LEDGER_DUPLICATES_REPORT_SQL = """
WITH per_cart AS (
    SELECT run_id, session_id, user_id, count(*) AS n FROM recovery_log
    GROUP BY run_id, session_id, user_id
),
firsts AS (
    SELECT session_id, user_id, min(run_id) AS first_run FROM per_cart
    GROUP BY session_id, user_id
)
SELECT p.run_id, CAST(sum(p.n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS carts,
       CAST(sum(p.n) - count(*) AS BIGINT) AS copies,
       CAST(count(*) FILTER (WHERE p.run_id > f.first_run) AS BIGINT) AS resent_carts
FROM per_cart p JOIN firsts f
  ON p.session_id = f.session_id AND p.user_id IS NOT DISTINCT FROM f.user_id
GROUP BY p.run_id ORDER BY p.run_id"""

CONTACT_SUPPRESSION_SQL = "WITH actions AS (" + RECOVERY_ACTIONS_SQL + """),
stops AS (
    SELECT DISTINCT callback_id, session_id, channel, user_id, kind, ts
    FROM engagement_events WHERE kind IN ('unsubscribe', 'bounce')
),
known AS (
    SELECT user_id, channel, kind, ts FROM stops WHERE user_id IS NOT NULL
    UNION ALL
    SELECT r.user_id, s.channel, s.kind, s.ts FROM stops s JOIN recovery_log r USING (session_id, channel)
    WHERE s.user_id IS NULL AND r.user_id IS NOT NULL
),
held AS (
    SELECT user_id, channel, bool_or(kind = 'unsubscribe') AS gone,
           min(ts) FILTER (WHERE kind = 'unsubscribe') AS gone_at, min(ts) AS bounced_at
    FROM known GROUP BY user_id, channel
)
SELECT user_id, channel, CASE WHEN gone THEN 'unsubscribe' ELSE 'bounce' END AS reason,
       timezone('UTC', CASE WHEN gone THEN gone_at ELSE bounced_at END) AS since,
       (SELECT count(*) FROM actions a WHERE a.user_id = h.user_id AND a.channel = h.channel) AS pending_carts
FROM held h"""

PRICE_DROP_OFFERS_SQL = "WITH " + _CARTS + """,
priced AS (
    SELECT * FROM silver
    WHERE product_id IS NOT NULL AND t_us IS NOT NULL AND price > 0 AND isfinite(price)
),
items AS (
    SELECT session_id, user_id, product_id, arg_max(price, t_us) AS cart_price
    FROM priced WHERE event_type = 'add_to_cart' GROUP BY session_id, user_id, product_id
),
prices AS (
    SELECT product_id, min(price) AS current_price FROM priced p
    WHERE t_us = (SELECT max(t_us) FROM priced l WHERE l.product_id = p.product_id) GROUP BY product_id
)
SELECT session_id, user_id, product_id, cart_price, current_price,
       CAST(round(CAST(cart_price AS DECIMAL(27,8)) - CAST(current_price AS DECIMAL(27,8)), 2) AS DOUBLE) AS saving
FROM items JOIN prices USING (product_id) SEMI JOIN carts USING (session_id, user_id)
WHERE current_price < cart_price"""

DISPATCH_LATENCY_SQL = "WITH " + _SILVER + """,
delays AS (
    SELECT run_id, epoch_us(sent_at) - (SELECT max(t_us) FROM silver e WHERE e.session_id = s.session_id
                                        AND e.t_us <= epoch_us(s.sent_at)) AS delay
    FROM (SELECT DISTINCT * FROM stream_recovery_log) s
)
SELECT run_id, count(*) AS sends, count(*) FILTER (WHERE delay IS NULL) AS unmatched_sends,
       quantile_disc(delay, 0.5) / 1000000 AS median_seconds, quantile_disc(delay, 0.95) / 1000000 AS p95_seconds,
       max(delay) / 1000000 AS max_seconds
FROM delays GROUP BY run_id"""

ABANDONMENT_ALERTS_SQL = "WITH hours AS (" + HOURLY_STATS_BY_TIMESTAMP_SQL + """),
expected AS (
    SELECT h.hour_start, h.total_sessions, h.abandoned_sessions,
           sum(b.abandoned_sessions) / sum(b.total_sessions) * 100 AS expected_rate
    FROM hours h LEFT JOIN hours b
      ON b.hour_start IN (SELECT h.hour_start - to_days(CAST(k AS INTEGER)) FROM range(1, 8) r(k))
    WHERE h.hour_start IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(abandoned_sessions - total_sessions * expected_rate / 100
                   > 3 * sqrt(total_sessions * expected_rate / 100 * (1 - expected_rate / 100)), false) AS alert
FROM expected"""

PAYLOAD_DRIFT_SQL = "WITH " + _PARSED + """,
objects AS (
    SELECT *, try_cast(raw_event AS JSON) AS j FROM typed
    WHERE json_type(try_cast(raw_event AS JSON)) = 'OBJECT'
),
fields AS (SELECT *, unnest(json_keys(j)) AS field FROM objects),
kinds AS (
    SELECT *, CASE json_type(j, '$."' || field || '"')
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
           CASE field WHEN 'user_id' THEN user_id IS NULL WHEN 'session_id' THEN session_id IS NULL
                      WHEN 'product_id' THEN product_id IS NULL WHEN 'product_name' THEN product_name IS NULL
                      WHEN 'category' THEN category IS NULL WHEN 'price' THEN price IS NULL
                      WHEN 'quantity' THEN quantity IS NULL WHEN 'event_type' THEN event_type IS NULL
                      WHEN 'timestamp' THEN event_timestamp IS NULL ELSE true END AS lost
    FROM fields
)
SELECT field, json_type,
       field IN ('user_id', 'session_id', 'product_id', 'product_name', 'category', 'price', 'quantity',
                 'event_type', 'timestamp') AS declared,
       count(*) AS records, count(*) FILTER (WHERE lost AND json_type <> 'null') AS lost_records,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM kinds GROUP BY field, json_type"""

DEVICE_FUNNEL_SQL = "WITH " + _PARSED + """,
records AS (
    SELECT session_id, event_type, CASE WHEN json_type(try_cast(raw_event AS JSON)->'device') = 'VARCHAR'
                                        THEN try_cast(raw_event AS JSON)->>'device' END AS device
    FROM typed WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND event_type IS NOT NULL
),
devices AS (SELECT DISTINCT session_id, device FROM records WHERE device IS NOT NULL),
steps AS (
    SELECT session_id, bool_or(event_type = 'add_to_cart') AS a, bool_or(event_type = 'cart_view') AS v,
           bool_or(event_type = 'checkout_start') AS s, bool_or(event_type = 'checkout_complete') AS c
    FROM records GROUP BY session_id
)
SELECT device, count(*) AS sessions, count(*) FILTER (WHERE a) AS added, count(*) FILTER (WHERE v) AS cart_viewed,
       count(*) FILTER (WHERE s) AS checkout_started, count(*) FILTER (WHERE c) AS completed
FROM steps LEFT JOIN devices USING (session_id) GROUP BY device"""

LANDING_GAPS_SQL = """
WITH places AS (SELECT DISTINCT "partition", "offset" AS o FROM cart_messages),
steps AS (SELECT *, lead(o) OVER (PARTITION BY "partition" ORDER BY o) - o - 1 AS missing FROM places)
SELECT "partition", min(o) AS first_offset, max(o) AS last_offset, count(*) AS records,
       CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing_offsets, count(*) FILTER (WHERE missing > 0) AS gaps,
       coalesce(max(missing), 0) AS longest_gap
FROM steps GROUP BY "partition\""""

# Query name -> reference SQL, for the queries whose result SQL can state.
BY_QUERY = {
    "ledger_merged": LEDGER_MERGED_SQL,
    "events_parsed": EVENTS_PARSED_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "rejected_messages": REJECTED_MESSAGES_SQL,
    "raw_sample": RAW_SAMPLE_SQL,
    "late_event_report": LATE_EVENT_REPORT_SQL,
    "session_rollup": SESSION_ROLLUP_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "abandoned_carts_gated": ABANDONED_CARTS_GATED_SQL,
    "abandoned_carts_adds": ABANDONED_CARTS_ADDS_SQL,
    "idle_carts": IDLE_CARTS_SQL,
    "top_carts": TOP_CARTS_SQL,
    "hourly_stats": HOURLY_STATS_SQL,
    "hourly_report": HOURLY_REPORT_SQL,
    "hourly_stats_by_timestamp": HOURLY_STATS_BY_TIMESTAMP_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "funnel_counts": FUNNEL_COUNTS_SQL,
    "busiest_sessions": BUSIEST_SESSIONS_SQL,
    "shopper_summary": SHOPPER_SUMMARY_SQL,
    "gap_sessions": GAP_SESSIONS_SQL,
    "returning_offers": RETURNING_OFFERS_SQL,
    "recovery_pending": RECOVERY_PENDING_SQL,
    "recovery_actions": RECOVERY_ACTIONS_SQL,
    "recovery_summary": RECOVERY_SUMMARY_SQL,
    "recovery_marked": RECOVERY_MARKED_SQL,
    "checkout_dropoff": CHECKOUT_DROPOFF_SQL,
    "channel_escalation": CHANNEL_ESCALATION_SQL,
    "recovery_engagement_rates": RECOVERY_ENGAGEMENT_RATES_SQL,
    "recovery_attribution": RECOVERY_ATTRIBUTION_SQL,
    "category_abandonment": CATEGORY_ABANDONMENT_SQL,
    "ledger_duplicates_report": LEDGER_DUPLICATES_REPORT_SQL,
    "contact_suppression": CONTACT_SUPPRESSION_SQL,
    "price_drop_offers": PRICE_DROP_OFFERS_SQL,
}
