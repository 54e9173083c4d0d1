"""DuckDB statements of clickstream query results, over views named like the tables.

They restate what the queries return with plain SQL (JSON typed by its token kind, strict
ISO-8601 times, exact decimal money) and serve as independent checks of the Spark plans.
Timestamps are returned as UTC wall-clock values.
"""

# Payloads parsed under the fixed event schema, one row per message row.
PARSED_EVENTS = r"""
m AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw_event FROM event_messages),
o AS (
  SELECT *, CASE WHEN json_valid(raw_event) AND json_type(raw_event) = 'OBJECT' THEN raw_event END AS j
  FROM m),
f AS (
  SELECT topic, "partition", "offset", "timestamp", raw_event,
    CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j->>'$.event_id'
         WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.event_id')::VARCHAR END AS event_id,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.user_id' AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.session_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.session_id' AS INTEGER) END AS session_id,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN j->>'$.event_time'
         WHEN json_type(j, '$.event_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.event_time')::VARCHAR END AS event_time,
    CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN j->>'$.event_type'
         WHEN json_type(j, '$.event_type') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.event_type')::VARCHAR END AS event_type,
    CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN j->>'$.product_id'
         WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract(j, '$.product_id')::VARCHAR END AS product_id,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(j->>'$.amount' AS DOUBLE) END AS amount
  FROM o),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                                            THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ))
    END AS event_ts
  FROM f),
checked AS (
  SELECT *, CAST(event_ts AS DATE) AS event_date,
    coalesce(event_id IS NOT NULL AND user_id IS NOT NULL AND amount >= 0 AND NOT isnan(amount)
             AND NOT isinf(amount) AND event_type IN ('view', 'add_to_cart', 'purchase')
             AND event_ts IS NOT NULL, false) AS is_valid
  FROM parsed),
silver AS (
  SELECT event_id, any_value(user_id) AS user_id, any_value(session_id) AS session_id,
         event_ts AS event_time, any_value(event_type) AS event_type, any_value(product_id) AS product_id,
         any_value(amount) AS amount, any_value(event_date) AS event_date
  FROM checked WHERE is_valid GROUP BY event_id, event_ts)
"""

DAILY_REVENUE = "WITH " + PARSED_EVENTS + r"""
SELECT event_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM silver WHERE event_type = 'purchase' GROUP BY event_date
"""

PRODUCT_METRICS = "WITH " + PARSED_EVENTS + r"""
SELECT product_id, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM silver GROUP BY product_id
"""

PURCHASE_REVENUE_BY_PRODUCT = "WITH " + PARSED_EVENTS + r"""
SELECT product_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM silver WHERE event_type = 'purchase' GROUP BY product_id
"""

USER_PURCHASE_SPEND = "WITH " + PARSED_EVENTS + r"""
SELECT user_id, CAST(count(*) AS BIGINT) AS purchases,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS spend,
       min(event_time) AS first_purchase, max(event_time) AS last_purchase
FROM silver WHERE event_type = 'purchase' GROUP BY user_id
"""

USER_SESSIONS_EXACT = "WITH " + PARSED_EVENTS + r"""
SELECT user_id, CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total_spend
FROM silver GROUP BY user_id
"""

DAILY_ACTIVE_USERS = "WITH " + PARSED_EVENTS + r"""
SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers
FROM silver GROUP BY event_date
"""

EVENT_ROW_ACCOUNTING = "WITH " + PARSED_EVENTS + r""",
msgs AS (SELECT DISTINCT topic, "partition", "offset", is_valid, event_id, event_ts FROM checked),
counts AS (
  SELECT (SELECT count(*) FROM event_messages) AS input_rows,
         count(*) AS distinct_messages,
         count(*) FILTER (WHERE is_valid) AS valid_messages,
         (SELECT count(*) FROM silver) AS silver_rows,
         count(*) FILTER (WHERE NOT is_valid) AS rejected
  FROM msgs)
SELECT CAST(input_rows AS BIGINT) AS input_rows, CAST(distinct_messages AS BIGINT) AS distinct_messages,
       CAST(input_rows - distinct_messages AS BIGINT) AS replayed_rows,
       CAST(valid_messages AS BIGINT) AS valid_messages, CAST(silver_rows AS BIGINT) AS silver_rows,
       CAST(valid_messages - silver_rows AS BIGINT) AS duplicates, CAST(0 AS BIGINT) AS late,
       CAST(rejected AS BIGINT) AS rejected
FROM counts
"""

EVENT_TYPE_DAILY_MIX = "WITH " + PARSED_EVENTS + r""",
msgs AS (SELECT DISTINCT topic, "partition", "offset", event_date, event_type FROM checked)
SELECT event_date, event_type, CAST(count(*) AS BIGINT) AS messages FROM msgs GROUP BY event_date, event_type
"""

REUSED_EVENT_IDS = "WITH " + PARSED_EVENTS + r""",
msgs AS (SELECT DISTINCT topic, "partition", "offset", event_id, event_ts FROM checked WHERE event_id IS NOT NULL)
SELECT event_id, CAST(count(DISTINCT event_ts) AS BIGINT) AS times, CAST(count(*) AS BIGINT) AS messages,
       min(event_ts) AS first_time, max(event_ts) AS last_time
FROM msgs GROUP BY event_id HAVING count(DISTINCT event_ts) >= 2
"""

TOP_USERS_BY_EVENTS = "WITH " + PARSED_EVENTS + r""",
per_user AS (SELECT user_id, count(*) AS events FROM silver GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(events AS BIGINT) AS events, events / (SELECT count(*) FROM silver) AS share
FROM per_user ORDER BY events DESC, user_id LIMIT 100
"""

SESSION_SUMMARY = "WITH " + PARSED_EVENTS + r"""
SELECT user_id, session_id, CAST(count(*) AS BIGINT) AS events,
       min(event_time) AS first_event, max(event_time) AS last_event,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1000000.0 AS duration_seconds,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(round(coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE event_type = 'purchase'), 0), 2)
            AS DOUBLE) AS purchase_amount
FROM silver WHERE session_id IS NOT NULL GROUP BY user_id, session_id
"""

PRODUCT_CONVERSION_FUNNEL = "WITH " + PARSED_EVENTS + r""",
funnel AS (
  SELECT product_id,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS carters,
         count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
  FROM silver WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT product_id, CAST(viewers AS BIGINT) AS viewers, CAST(carters AS BIGINT) AS carters,
       CAST(buyers AS BIGINT) AS buyers,
       CASE WHEN viewers > 0 THEN carters / viewers END AS view_to_cart,
       CASE WHEN carters > 0 THEN buyers / carters END AS cart_to_purchase
FROM funnel
"""

DAILY_TOP_PRODUCTS = "WITH " + PARSED_EVENTS + r""",
per_product AS (
  SELECT event_date, product_id, sum(CAST(amount AS DECIMAL(38, 6))) AS exact, count(*) AS purchases
  FROM silver WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY event_date, product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY exact DESC, product_id) AS rank
  FROM per_product)
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, CAST(round(exact, 2) AS DOUBLE) AS revenue,
       CAST(purchases AS BIGINT) AS purchases
FROM ranked WHERE rank <= 10
"""

EVENT_RULE_FAILURE_SUMMARY = "WITH " + PARSED_EVENTS + r""",
rejected AS (
  SELECT DISTINCT topic, "partition", "offset", event_date,
    list_filter([
      CASE WHEN event_id IS NULL THEN 'event_id_present' END,
      CASE WHEN user_id IS NULL THEN 'user_id_present' END,
      CASE WHEN NOT coalesce(amount >= 0 AND NOT isnan(amount) AND NOT isinf(amount), false)
           THEN 'amount_non_negative' END,
      CASE WHEN NOT coalesce(event_type IN ('view', 'add_to_cart', 'purchase'), false)
           THEN 'event_type_allowed' END,
      CASE WHEN event_ts IS NULL THEN 'event_time_valid' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM checked WHERE NOT is_valid)
SELECT event_date, rule, CAST(count(*) AS BIGINT) AS rejected
FROM (SELECT event_date, unnest(failed_rules) AS rule FROM rejected) GROUP BY event_date, rule
"""

# Valid messages before deduplication, one per coordinate, with the frontier each meets.
FRONTIER = r""",
valid_msgs AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrived, event_id,
         event_ts AS event_time, event_date
  FROM checked WHERE is_valid),
framed AS (
  SELECT *, max(event_time) OVER (ORDER BY arrived, "partition", "offset", topic
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
  FROM valid_msgs),
lateness AS (
  SELECT *, (epoch_us(frontier) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds FROM framed)
"""

LATE_EVENT_AUDIT = "WITH " + PARSED_EVENTS + FRONTIER + r"""
SELECT topic, "partition", "offset", event_id, event_time, arrived, frontier, lateness_seconds
FROM lateness WHERE lateness_seconds >= 120
"""

LATE_EVENT_DAILY_RATE = "WITH " + PARSED_EVENTS + FRONTIER + r"""
SELECT event_date, CAST(count(*) AS BIGINT) AS valid_messages,
       CAST(count(*) FILTER (WHERE lateness_seconds >= 120) AS BIGINT) AS late_messages,
       count(*) FILTER (WHERE lateness_seconds >= 120) / count(*) AS late_share,
       max(lateness_seconds) FILTER (WHERE lateness_seconds >= 120) AS max_lateness_seconds
FROM lateness GROUP BY event_date
"""

EVENT_DEDUP = "WITH " + PARSED_EVENTS + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, event_ts
                               ORDER BY "timestamp", "partition", "offset") AS arrival
  FROM checked)
SELECT event_id, event_ts, user_id, session_id, event_type, product_id, amount, event_date,
       topic, "partition", "offset"
FROM ranked WHERE arrival = 1
"""

SILVER_EVENTS = "WITH " + PARSED_EVENTS + r"""
SELECT event_id, user_id, session_id, event_time, event_type, product_id, amount, event_date FROM silver
"""

EVENT_QUARANTINE = "WITH " + PARSED_EVENTS + r"""
SELECT DISTINCT topic, "partition", "offset", raw_event, event_id, user_id, session_id, event_ts AS event_time,
  event_type, product_id, amount, event_date,
  list_filter([
    CASE WHEN event_id IS NULL THEN 'event_id_present' END,
    CASE WHEN user_id IS NULL THEN 'user_id_present' END,
    CASE WHEN NOT coalesce(amount >= 0 AND NOT isnan(amount) AND NOT isinf(amount), false)
         THEN 'amount_non_negative' END,
    CASE WHEN NOT coalesce(event_type IN ('view', 'add_to_cart', 'purchase'), false) THEN 'event_type_allowed' END,
    CASE WHEN event_ts IS NULL THEN 'event_time_valid' END], lambda x: x IS NOT NULL) AS failed_rules
FROM checked WHERE NOT is_valid
"""

# Every parsed row with its instant and date (the legacy filters' input).
_LEGACY_ROWS = r"""
SELECT topic, "partition", "offset", event_id, user_id, session_id, event_ts AS event_time, event_type,
       product_id, amount, event_date
FROM checked
"""

LEGACY_VALID_EVENTS = "WITH " + PARSED_EVENTS + _LEGACY_ROWS + r"""
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND (amount >= 0 OR isnan(amount))
  AND event_type IN ('view', 'add_to_cart', 'purchase')
"""

LEGACY_INVALID_EVENTS = "WITH " + PARSED_EVENTS + _LEGACY_ROWS + r"""
WHERE event_id IS NULL OR user_id IS NULL OR (amount < 0 AND NOT isnan(amount))
   OR (event_type IS NOT NULL AND event_type NOT IN ('view', 'add_to_cart', 'purchase'))
"""

UNROUTED_EVENTS = "WITH " + PARSED_EVENTS + _LEGACY_ROWS + r"""
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND NOT coalesce(amount < 0 AND NOT isnan(amount), false)
  AND (event_type IS NULL OR event_type IN ('view', 'add_to_cart', 'purchase'))
  AND (amount IS NULL OR event_type IS NULL)
"""

EVENT_PAYLOAD_PARSE = "WITH " + PARSED_EVENTS + r"""
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", raw_event, event_id, user_id,
       session_id, event_time, event_type, product_id, amount
FROM parsed
"""

EVENT_TIME_NORMALIZATION = "WITH " + PARSED_EVENTS + r"""
SELECT topic, "partition", "offset", event_id, event_time, event_ts, CAST(event_ts AS DATE) AS event_date FROM parsed
"""

HOURLY_EVENT_COUNTS = "WITH " + PARSED_EVENTS + r"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, event_type,
       CAST(count(*) AS BIGINT) AS events, CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS amount
FROM silver GROUP BY ALL
"""

EVENT_BRONZE = r"""
SELECT decode(value) AS raw_event, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM event_messages
"""

BRONZE_USER_PEEK = r"""
SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN
         CASE WHEN json_type(decode(value), '$.user_id') = 'VARCHAR' THEN decode(value)->>'$.user_id'
              WHEN json_type(decode(value), '$.user_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract(decode(value), '$.user_id')::VARCHAR END END AS user_id,
       "partition", "offset"
FROM event_messages
"""

DAILY_SESSION_CONVERSION = "WITH " + PARSED_EVENTS + r""",
per_session AS (
  SELECT event_date, user_id, session_id, bool_or(event_type = 'purchase') AS bought
  FROM silver WHERE session_id IS NOT NULL GROUP BY event_date, user_id, session_id)
SELECT event_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS converting_sessions,
       count(*) FILTER (WHERE bought) / count(*) AS conversion_rate
FROM per_session GROUP BY event_date
"""

ABANDONED_CARTS = "WITH " + PARSED_EVENTS + r""",
bought AS (
  SELECT user_id, product_id, max(event_time) AS at FROM silver WHERE event_type = 'purchase' GROUP BY ALL)
SELECT s.user_id, s.product_id, count(*) AS adds, min(s.event_time) AS first_added, max(s.event_time) AS last_added,
       (max({'t': s.event_time, 'a': s.amount})).a AS amount
FROM silver s LEFT JOIN bought b ON s.user_id = b.user_id AND s.product_id = b.product_id
WHERE s.event_type = 'add_to_cart' AND s.product_id IS NOT NULL AND (b.at IS NULL OR s.event_time > b.at)
GROUP BY s.user_id, s.product_id
"""

USER_RETENTION_COHORTS = "WITH " + PARSED_EVENTS + r""",
firsts AS (SELECT user_id, min(event_date) AS cohort_date FROM silver GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM firsts GROUP BY cohort_date)
SELECT f.cohort_date, CAST(s.event_date - f.cohort_date AS INTEGER) AS days_since, any_value(z.cohort_users) AS cohort_users,
       count(DISTINCT s.user_id) AS active_users, count(DISTINCT s.user_id) / any_value(z.cohort_users) AS retention
FROM silver s JOIN firsts f ON s.user_id = f.user_id JOIN sizes z ON f.cohort_date = z.cohort_date
GROUP BY f.cohort_date, days_since
"""
