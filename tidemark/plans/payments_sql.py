"""DuckDB statements of payment query results, over views named like the tables."""

SILVER_PAYMENTS = r"""
pm AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw_value FROM payment_messages),
po AS (
  SELECT *, CASE WHEN json_valid(raw_value) AND json_type(raw_value) = 'OBJECT' THEN raw_value END AS j FROM pm),
pp AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.payment_id') = 'VARCHAR' THEN j->>'$.payment_id'
         WHEN json_type(j, '$.payment_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.payment_id')::VARCHAR END AS payment_id,
    CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.user_id' AS INTEGER) END AS user_id,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.amount' AS DOUBLE) END AS amount,
    CASE WHEN json_type(j, '$.payment_method') = 'VARCHAR' THEN j->>'$.payment_method'
         WHEN json_type(j, '$.payment_method') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.payment_method')::VARCHAR END AS payment_method,
    CASE WHEN json_type(j, '$.payment_status') = 'VARCHAR' THEN j->>'$.payment_status'
         WHEN json_type(j, '$.payment_status') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.payment_status')::VARCHAR END AS payment_status
  FROM po),
pv AS (
  SELECT *, coalesce(payment_id IS NOT NULL AND user_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)
                     AND NOT isinf(amount) AND payment_method IN ('credit_card', 'upi', 'net_banking', 'wallet')
                     AND payment_status IN ('SUCCESS', 'FAILED'), false) AS is_valid
  FROM pp),
psilver AS (
  SELECT payment_id, user_id, amount, payment_method, payment_status,
         timezone('UTC', "timestamp") AS paid_at, CAST(timezone('UTC', "timestamp") AS DATE) AS payment_date
  FROM (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY "timestamp", "partition", "offset") AS arrival
        FROM pv WHERE is_valid)
  WHERE arrival = 1)
"""

PAYMENT_SILVER = "WITH " + SILVER_PAYMENTS + "SELECT * FROM psilver"

PAYMENT_METHOD_SUMMARY = "WITH " + SILVER_PAYMENTS + r"""
SELECT payment_date, payment_method, payment_status, CAST(count(*) AS BIGINT) AS payments,
       CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 2) AS DOUBLE) AS amount
FROM psilver GROUP BY payment_date, payment_method, payment_status
"""

USER_PAYMENT_TOTALS = "WITH " + SILVER_PAYMENTS + r""",
totals AS (
  SELECT user_id, count(*) FILTER (WHERE payment_status = 'SUCCESS') AS succeeded,
         count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
         coalesce(sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE payment_status = 'SUCCESS'), 0) AS paid
  FROM psilver GROUP BY user_id)
SELECT user_id, CAST(succeeded AS BIGINT) AS succeeded, CAST(failed AS BIGINT) AS failed,
       CAST(round(paid, 2) AS DOUBLE) AS paid, failed / (succeeded + failed) AS failure_rate
FROM totals
"""

PAYMENT_BRONZE = r"""
SELECT decode(value) AS raw_event, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM payment_messages
"""

PAYMENT_QUARANTINE = "WITH " + SILVER_PAYMENTS + r"""
SELECT DISTINCT pv.topic, pv."partition", pv."offset", pm.raw_value, payment_id, user_id, amount, payment_method,
  payment_status,
  list_filter([
    CASE WHEN payment_id IS NULL THEN 'payment_id_present' END,
    CASE WHEN user_id IS NULL THEN 'user_id_present' END,
    CASE WHEN NOT coalesce(amount > 0 AND NOT isnan(amount) AND NOT isinf(amount), false) THEN 'amount_positive' END,
    CASE WHEN NOT coalesce(payment_method IN ('credit_card', 'upi', 'net_banking', 'wallet'), false)
         THEN 'method_allowed' END,
    CASE WHEN NOT coalesce(payment_status IN ('SUCCESS', 'FAILED'), false) THEN 'status_allowed' END],
    lambda x: x IS NOT NULL) AS failed_rules
FROM pv JOIN pm USING (topic, "partition", "offset", "timestamp")
WHERE NOT is_valid
"""


def _user_activity() -> str:
    from tidemark.plans.clickstream_sql import PARSED_EVENTS

    return "WITH " + PARSED_EVENTS + "," + SILVER_PAYMENTS + r""",
activity AS (
  SELECT user_id, count(*) AS events,
         sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE event_type = 'purchase') AS bought
  FROM silver GROUP BY user_id),
paid AS (
  SELECT user_id, count(*) AS payments,
         sum(CAST(amount AS DECIMAL(38, 6))) FILTER (WHERE payment_status = 'SUCCESS') AS paid
  FROM psilver GROUP BY user_id)
SELECT coalesce(a.user_id, p.user_id) AS user_id, CAST(coalesce(events, 0) AS BIGINT) AS events,
       CAST(round(coalesce(bought, 0), 2) AS DOUBLE) AS purchase_amount,
       CAST(coalesce(payments, 0) AS BIGINT) AS payments, CAST(round(coalesce(p.paid, 0), 2) AS DOUBLE) AS paid
FROM activity a FULL OUTER JOIN paid p ON a.user_id = p.user_id
"""


USER_ACTIVITY_WITH_PAYMENTS = _user_activity()
