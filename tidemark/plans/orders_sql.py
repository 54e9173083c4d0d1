"""DuckDB statements of product-master profile results, over views named like the tables."""

MASTER_KEY_PROFILE = r"""
SELECT product_id, CAST(count(*) AS BIGINT) AS "rows",
       regexp_full_match(product_id, 'P[0-9]{3}') AS well_formed,
       CAST(count(DISTINCT {'n': product_name, 'c': category, 'p': list_price, 'a': is_active,
                            'u': updated_at}) AS BIGINT) AS distinct_versions
FROM product_master GROUP BY product_id
HAVING count(*) > 1 OR NOT regexp_full_match(product_id, 'P[0-9]{3}')
"""

# Order payloads as text fields, converted without failing, with the routing rules.
ROUTED_ORDERS = r"""
m AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw_value FROM order_messages),
o AS (
  SELECT *, CASE WHEN json_valid(raw_value) AND json_type(raw_value) = 'OBJECT' THEN raw_value END AS j FROM m),
t AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN j->>'$.order_id'
         WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.order_id')::VARCHAR END AS order_id,
    CASE WHEN json_type(j, '$.cust_id') = 'VARCHAR' THEN j->>'$.cust_id'
         WHEN json_type(j, '$.cust_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.cust_id')::VARCHAR END AS cust_id,
    CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN j->>'$.region'
         WHEN json_type(j, '$.region') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.region')::VARCHAR END AS region,
    CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN j->>'$.product_id'
         WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.product_id')::VARCHAR END AS product_id,
    CASE WHEN json_type(j, '$.quantity') = 'VARCHAR' THEN j->>'$.quantity'
         WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.quantity')::VARCHAR END AS quantity,
    CASE WHEN json_type(j, '$.amount') = 'VARCHAR' THEN j->>'$.amount'
         WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.amount')::VARCHAR END AS amount
  FROM o),
c AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(order_id) AS INTEGER) END AS order_num,
    CASE WHEN regexp_full_match(cust_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(cust_id) AS INTEGER) END AS customer_id,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS quantity_num,
    CASE WHEN regexp_full_match(amount, ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity) *')
         THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount_num,
    EXISTS (SELECT 1 FROM product_master pm WHERE pm.product_id = t.product_id) AS product_known
  FROM t),
routed AS (
  SELECT *, coalesce(order_num IS NOT NULL AND customer_id IS NOT NULL
                     AND region IN ('US', 'UK', 'IN', 'AU', 'CA')
                     AND regexp_full_match(product_id, 'P[0-9]{3}') AND product_known
                     AND quantity_num > 0 AND amount_num > 0 AND NOT isnan(amount_num)
                     AND NOT isinf(amount_num), false) AS is_valid
  FROM c),
valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_num ORDER BY "timestamp", "partition", "offset") AS arrival
    FROM routed WHERE is_valid) WHERE arrival = 1)
"""

ORDER_ROUTING_VALID = "WITH " + ROUTED_ORDERS + r"""
SELECT order_num AS order_id, customer_id, region, product_id, quantity_num AS quantity, amount_num AS amount,
       topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM valid
"""

ORDER_ROW_ACCOUNTING = "WITH " + ROUTED_ORDERS + r""",
msgs AS (SELECT DISTINCT topic, "partition", "offset", is_valid FROM routed),
counts AS (
  SELECT (SELECT count(*) FROM order_messages) AS input_rows, count(*) AS distinct_messages,
         count(*) FILTER (WHERE is_valid) AS passing_messages, (SELECT count(*) FROM valid) AS valid_orders,
         count(*) FILTER (WHERE NOT is_valid) AS rejected
  FROM msgs)
SELECT CAST(input_rows AS BIGINT) AS input_rows, CAST(distinct_messages AS BIGINT) AS distinct_messages,
       CAST(passing_messages AS BIGINT) AS passing_messages, CAST(valid_orders AS BIGINT) AS valid_orders,
       CAST(passing_messages - valid_orders AS BIGINT) AS duplicates, CAST(rejected AS BIGINT) AS rejected
FROM counts
"""

REGION_ORDER_REVENUE = "WITH " + ROUTED_ORDERS + r"""
SELECT region, CAST(timezone('UTC', "timestamp") AS DATE) AS order_date, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(quantity_num) AS BIGINT) AS units,
       CAST(round(sum(CAST(amount_num AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM valid GROUP BY region, order_date
"""

CUSTOMER_ORDER_SUMMARY = "WITH " + ROUTED_ORDERS + r"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity_num) AS BIGINT) AS units,
       CAST(round(sum(CAST(amount_num AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue,
       timezone('UTC', min("timestamp")) AS first_order, timezone('UTC', max("timestamp")) AS last_order,
       CAST(count(DISTINCT region) AS BIGINT) AS regions
FROM valid GROUP BY customer_id
"""

ORDER_CHANGES = "WITH " + ROUTED_ORDERS + r""",
passing AS (SELECT DISTINCT * EXCLUDE (product_known, is_valid) FROM routed WHERE is_valid),
versions AS (
  SELECT order_num,
         count(DISTINCT {'c': customer_id, 'r': region, 'p': product_id, 'q': quantity_num, 'a': amount_num}) AS versions,
         arg_min({'a': amount_num, 'q': quantity_num}, {'t': "timestamp", 'p': "partition", 'o': "offset"}) AS f,
         arg_max({'a': amount_num, 'q': quantity_num}, {'t': "timestamp", 'p': "partition", 'o': "offset"}) AS l
  FROM passing GROUP BY order_num)
SELECT order_num AS order_id, CAST(versions AS BIGINT) AS versions, f.a AS first_amount, l.a AS last_amount,
       f.q AS first_quantity, l.q AS last_quantity
FROM versions WHERE versions >= 2
"""

ORDER_CURRENT_STATE = "WITH " + ROUTED_ORDERS + r""",
passing AS (SELECT DISTINCT * EXCLUDE (product_known, is_valid) FROM routed WHERE is_valid),
state AS (
  SELECT order_num,
         arg_max({'c': customer_id, 'r': region, 'p': product_id, 'q': quantity_num, 'a': amount_num},
                 {'t': "timestamp", 'p': "partition", 'o': "offset"}) AS s,
         min("timestamp") AS first_seen, max("timestamp") AS last_updated, count(*) AS messages
  FROM passing GROUP BY order_num)
SELECT order_num AS order_id, s.c AS customer_id, s.r AS region, s.p AS product_id, s.q AS quantity,
       s.a AS amount, timezone('UTC', first_seen) AS first_seen, timezone('UTC', last_updated) AS last_updated,
       CAST(messages AS BIGINT) AS messages
FROM state
"""

# The legacy valid-order filter over all rows (repeats kept), with conversions.
LEGACY_VALID_ROWS = r""",
legacy AS (
  SELECT * FROM c
  WHERE order_id IS NOT NULL AND cust_id IS NOT NULL AND region IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND amount IS NOT NULL AND product_id <> ''
    AND amount_num > 0 AND quantity_num > 0
    AND regexp_full_match(product_id, 'P[0-9]{3}\n?') AND region IN ('US', 'UK', 'IN', 'AU', 'CA'))
"""

LEGACY_VALID_ORDERS = "WITH " + ROUTED_ORDERS + LEGACY_VALID_ROWS + r"""
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", order_num AS order_id,
       customer_id, region, product_id, quantity_num AS quantity, amount_num AS amount
FROM legacy
"""

KNOWN_PRODUCT_ORDERS = "WITH " + ROUTED_ORDERS + LEGACY_VALID_ROWS + r"""
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", order_num AS order_id,
       customer_id, region, product_id, quantity_num AS quantity, amount_num AS amount
FROM legacy WHERE product_known
"""

ORDER_DEDUP = "WITH " + ROUTED_ORDERS + LEGACY_VALID_ROWS + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_num ORDER BY "timestamp", "partition", "offset") AS arrival
  FROM legacy)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", order_num AS order_id,
       customer_id, region, product_id, quantity_num AS quantity, amount_num AS amount
FROM ranked WHERE arrival = 1
"""

MASTER_COVERAGE_GAPS = "WITH " + ROUTED_ORDERS + r""",
msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", order_id, product_id FROM c
         WHERE regexp_full_match(product_id, 'P[0-9]{3}') AND NOT product_known)
SELECT product_id, CAST(count(*) AS BIGINT) AS messages, CAST(count(DISTINCT order_id) AS BIGINT) AS order_ids,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM msgs GROUP BY product_id
"""

ORDER_ID_DUPLICATE_PROFILE = "WITH " + ROUTED_ORDERS + r"""
SELECT CAST((SELECT count(*) FROM order_messages) AS BIGINT) AS input_rows,
       CAST(count(DISTINCT {'t': topic, 'p': "partition", 'o': "offset"}) AS BIGINT) AS distinct_messages,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_order_ids,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_order_texts,
       CAST(count(DISTINCT order_num) AS BIGINT) AS distinct_order_ids
FROM c
"""

ORDER_FIELD_COERCION = "WITH " + ROUTED_ORDERS + r"""
SELECT topic, "partition", "offset", order_num AS order_id, customer_id, region, product_id,
       quantity_num AS quantity, amount_num AS amount
FROM c
"""

PRODUCT_ORDER_VOLUME = "WITH " + ROUTED_ORDERS + r""",
categories AS (
  SELECT product_id, (arg_max({'c': category}, coalesce(updated_at, TIMESTAMP '0001-01-01'))).c AS category FROM product_master GROUP BY product_id)
SELECT v.product_id, categories.category, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(quantity_num) AS BIGINT) AS units,
       CAST(round(sum(CAST(amount_num AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM valid v LEFT JOIN categories USING (product_id)
GROUP BY v.product_id, categories.category
"""
