"""DuckDB statements of the cross-topic profile results, over views named like the tables."""

ALL_MESSAGES = """
all_messages AS (
  SELECT * FROM event_messages UNION ALL SELECT * FROM payment_messages
  UNION ALL SELECT * FROM order_messages)
"""

PARTITION_OFFSET_COVERAGE = "WITH " + ALL_MESSAGES + """
SELECT topic, "partition", CAST(count(DISTINCT "offset") AS BIGINT) AS messages,
       min("offset") AS min_offset, max("offset") AS max_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS BIGINT) AS missing_offsets,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS replayed_rows,
       timezone('UTC', min("timestamp")) AS first_arrival, timezone('UTC', max("timestamp")) AS last_arrival
FROM all_messages GROUP BY topic, "partition"
"""

REPLAYED_MESSAGE_COPIES = "WITH " + ALL_MESSAGES + """
SELECT topic, "partition", "offset", CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT {'k': key, 'v': value, 't': "timestamp"}) = 1 AS identical
FROM all_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

MESSAGE_ENVELOPE_DECODE = "WITH " + ALL_MESSAGES + """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", decode(key) AS key_text,
       decode(value) AS payload
FROM all_messages
"""

RESENT_PAYLOADS = "WITH " + ALL_MESSAGES + """,
msgs AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM all_messages WHERE value IS NOT NULL),
grouped AS (
  SELECT topic, value, count(*) AS copies, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
  FROM msgs GROUP BY topic, value HAVING count(*) > 1)
SELECT topic, decode(value) AS payload, CAST(copies AS BIGINT) AS copies,
       timezone('UTC', first_arrival) AS first_arrival, timezone('UTC', last_arrival) AS last_arrival,
       (epoch_us(last_arrival) - epoch_us(first_arrival)) / 1000000.0 AS span_seconds
FROM grouped
"""
