-- User and product entities with event counts and time ranges.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT 'user' AS entity, user_id AS entity_id, count(*) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts FROM v GROUP BY user_id
UNION ALL
SELECT 'product', product_id, count(*), min(ts), max(ts) FROM v GROUP BY product_id
