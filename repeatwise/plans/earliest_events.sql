-- The 10 earliest valid events, ties by event_id.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT row_number() OVER (ORDER BY ts, event_id)::INTEGER AS rank, event_id, user_id, product_id, event_type, amount, ts
FROM v ORDER BY ts, event_id LIMIT 10
