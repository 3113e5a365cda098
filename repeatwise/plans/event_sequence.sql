-- Per-user arrival sequence by event_id.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT event_id, user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY event_id)::BIGINT AS seq FROM v
