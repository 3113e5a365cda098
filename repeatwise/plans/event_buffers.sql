-- Each user's last 1000 events, 100 purchases and 500 views by event_id.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, b AS (
  SELECT user_id, 'all' AS buffer, event_id, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC) AS position, product_id, event_type, amount, ts FROM v
  UNION ALL
  SELECT user_id, 'purchase', event_id, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC), product_id, event_type, amount, ts FROM v WHERE event_type = 'purchase'
  UNION ALL
  SELECT user_id, 'view', event_id, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC), product_id, event_type, amount, ts FROM v WHERE event_type = 'view'
)
SELECT user_id, buffer, event_id, position::INTEGER AS position, product_id, event_type, amount, ts FROM b
WHERE (buffer = 'all' AND position <= 1000) OR (buffer = 'purchase' AND position <= 100) OR (buffer = 'view' AND position <= 500)
