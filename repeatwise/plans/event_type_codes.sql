-- 0-based code of each distinct event type in code-point order.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT event_type, (dense_rank() OVER (ORDER BY event_type COLLATE "binary") - 1)::INTEGER AS code, count(*) AS rows
FROM v GROUP BY event_type
