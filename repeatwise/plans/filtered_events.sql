-- Valid purchases in March 2026, exact type match, half-open range.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT event_id, user_id, product_id, event_type, amount, ts FROM v
WHERE event_type = 'purchase' AND ts >= TIMESTAMP '2026-03-01 00:00:00' AND ts < TIMESTAMP '2026-04-01 00:00:00'
