-- Day of month, month and weekday (Monday = 0) of each valid event.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT event_id, day(ts)::INTEGER AS day, month(ts)::INTEGER AS month, (isodow(ts) - 1)::INTEGER AS weekday FROM v
