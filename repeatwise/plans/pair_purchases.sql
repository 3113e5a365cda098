-- Purchases and repeats of each purchased pair.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT user_id, product_id, count(*) AS purchases, greatest(count(*) - 1, 0)::BIGINT AS repeat_purchase_count,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM v WHERE event_type = 'purchase' GROUP BY user_id, product_id
