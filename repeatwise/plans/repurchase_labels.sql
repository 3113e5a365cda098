-- 30-day repurchase label and maturity of each purchased pair.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, c AS (SELECT user_id, product_id, min(ts) AS cutoff_time FROM v WHERE event_type = 'purchase' GROUP BY user_id, product_id)
SELECT c.user_id, c.product_id, c.cutoff_time,
  (CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.user_id = c.user_id AND v.product_id = c.product_id AND v.event_type = 'purchase'
     AND v.ts > c.cutoff_time AND v.ts <= c.cutoff_time + INTERVAL 30 DAY) THEN 1 ELSE 0 END)::INTEGER AS will_repurchase,
  (c.cutoff_time + INTERVAL 30 DAY <= (SELECT max(ts) FROM v)) AS label_mature
FROM c
