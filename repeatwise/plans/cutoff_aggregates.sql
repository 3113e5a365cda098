-- Count, max, mean, min and sum of amounts over each user's history at each cutoff instant.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, c AS (SELECT DISTINCT user_id, min(ts) OVER (PARTITION BY user_id, product_id) AS time FROM v WHERE event_type = 'purchase')
SELECT c.user_id AS instance_id, c.time, count(*) AS event_count, max(v.amount) AS amount_max, avg(v.amount) AS amount_mean,
  min(v.amount) AS amount_min, sum(v.amount) AS amount_sum
FROM c JOIN v ON v.user_id = c.user_id AND v.ts <= c.time GROUP BY c.user_id, c.time
