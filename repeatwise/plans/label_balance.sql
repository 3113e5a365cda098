-- Size and class balance of the training set.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, c AS (SELECT user_id, product_id, min(ts) AS cutoff_time FROM v WHERE event_type = 'purchase' GROUP BY user_id, product_id),
l AS (SELECT (EXISTS (SELECT 1 FROM v WHERE v.user_id = c.user_id AND v.product_id = c.product_id AND v.event_type = 'purchase'
     AND v.ts > c.cutoff_time AND v.ts <= c.cutoff_time + INTERVAL 30 DAY))::INTEGER AS y FROM c)
SELECT count(*) AS samples, count(*) FILTER (WHERE y = 0) AS negatives, count(*) FILTER (WHERE y = 1) AS positives,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) END AS positive_ratio
FROM l
