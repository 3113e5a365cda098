-- Distinct (user, cutoff) instants with the pairs sharing each.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, c AS (SELECT user_id, product_id, min(ts) AS cutoff_time FROM v WHERE event_type = 'purchase' GROUP BY user_id, product_id)
SELECT user_id AS instance_id, cutoff_time AS time, count(*) AS pairs FROM c GROUP BY user_id, cutoff_time
