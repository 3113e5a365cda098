-- Live pair rows at 2026-06-30 12:00 and buffer health counts.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, w AS (SELECT * FROM pair_feature_writes WHERE last_updated <= TIMESTAMP '2026-06-30 12:00:00'),
l AS (SELECT user_id, product_id, max(last_updated) AS last_updated FROM w GROUP BY user_id, product_id),
u AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE event_type = 'purchase') AS p, count(*) FILTER (WHERE event_type = 'view') AS vw FROM v GROUP BY user_id)
SELECT (SELECT count(*) FROM l WHERE TIMESTAMP '2026-06-30 12:00:00' < last_updated + INTERVAL 3600 SECOND) AS live_cache_rows,
  (SELECT count(*) FROM u) AS active_users,
  (SELECT coalesce(sum(least(n, 1000)), 0) FROM u)::BIGINT AS retained_events,
  (SELECT count(*) FROM u WHERE p > 0) AS users_with_purchases,
  (SELECT count(*) FROM u WHERE vw > 0) AS users_with_views
