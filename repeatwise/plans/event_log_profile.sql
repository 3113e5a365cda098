-- One-row profile of volumes, range, revenue and repeat rates.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, pairs AS (SELECT user_id, product_id, count(*) AS n FROM v WHERE event_type = 'purchase' GROUP BY user_id, product_id),
users AS (SELECT user_id, max(n) AS top FROM pairs GROUP BY user_id)
SELECT (SELECT count(*) FROM v) AS total_events,
  (SELECT count(*) FROM v WHERE event_type = 'view') AS views,
  (SELECT count(*) FROM v WHERE event_type = 'purchase') AS purchases,
  (SELECT min(ts) FROM v) AS first_ts, (SELECT max(ts) FROM v) AS last_ts,
  (SELECT coalesce(sum(amount), 0.0) FROM v WHERE event_type = 'purchase') AS revenue,
  (SELECT count(*) FROM pairs) AS purchased_pairs,
  (SELECT count(*) FROM pairs WHERE n > 1) AS repeat_pairs,
  (SELECT coalesce(sum(n - 1), 0) FROM pairs)::BIGINT AS repeat_events,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE n > 1))::DOUBLE / count(*) END FROM pairs) AS pair_repeat_rate,
  (SELECT count(*) FROM users) AS purchasing_users,
  (SELECT count(*) FROM users WHERE top > 1) AS repeat_users,
  (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE top > 1))::DOUBLE / count(*) END FROM users) AS user_repeat_rate
