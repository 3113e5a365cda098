-- Serving features at 2026-07-01 of every pair in each user's last 1000 events.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id DESC) AS rn FROM v) WHERE rn <= 1000),
r AS (SELECT * FROM b WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY),
u AS (
  SELECT user_id, count(*) AS n,
    count(*) FILTER (WHERE event_type = 'purchase') AS pc, count(*) FILTER (WHERE event_type = 'view') AS vc,
    max(amount) FILTER (WHERE event_type = 'purchase' AND amount > 0) AS mx,
    min(amount) FILTER (WHERE event_type = 'purchase' AND amount > 0) AS mn,
    sum(amount) FILTER (WHERE event_type = 'purchase' AND amount > 0) AS s,
    count(*) FILTER (WHERE event_type = 'purchase' AND amount > 0) AS np,
    max(ts) FILTER (WHERE event_type = 'purchase') AS last_p
  FROM r GROUP BY user_id),
p AS (SELECT DISTINCT user_id, product_id FROM b),
pp AS (SELECT user_id, product_id, count(*) FILTER (WHERE event_type = 'purchase') AS ppc, count(*) FILTER (WHERE event_type = 'view') AS pvc FROM r GROUP BY user_id, product_id)
SELECT p.user_id, p.product_id, coalesce(u.n, 0) AS event_count, coalesce(u.mx, 0.0) AS amount_max,
  CASE WHEN coalesce(u.np, 0) > 0 THEN u.s / u.np ELSE 0.0 END AS amount_mean, coalesce(u.mn, 0.0) AS amount_min,
  coalesce(u.s, 0.0) AS amount_sum, coalesce(u.s, 0.0) AS total_spend,
  CASE WHEN coalesce(u.np, 0) > 0 THEN u.s / u.np ELSE 0.0 END AS avg_transaction_amount,
  coalesce(floor(date_diff('microsecond', u.last_p, TIMESTAMP '2026-07-01 00:00:00') / 86400000000.0), -1)::BIGINT AS days_since_last_purchase,
  greatest(coalesce(pp.ppc, 0) - 1, 0)::BIGINT AS repeat_purchase_count,
  coalesce(u.pc, 0) AS purchase_count, coalesce(u.vc, 0) AS view_count,
  coalesce(pp.pvc, 0) AS product_view_count, coalesce(pp.ppc, 0) AS product_purchase_count,
  coalesce(u.vc, 0)::DOUBLE / greatest(1, coalesce(u.pc, 0)) AS view_to_purchase_ratio
FROM p LEFT JOIN u ON u.user_id = p.user_id LEFT JOIN pp ON pp.user_id = p.user_id AND pp.product_id = p.product_id
