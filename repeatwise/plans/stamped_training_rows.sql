-- Training rows as feature-view source rows stamped at 2026-07-01, allow-listed columns only.
WITH t AS (
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
),
c AS (
  SELECT user_id, product_id, min(ts) AS cutoff_time FROM v WHERE event_type = 'purchase' GROUP BY user_id, product_id
),
h AS (
  SELECT c.user_id, c.product_id, c.cutoff_time,
    count(*) AS event_count,
    max(e.amount) AS amount_max, avg(e.amount) AS amount_mean, min(e.amount) AS amount_min, sum(e.amount) AS amount_sum,
    coalesce(sum(e.amount) FILTER (WHERE e.event_type = 'purchase'), 0.0) AS total_spend,
    coalesce(avg(e.amount) FILTER (WHERE e.event_type = 'purchase'), 0.0) AS avg_transaction_amount,
    coalesce(floor(date_diff('microsecond', max(e.ts) FILTER (WHERE e.event_type = 'purchase'), c.cutoff_time) / 86400000000.0), -1)::BIGINT AS days_since_last_purchase,
    count(*) FILTER (WHERE e.event_type = 'purchase') AS purchase_count,
    count(*) FILTER (WHERE e.event_type = 'view') AS view_count,
    count(*) FILTER (WHERE e.event_type = 'view' AND e.product_id = c.product_id) AS product_view_count,
    count(*) FILTER (WHERE e.event_type = 'purchase' AND e.product_id = c.product_id) AS product_purchase_count
  FROM c JOIN v AS e ON e.user_id = c.user_id AND e.ts <= c.cutoff_time
  GROUP BY c.user_id, c.product_id, c.cutoff_time
)
SELECT user_id, product_id, cutoff_time, event_count, amount_max, amount_mean, amount_min, amount_sum,
  total_spend, avg_transaction_amount, days_since_last_purchase,
  greatest(0, product_purchase_count - 1)::BIGINT AS repeat_purchase_count,
  purchase_count, view_count, product_view_count, product_purchase_count,
  view_count / greatest(1, purchase_count) AS view_to_purchase_ratio,
  (CASE WHEN EXISTS (
     SELECT 1 FROM v AS p
     WHERE p.user_id = h.user_id AND p.product_id = h.product_id AND p.event_type = 'purchase'
       AND p.ts > h.cutoff_time AND p.ts <= h.cutoff_time + INTERVAL 30 DAY)
   THEN 1 ELSE 0 END)::INTEGER AS will_repurchase
FROM h
)
SELECT user_id, TIMESTAMP '2026-07-01 00:00:00' AS feature_timestamp, TIMESTAMP '2026-07-01 00:00:00' AS created_timestamp,
  view_count, purchase_count, total_spend, avg_transaction_amount, view_to_purchase_ratio, days_since_last_purchase,
  amount_mean, amount_max, amount_min, amount_sum, event_count
FROM t
