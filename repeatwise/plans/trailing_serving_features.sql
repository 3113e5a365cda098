-- Serving features of each event's pair over [ts - 30 days, ts], as a range self-join.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT e.event_id, e.user_id, e.product_id, e.ts,
  count(*) AS event_count,
  coalesce(max(r.amount) FILTER (WHERE r.event_type = 'purchase' AND r.amount > 0), 0.0) AS amount_max,
  coalesce(avg(r.amount) FILTER (WHERE r.event_type = 'purchase' AND r.amount > 0), 0.0) AS amount_mean,
  coalesce(min(r.amount) FILTER (WHERE r.event_type = 'purchase' AND r.amount > 0), 0.0) AS amount_min,
  coalesce(sum(r.amount) FILTER (WHERE r.event_type = 'purchase' AND r.amount > 0), 0.0) AS amount_sum,
  coalesce(sum(r.amount) FILTER (WHERE r.event_type = 'purchase' AND r.amount > 0), 0.0) AS total_spend,
  coalesce(avg(r.amount) FILTER (WHERE r.event_type = 'purchase' AND r.amount > 0), 0.0) AS avg_transaction_amount,
  coalesce(floor(date_diff('microsecond', max(r.ts) FILTER (WHERE r.event_type = 'purchase'), e.ts) / 86400000000.0), -1)::BIGINT AS days_since_last_purchase,
  greatest(count(*) FILTER (WHERE r.event_type = 'purchase' AND r.product_id = e.product_id) - 1, 0)::BIGINT AS repeat_purchase_count,
  count(*) FILTER (WHERE r.event_type = 'purchase') AS purchase_count,
  count(*) FILTER (WHERE r.event_type = 'view') AS view_count,
  count(*) FILTER (WHERE r.event_type = 'view' AND r.product_id = e.product_id) AS product_view_count,
  count(*) FILTER (WHERE r.event_type = 'purchase' AND r.product_id = e.product_id) AS product_purchase_count,
  (count(*) FILTER (WHERE r.event_type = 'view'))::DOUBLE / greatest(1, count(*) FILTER (WHERE r.event_type = 'purchase')) AS view_to_purchase_ratio
FROM v AS e JOIN v AS r ON r.user_id = e.user_id AND r.ts >= e.ts - INTERVAL 30 DAY AND r.ts <= e.ts
GROUP BY e.event_id, e.user_id, e.product_id, e.ts
