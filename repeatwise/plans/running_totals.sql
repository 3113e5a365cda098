-- Per event, the user's and the pair's totals over events at or before its ts (range self-join).
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT e.event_id, e.user_id, e.product_id, e.ts,
  count(*) AS run_event_count,
  count(*) FILTER (WHERE h.event_type = 'purchase') AS run_purchase_count,
  count(*) FILTER (WHERE h.event_type = 'view') AS run_view_count,
  coalesce(sum(h.amount) FILTER (WHERE h.event_type = 'purchase'), 0.0) AS run_spend,
  count(*) FILTER (WHERE h.event_type = 'purchase' AND h.product_id = e.product_id) AS run_product_purchase_count,
  count(*) FILTER (WHERE h.event_type = 'view' AND h.product_id = e.product_id) AS run_product_view_count
FROM v AS e JOIN v AS h ON h.user_id = e.user_id AND h.ts <= e.ts
GROUP BY e.event_id, e.user_id, e.product_id, e.ts
