-- Per event, distinct products the user viewed and purchased at or before its ts.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT e.event_id, e.user_id, e.ts,
  count(DISTINCT h.product_id) FILTER (WHERE h.event_type = 'view') AS distinct_products_viewed,
  count(DISTINCT h.product_id) FILTER (WHERE h.event_type = 'purchase') AS distinct_products_purchased
FROM v AS e JOIN v AS h ON h.user_id = e.user_id AND h.ts <= e.ts
GROUP BY e.event_id, e.user_id, e.ts
