-- Views, purchases and views per purchase of each user.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  (count(*) FILTER (WHERE event_type = 'view'))::DOUBLE / greatest(1, count(*) FILTER (WHERE event_type = 'purchase')) AS view_to_purchase_ratio
FROM v GROUP BY user_id
