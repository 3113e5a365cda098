-- Valid events: rows with ts and product_id, one per event_id, missing amount as 0.0.
SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
FROM shop_events
WHERE ts IS NOT NULL AND product_id IS NOT NULL
