-- Each user's and product's amounts in total, and the calendar parts of each event, one row per feature.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
),
i AS (
  SELECT 'users' AS target, user_id AS instance_id, amount FROM v
  UNION ALL SELECT 'products', product_id, amount FROM v
)
SELECT target, instance_id, 'COUNT(events)' AS feature, count(*)::DOUBLE AS value FROM i GROUP BY ALL
UNION ALL SELECT target, instance_id, 'SUM(events.amount)', sum(amount) FROM i GROUP BY ALL
UNION ALL SELECT target, instance_id, 'MEAN(events.amount)', avg(amount) FROM i GROUP BY ALL
UNION ALL SELECT target, instance_id, 'MAX(events.amount)', max(amount) FROM i GROUP BY ALL
UNION ALL SELECT target, instance_id, 'MIN(events.amount)', min(amount) FROM i GROUP BY ALL
UNION ALL SELECT 'events', event_id::VARCHAR, 'DAY(ts)', day(ts)::DOUBLE FROM v
UNION ALL SELECT 'events', event_id::VARCHAR, 'MONTH(ts)', month(ts)::DOUBLE FROM v
UNION ALL SELECT 'events', event_id::VARCHAR, 'WEEKDAY(ts)', (isodow(ts) - 1)::DOUBLE FROM v
