-- Days since the user's previous, strictly earlier purchase.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, p AS (SELECT * FROM v WHERE event_type = 'purchase'),
g AS (SELECT p.event_id, p.user_id, p.ts, (SELECT max(q.ts) FROM p AS q WHERE q.user_id = p.user_id AND q.ts < p.ts) AS prev_ts FROM p)
SELECT event_id, user_id, ts, prev_ts, floor(date_diff('microsecond', prev_ts, ts) / 86400000000.0)::BIGINT AS gap_days FROM g
