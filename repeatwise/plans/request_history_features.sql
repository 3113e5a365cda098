-- Training-profile features of each request's pair over events at or before the request time.
WITH v AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type, coalesce(amount, 0.0) AS amount, ts
  FROM shop_events WHERE ts IS NOT NULL AND product_id IS NOT NULL
)
, r AS (SELECT request_id, user_id, product_id, requested_at FROM score_requests WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
h AS (
  SELECT r.request_id, count(e.event_id) AS n, max(e.amount) AS mx, min(e.amount) AS mn, sum(e.amount) AS s,
    sum(e.amount) FILTER (WHERE e.event_type = 'purchase') AS spend,
    count(e.event_id) FILTER (WHERE e.event_type = 'purchase') AS pc,
    count(e.event_id) FILTER (WHERE e.event_type = 'view') AS vc,
    count(e.event_id) FILTER (WHERE e.event_type = 'purchase' AND e.product_id = r.product_id) AS ppc,
    count(e.event_id) FILTER (WHERE e.event_type = 'view' AND e.product_id = r.product_id) AS pvc,
    max(e.ts) FILTER (WHERE e.event_type = 'purchase') AS last_p
  FROM r LEFT JOIN v AS e ON e.user_id = r.user_id AND e.ts <= r.requested_at
  GROUP BY r.request_id)
SELECT r.request_id, r.user_id, r.product_id, r.requested_at,
  h.n AS event_count, coalesce(h.mx, 0.0) AS amount_max, CASE WHEN h.n > 0 THEN h.s / h.n ELSE 0.0 END AS amount_mean,
  coalesce(h.mn, 0.0) AS amount_min, coalesce(h.s, 0.0) AS amount_sum, coalesce(h.spend, 0.0) AS total_spend,
  CASE WHEN h.pc > 0 THEN h.spend / h.pc ELSE 0.0 END AS avg_transaction_amount,
  coalesce(floor(date_diff('microsecond', h.last_p, r.requested_at) / 86400000000.0), -1)::BIGINT AS days_since_last_purchase,
  greatest(h.ppc - 1, 0)::BIGINT AS repeat_purchase_count, h.pc AS purchase_count, h.vc AS view_count,
  h.pvc AS product_view_count, h.ppc AS product_purchase_count, h.vc::DOUBLE / greatest(1, h.pc) AS view_to_purchase_ratio
FROM r JOIN h ON h.request_id = r.request_id
