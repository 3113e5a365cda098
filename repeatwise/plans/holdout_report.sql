-- Classification report per model version.
WITH s AS (SELECT *, (probability > 0.5)::INTEGER AS predicted FROM holdout_scores WHERE probability IS NOT NULL)
, k AS (
  SELECT model_version,
    count(*) FILTER (WHERE will_repurchase = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE will_repurchase = 0 AND predicted = 1) AS fp,
    count(*) FILTER (WHERE will_repurchase = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE will_repurchase = 1 AND predicted = 1) AS tp
  FROM s GROUP BY model_version),
m AS (
  SELECT *, tn + fp + fn + tp AS n,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1
  FROM k),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
SELECT model_version, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, (tp + tn) / n, n::BIGINT FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_version, 'weighted avg', ((tn + fp) * p0 + (tp + fn) * p1) / n, ((tn + fp) * r0 + (tp + fn) * r1) / n, ((tn + fp) * f0 + (tp + fn) * f1) / n, n::BIGINT FROM f
