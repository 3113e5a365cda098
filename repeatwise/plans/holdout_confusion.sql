-- Actual against predicted class counts per model version.
WITH s AS (SELECT *, (probability > 0.5)::INTEGER AS predicted FROM holdout_scores WHERE probability IS NOT NULL)
, v AS (SELECT DISTINCT model_version FROM s),
cells AS (SELECT v.model_version, a.actual, p.predicted FROM v, (VALUES (0), (1)) AS a(actual), (VALUES (0), (1)) AS p(predicted))
SELECT c.model_version, c.actual::INTEGER AS actual, c.predicted::INTEGER AS predicted,
  (SELECT count(*) FROM s WHERE s.model_version = c.model_version AND s.will_repurchase = c.actual AND s.predicted = c.predicted) AS count
FROM cells AS c
