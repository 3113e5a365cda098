-- Exact ROC AUC per model version as a pairwise comparison of positives and negatives.
WITH s AS (SELECT *, (probability > 0.5)::INTEGER AS predicted FROM holdout_scores WHERE probability IS NOT NULL)
, pos AS (SELECT model_version, probability FROM s WHERE will_repurchase = 1),
neg AS (SELECT model_version, probability FROM s WHERE will_repurchase = 0),
w AS (SELECT pos.model_version, sum(CASE WHEN pos.probability > neg.probability THEN 1.0 WHEN pos.probability = neg.probability THEN 0.5 ELSE 0.0 END) AS wins
      FROM pos JOIN neg ON pos.model_version = neg.model_version GROUP BY pos.model_version),
c AS (SELECT model_version, count(*) FILTER (WHERE will_repurchase = 1) AS positives, count(*) FILTER (WHERE will_repurchase = 0) AS negatives FROM s GROUP BY model_version)
SELECT c.model_version, c.positives, c.negatives,
  CASE WHEN c.positives = 0 OR c.negatives = 0 THEN NULL ELSE w.wins / (c.positives * c.negatives) END AS roc_auc
FROM c LEFT JOIN w ON w.model_version = c.model_version
