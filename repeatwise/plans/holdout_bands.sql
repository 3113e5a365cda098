-- Three-band and two-band confidence of each scored probability.
SELECT row_id, model_version, probability,
  CASE WHEN probability < 0.3 OR probability > 0.7 THEN 'high' WHEN probability >= 0.4 AND probability <= 0.6 THEN 'low' ELSE 'medium' END AS three_band,
  CASE WHEN probability < 0.3 OR probability > 0.7 THEN 'high' ELSE 'medium' END AS two_band
FROM holdout_scores WHERE probability IS NOT NULL
