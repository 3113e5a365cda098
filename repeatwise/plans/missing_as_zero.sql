-- User feature log with null, NaN and infinite feature values as 0.
SELECT user_id, feature_timestamp, created_timestamp,
  coalesce(event_count, 0)::BIGINT AS event_count,
  CASE WHEN amount_max IS NULL OR isnan(amount_max) OR isinf(amount_max) THEN 0.0 ELSE amount_max END AS amount_max,
  CASE WHEN amount_mean IS NULL OR isnan(amount_mean) OR isinf(amount_mean) THEN 0.0 ELSE amount_mean END AS amount_mean,
  CASE WHEN amount_min IS NULL OR isnan(amount_min) OR isinf(amount_min) THEN 0.0 ELSE amount_min END AS amount_min,
  CASE WHEN amount_sum IS NULL OR isnan(amount_sum) OR isinf(amount_sum) THEN 0.0 ELSE amount_sum END AS amount_sum,
  CASE WHEN total_spend IS NULL OR isnan(total_spend) OR isinf(total_spend) THEN 0.0 ELSE total_spend END AS total_spend,
  CASE WHEN avg_transaction_amount IS NULL OR isnan(avg_transaction_amount) OR isinf(avg_transaction_amount) THEN 0.0 ELSE avg_transaction_amount END AS avg_transaction_amount,
  coalesce(days_since_last_purchase, 0)::BIGINT AS days_since_last_purchase,
  coalesce(purchase_count, 0)::BIGINT AS purchase_count,
  coalesce(view_count, 0)::BIGINT AS view_count,
  CASE WHEN view_to_purchase_ratio IS NULL OR isnan(view_to_purchase_ratio) OR isinf(view_to_purchase_ratio) THEN 0.0 ELSE view_to_purchase_ratio END AS view_to_purchase_ratio,
  coalesce(distinct_products_viewed, 0)::BIGINT AS distinct_products_viewed,
  coalesce(distinct_products_purchased, 0)::BIGINT AS distinct_products_purchased,
  CASE WHEN avg_days_between_purchases IS NULL OR isnan(avg_days_between_purchases) OR isinf(avg_days_between_purchases) THEN 0.0 ELSE avg_days_between_purchases END AS avg_days_between_purchases,
  CASE WHEN weekend_purchase_ratio IS NULL OR isnan(weekend_purchase_ratio) OR isinf(weekend_purchase_ratio) THEN 0.0 ELSE weekend_purchase_ratio END AS weekend_purchase_ratio
FROM user_feature_log
