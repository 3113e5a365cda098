-- Accepted flag and first rejection reason of each scoring request.
SELECT request_id, (user_id IS NOT NULL AND product_id IS NOT NULL) AS accepted,
  CASE WHEN user_id IS NULL THEN 'missing_user_id' WHEN product_id IS NULL THEN 'missing_product_id' END AS reason
FROM score_requests
