WITH c AS (
  SELECT customer_id, return_reason, count(*)::BIGINT AS returns FROM shop_returns
  WHERE customer_id IS NOT NULL AND return_reason IS NOT NULL GROUP BY customer_id, return_reason
)
SELECT customer_id, return_reason, returns,
       returns::DOUBLE / sum(returns) OVER (PARTITION BY customer_id) AS share,
       (row_number() OVER (PARTITION BY customer_id ORDER BY returns DESC, return_reason))::INTEGER AS rank
FROM c
