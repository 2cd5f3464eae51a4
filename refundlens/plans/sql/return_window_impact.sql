WITH known AS (SELECT customer_id, any_value(is_fraudster) AS is_fraudster FROM shop_customers GROUP BY customer_id)
SELECT w::INTEGER AS window_days, is_fraudster, count(*)::BIGINT AS returns,
       count(*) FILTER (WHERE days_to_return > w)::BIGINT AS refused,
       coalesce(sum(refund_amount) FILTER (WHERE days_to_return > w), 0.0) AS refused_refunds,
       count(DISTINCT r.customer_id) FILTER (WHERE days_to_return > w)::BIGINT AS refused_customers
FROM range(1, 31) AS windows(w) CROSS JOIN shop_returns r LEFT JOIN known k ON k.customer_id = r.customer_id
GROUP BY w, is_fraudster
