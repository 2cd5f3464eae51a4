-- The wide fact table: every order row, each matching return row, and the
-- catalogue category and price of the order's product.
j AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.total_amount,
         r.return_id, r.return_date, r.return_reason, r.return_status,
         r.refund_amount, r.days_to_return, p.category, p.price
  FROM shop_orders o
  LEFT JOIN shop_returns r ON r.order_id = o.order_id
  LEFT JOIN shop_products p ON p.product_id = o.product_id
),
price_cut AS (SELECT quantile_cont(price, 0.75) AS t FROM shop_products WHERE price IS NOT NULL),
product_stats AS (
  SELECT c.product_id, c.product_order_count,
         coalesce(r.product_return_count, 0)::BIGINT AS product_return_count,
         coalesce(r.avg_refund, 0.0) AS avg_refund,
         coalesce(r.product_return_count, 0)::DOUBLE / c.product_order_count AS product_return_rate
  FROM (SELECT product_id, count(*)::BIGINT AS product_order_count FROM shop_orders
        WHERE product_id IS NOT NULL GROUP BY product_id) c
  LEFT JOIN (SELECT product_id, count(return_id)::BIGINT AS product_return_count,
                    avg(refund_amount) AS avg_refund
             FROM shop_returns WHERE product_id IS NOT NULL GROUP BY product_id) r
    ON r.product_id = c.product_id
),
exposure AS (
  SELECT o.customer_id,
         coalesce(avg(s.product_return_rate) FILTER (WHERE o.product_id IS NOT NULL), 0.0) AS avg_product_return_rate,
         coalesce(avg(s.avg_refund) FILTER (WHERE o.product_id IS NOT NULL), 0.0) AS avg_product_refund
  FROM shop_orders o LEFT JOIN product_stats s ON s.product_id = o.product_id
  GROUP BY o.customer_id
),
feat AS (
  SELECT customer_id,
         count(DISTINCT order_id)::BIGINT AS total_orders,
         count(return_id)::BIGINT AS total_returns,
         count(return_id)::DOUBLE / count(DISTINCT order_id) AS return_rate,
         coalesce(sum(total_amount), 0.0)::DOUBLE AS total_spent,
         coalesce(sum(refund_amount), 0.0)::DOUBLE AS total_refunded,
         coalesce(avg(total_amount), 0.0)::DOUBLE AS avg_order_value,
         coalesce(avg(days_to_return) FILTER (WHERE return_id IS NOT NULL), 0.0)::DOUBLE AS avg_return_days,
         count(*) FILTER (WHERE return_id IS NOT NULL AND days_to_return <= 7)::BIGINT AS returns_within_7_days,
         CASE WHEN count(return_id) = 0 THEN 0.0 ELSE
           (count(*) FILTER (WHERE return_id IS NOT NULL AND days_to_return >= 25))::DOUBLE / count(return_id) END
           AS late_return_rate,
         count(DISTINCT category)::BIGINT AS returned_categories,
         CASE WHEN count(return_id) = 0 THEN 0.0 ELSE
           (count(*) FILTER (WHERE return_id IS NOT NULL AND price >= (SELECT t FROM price_cut)))::DOUBLE
           / count(return_id) END AS expensive_return_rate,
         CASE WHEN count(return_id) = 0 THEN 0.0 ELSE
           (count(*) FILTER (WHERE return_status = 'Rejected'))::DOUBLE / count(return_id) END AS rejection_rate,
         CASE WHEN count(return_id) = 0 THEN 0.0 ELSE
           (count(*) FILTER (WHERE return_reason IN ('Empty box received', 'Item used/worn')))::DOUBLE
           / count(return_id) END AS suspicious_reason_rate
  FROM j GROUP BY customer_id
),
features AS (
  SELECT f.*, e.avg_product_return_rate, e.avg_product_refund
  FROM feat f JOIN exposure e ON e.customer_id = f.customer_id
)
