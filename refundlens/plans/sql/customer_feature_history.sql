WITH cut AS (SELECT quantile_cont(price, 0.75) AS t FROM shop_products WHERE price IS NOT NULL),
active AS (
  SELECT customer_id, date_trunc('month', order_date) AS m FROM shop_orders
  UNION
  SELECT o.customer_id, date_trunc('month', r.return_date) FROM shop_returns r JOIN shop_orders o USING (order_id)
),
months AS (SELECT DISTINCT m FROM active),
j AS (
  SELECT m, o.order_id, o.customer_id, o.total_amount, r.*  EXCLUDE (order_id, customer_id), p.category, p.price
  FROM months
  JOIN shop_orders o ON o.order_date < m + INTERVAL 1 MONTH
  LEFT JOIN shop_returns r ON r.order_id = o.order_id AND r.return_date < m + INTERVAL 1 MONTH
  LEFT JOIN shop_products p ON p.product_id = o.product_id
),
counted AS (
  SELECT customer_id, m, count(DISTINCT order_id)::BIGINT AS orders, count(return_id)::BIGINT AS rets,
         coalesce(sum(total_amount), 0.0) AS spent, coalesce(sum(refund_amount), 0.0) AS refunded,
         coalesce(avg(total_amount), 0.0) AS order_value,
         coalesce(avg(days_to_return) FILTER (WHERE return_id IS NOT NULL), 0.0) AS days,
         count(*) FILTER (WHERE return_id IS NOT NULL AND days_to_return <= 7)::BIGINT AS quick,
         count(*) FILTER (WHERE return_id IS NOT NULL AND days_to_return >= 25) AS late,
         count(DISTINCT category)::BIGINT AS categories,
         count(*) FILTER (WHERE return_id IS NOT NULL AND price >= (SELECT t FROM cut)) AS expensive,
         count(*) FILTER (WHERE return_status = 'Rejected') AS rejected,
         count(*) FILTER (WHERE return_reason IN ('Empty box received', 'Item used/worn')) AS suspicious
  FROM j GROUP BY customer_id, m
)
SELECT customer_id, strftime(m, '%Y-%m') AS month, orders AS total_orders, rets AS total_returns,
       rets::DOUBLE / orders AS return_rate, spent AS total_spent, refunded AS total_refunded,
       order_value AS avg_order_value, days AS avg_return_days, quick AS returns_within_7_days,
       coalesce(late / nullif(rets, 0)::DOUBLE, 0.0) AS late_return_rate, categories AS returned_categories,
       coalesce(expensive / nullif(rets, 0)::DOUBLE, 0.0) AS expensive_return_rate,
       coalesce(rejected / nullif(rets, 0)::DOUBLE, 0.0) AS rejection_rate,
       coalesce(suspicious / nullif(rets, 0)::DOUBLE, 0.0) AS suspicious_reason_rate
FROM counted SEMI JOIN active USING (customer_id, m)
