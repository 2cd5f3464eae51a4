-- Moments of the fifteen features and every customer's standardised vector.
moments AS (
  SELECT
  avg(total_orders::DOUBLE) AS m_total_orders, stddev_pop(total_orders::DOUBLE) AS s_total_orders,
  avg(total_returns::DOUBLE) AS m_total_returns, stddev_pop(total_returns::DOUBLE) AS s_total_returns,
  avg(return_rate::DOUBLE) AS m_return_rate, stddev_pop(return_rate::DOUBLE) AS s_return_rate,
  avg(total_spent::DOUBLE) AS m_total_spent, stddev_pop(total_spent::DOUBLE) AS s_total_spent,
  avg(total_refunded::DOUBLE) AS m_total_refunded, stddev_pop(total_refunded::DOUBLE) AS s_total_refunded,
  avg(avg_order_value::DOUBLE) AS m_avg_order_value, stddev_pop(avg_order_value::DOUBLE) AS s_avg_order_value,
  avg(avg_return_days::DOUBLE) AS m_avg_return_days, stddev_pop(avg_return_days::DOUBLE) AS s_avg_return_days,
  avg(returns_within_7_days::DOUBLE) AS m_returns_within_7_days, stddev_pop(returns_within_7_days::DOUBLE) AS s_returns_within_7_days,
  avg(late_return_rate::DOUBLE) AS m_late_return_rate, stddev_pop(late_return_rate::DOUBLE) AS s_late_return_rate,
  avg(returned_categories::DOUBLE) AS m_returned_categories, stddev_pop(returned_categories::DOUBLE) AS s_returned_categories,
  avg(expensive_return_rate::DOUBLE) AS m_expensive_return_rate, stddev_pop(expensive_return_rate::DOUBLE) AS s_expensive_return_rate,
  avg(rejection_rate::DOUBLE) AS m_rejection_rate, stddev_pop(rejection_rate::DOUBLE) AS s_rejection_rate,
  avg(suspicious_reason_rate::DOUBLE) AS m_suspicious_reason_rate, stddev_pop(suspicious_reason_rate::DOUBLE) AS s_suspicious_reason_rate,
  avg(avg_product_return_rate::DOUBLE) AS m_avg_product_return_rate, stddev_pop(avg_product_return_rate::DOUBLE) AS s_avg_product_return_rate,
  avg(avg_product_refund::DOUBLE) AS m_avg_product_refund, stddev_pop(avg_product_refund::DOUBLE) AS s_avg_product_refund
  FROM features
),
scaled AS (
  SELECT customer_id,
    CASE WHEN s_total_orders = 0 OR s_total_orders IS NULL THEN 0.0 ELSE (total_orders::DOUBLE - m_total_orders) / s_total_orders END AS x0,
    CASE WHEN s_total_returns = 0 OR s_total_returns IS NULL THEN 0.0 ELSE (total_returns::DOUBLE - m_total_returns) / s_total_returns END AS x1,
    CASE WHEN s_return_rate = 0 OR s_return_rate IS NULL THEN 0.0 ELSE (return_rate::DOUBLE - m_return_rate) / s_return_rate END AS x2,
    CASE WHEN s_total_spent = 0 OR s_total_spent IS NULL THEN 0.0 ELSE (total_spent::DOUBLE - m_total_spent) / s_total_spent END AS x3,
    CASE WHEN s_total_refunded = 0 OR s_total_refunded IS NULL THEN 0.0 ELSE (total_refunded::DOUBLE - m_total_refunded) / s_total_refunded END AS x4,
    CASE WHEN s_avg_order_value = 0 OR s_avg_order_value IS NULL THEN 0.0 ELSE (avg_order_value::DOUBLE - m_avg_order_value) / s_avg_order_value END AS x5,
    CASE WHEN s_avg_return_days = 0 OR s_avg_return_days IS NULL THEN 0.0 ELSE (avg_return_days::DOUBLE - m_avg_return_days) / s_avg_return_days END AS x6,
    CASE WHEN s_returns_within_7_days = 0 OR s_returns_within_7_days IS NULL THEN 0.0 ELSE (returns_within_7_days::DOUBLE - m_returns_within_7_days) / s_returns_within_7_days END AS x7,
    CASE WHEN s_late_return_rate = 0 OR s_late_return_rate IS NULL THEN 0.0 ELSE (late_return_rate::DOUBLE - m_late_return_rate) / s_late_return_rate END AS x8,
    CASE WHEN s_returned_categories = 0 OR s_returned_categories IS NULL THEN 0.0 ELSE (returned_categories::DOUBLE - m_returned_categories) / s_returned_categories END AS x9,
    CASE WHEN s_expensive_return_rate = 0 OR s_expensive_return_rate IS NULL THEN 0.0 ELSE (expensive_return_rate::DOUBLE - m_expensive_return_rate) / s_expensive_return_rate END AS x10,
    CASE WHEN s_rejection_rate = 0 OR s_rejection_rate IS NULL THEN 0.0 ELSE (rejection_rate::DOUBLE - m_rejection_rate) / s_rejection_rate END AS x11,
    CASE WHEN s_suspicious_reason_rate = 0 OR s_suspicious_reason_rate IS NULL THEN 0.0 ELSE (suspicious_reason_rate::DOUBLE - m_suspicious_reason_rate) / s_suspicious_reason_rate END AS x12,
    CASE WHEN s_avg_product_return_rate = 0 OR s_avg_product_return_rate IS NULL THEN 0.0 ELSE (avg_product_return_rate::DOUBLE - m_avg_product_return_rate) / s_avg_product_return_rate END AS x13,
    CASE WHEN s_avg_product_refund = 0 OR s_avg_product_refund IS NULL THEN 0.0 ELSE (avg_product_refund::DOUBLE - m_avg_product_refund) / s_avg_product_refund END AS x14
  FROM features, moments
)
