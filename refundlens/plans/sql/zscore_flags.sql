WITH {order_facts_cte},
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
z AS (
  SELECT customer_id, total_returns, greatest(
    abs(total_orders::DOUBLE - m_total_orders) / (s_total_orders + 1e-10),
    abs(total_returns::DOUBLE - m_total_returns) / (s_total_returns + 1e-10),
    abs(return_rate::DOUBLE - m_return_rate) / (s_return_rate + 1e-10),
    abs(total_spent::DOUBLE - m_total_spent) / (s_total_spent + 1e-10),
    abs(total_refunded::DOUBLE - m_total_refunded) / (s_total_refunded + 1e-10),
    abs(avg_order_value::DOUBLE - m_avg_order_value) / (s_avg_order_value + 1e-10),
    abs(avg_return_days::DOUBLE - m_avg_return_days) / (s_avg_return_days + 1e-10),
    abs(returns_within_7_days::DOUBLE - m_returns_within_7_days) / (s_returns_within_7_days + 1e-10),
    abs(late_return_rate::DOUBLE - m_late_return_rate) / (s_late_return_rate + 1e-10),
    abs(returned_categories::DOUBLE - m_returned_categories) / (s_returned_categories + 1e-10),
    abs(expensive_return_rate::DOUBLE - m_expensive_return_rate) / (s_expensive_return_rate + 1e-10),
    abs(rejection_rate::DOUBLE - m_rejection_rate) / (s_rejection_rate + 1e-10),
    abs(suspicious_reason_rate::DOUBLE - m_suspicious_reason_rate) / (s_suspicious_reason_rate + 1e-10),
    abs(avg_product_return_rate::DOUBLE - m_avg_product_return_rate) / (s_avg_product_return_rate + 1e-10),
    abs(avg_product_refund::DOUBLE - m_avg_product_refund) / (s_avg_product_refund + 1e-10)) AS max_z
  FROM features, moments
)
SELECT customer_id, max_z, max_z > 3 AND total_returns > 0 AS statistical_anomaly FROM z
