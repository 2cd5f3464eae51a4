WITH {order_facts_cte}
SELECT customer_id, [total_orders::DOUBLE, total_returns::DOUBLE, return_rate::DOUBLE, total_spent::DOUBLE, total_refunded::DOUBLE, avg_order_value::DOUBLE, avg_return_days::DOUBLE, returns_within_7_days::DOUBLE, late_return_rate::DOUBLE, returned_categories::DOUBLE, expensive_return_rate::DOUBLE, rejection_rate::DOUBLE, suspicious_reason_rate::DOUBLE, avg_product_return_rate::DOUBLE, avg_product_refund::DOUBLE] AS features FROM features
