-- One label row per customer id (repeated rows are identical copies).
labels AS (
  SELECT DISTINCT customer_id, is_fraudster, fraud_type FROM shop_customers
),
watch AS (SELECT DISTINCT customer_id FROM shop_customers WHERE is_fraudster)
