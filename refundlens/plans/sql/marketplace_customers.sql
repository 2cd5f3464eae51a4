SELECT customer_id, NULL::TIMESTAMP AS registration_date, customer_city AS location,
       NULL::VARCHAR AS ip_address, NULL::BOOLEAN AS is_fraudster, NULL::VARCHAR AS fraud_type
FROM mkt_customers
