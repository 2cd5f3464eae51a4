WITH {labels_cte}
SELECT o.customer_id, l.is_fraudster, l.fraud_type,
       CASE WHEN l.is_fraudster IS NULL THEN 'Unknown'
            WHEN l.is_fraudster THEN coalesce(l.fraud_type, 'Yes') ELSE 'No' END AS label_status
FROM (SELECT DISTINCT customer_id FROM shop_orders) o LEFT JOIN labels l ON l.customer_id = o.customer_id
