-- With at most 10,000 customers the sample is everyone, so the flag is the exact noise flag.
WITH {order_facts_cte},
{standardized_features_cte},
{dbscan_all_pairs_cte}
SELECT customer_id, point_type = 'noise' AS dbscan_anomaly FROM types
