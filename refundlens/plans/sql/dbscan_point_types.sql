WITH {order_facts_cte},
{standardized_features_cte},
{dbscan_all_pairs_cte}
SELECT customer_id, point_type, point_type = 'noise' AS dbscan_anomaly FROM types
