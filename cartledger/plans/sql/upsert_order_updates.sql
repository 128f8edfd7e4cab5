SELECT * FROM clean_orders ANTI JOIN latest_versions USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (exported_at) FROM latest_versions
