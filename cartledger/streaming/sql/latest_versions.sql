SELECT * EXCLUDE (reject_reason)
FROM stream_clean_order_updates
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, update_id DESC) = 1
