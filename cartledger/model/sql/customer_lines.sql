SELECT * FROM counted_lines JOIN dim_customer USING (customer_id)
