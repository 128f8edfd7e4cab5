SELECT column_name, count(v) AS value_count, avg(v) AS mean,
       if(column_name LIKE '%days', stddev_samp(v), NULL) AS std,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT epoch(COLUMNS('_(timestamp|at|date)$')), COLUMNS('days$')::DOUBLE FROM clean_orders)
     UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
GROUP BY column_name
