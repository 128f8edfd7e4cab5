SELECT side, (row_number() OVER (PARTITION BY side ORDER BY source_row))::INT AS side_position,
       * EXCLUDE (side)
FROM ((SELECT 'head' AS side, * FROM raw_geolocation ORDER BY source_row LIMIT 5)
      UNION ALL
      (SELECT 'tail', * FROM raw_geolocation ORDER BY source_row DESC LIMIT 5))
