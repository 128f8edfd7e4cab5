SELECT day AS full_date,
       count(DISTINCT person) FILTER (day - bought < 1) AS active_1d,
       count(DISTINCT person) FILTER (day - bought < 30) AS active_30d,
       count(DISTINCT person) AS active_90d
FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS day
      FROM known_purchases)
LEFT JOIN (SELECT person, full_date AS bought FROM known_purchases)
    ON bought BETWEEN day - 89 AND day
GROUP BY day
