-- uses: measure_values
WITH cells AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM measure_values a JOIN measure_values b USING (obs_id)
    WHERE a.in_daytime AND a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
SELECT measure_a, measure_b, coalesce(n, 0) AS n_pairs,
       printf('%.0f', r * 100)::DOUBLE / 100 AS correlation
FROM (SELECT measure_a, unnest(['temperatura', 'humedad']) AS measure_b
      FROM unnest(['temperatura', 'humedad']) AS t(measure_a))
LEFT JOIN cells USING (measure_a, measure_b)
