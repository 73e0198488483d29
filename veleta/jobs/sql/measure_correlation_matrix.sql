-- uses: measure_values
WITH names AS (
    SELECT ['temperatura', 'sensacion_termica', 'temp_min', 'temp_max', 'humedad', 'presion',
            'viento_velocidad', 'nubes_porcentaje'] AS measures),
cells AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM measure_values a JOIN measure_values b USING (obs_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL GROUP BY ALL)
SELECT measure_a, measure_b, coalesce(n, 0) AS n_pairs, r AS correlation
FROM (SELECT measure_a, unnest(measures) AS measure_b
      FROM (SELECT measures, unnest(measures) AS measure_a FROM names))
LEFT JOIN cells USING (measure_a, measure_b)
