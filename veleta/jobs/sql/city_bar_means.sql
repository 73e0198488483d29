-- uses: measure_values
WITH charted AS (
    SELECT 'all' AS period, *, rank() OVER (ORDER BY batch_id, obs_id) AS place
    FROM measure_values WHERE measure IN ('temperatura', 'viento_velocidad', 'presion')
    UNION ALL
    SELECT 'daytime', *, rank() OVER (ORDER BY fecha_hora_consulta_utc NULLS FIRST, batch_id, obs_id)
    FROM measure_values WHERE measure IN ('temperatura', 'humedad') AND in_daytime)
SELECT period, measure, ciudad,
       row_number() OVER (PARTITION BY period, measure ORDER BY min(place)) AS pos,
       count(x) AS n_values, avg(x) AS mean
FROM charted GROUP BY period, measure, ciudad
