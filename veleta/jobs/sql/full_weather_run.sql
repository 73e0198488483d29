-- uses: fresh, due_readings, snapshot, history
WITH extended AS (FROM history UNION ALL BY NAME FROM fresh),
final_store AS (
    SELECT 'snapshot' AS table_name, *,
           CASE WHEN obs_id = (SELECT obs_id FROM fresh WHERE ciudad = 'Bogota'
                               ORDER BY batch_id, obs_id LIMIT 1)
                THEN 'Condiciones monitoreadas' END AS nota_especial
    FROM fresh
    UNION ALL BY NAME SELECT 'snapshot' AS table_name, * FROM snapshot WHERE NOT EXISTS (FROM fresh)
    UNION ALL BY NAME SELECT 'history' AS table_name, * FROM extended
    UNION ALL BY NAME SELECT 'history' AS table_name, * FROM snapshot WHERE NOT EXISTS (FROM extended)
    UNION ALL BY NAME SELECT 'monitor_log' AS table_name, * FROM monitor_log
    UNION ALL BY NAME SELECT 'monitor_log' AS table_name, * FROM due_readings)
SELECT table_name, ciudad, count(*) AS n_rows, count(nota_especial) AS n_noted,
       avg(temperatura) AS temperatura_media, avg(humedad) AS humedad_media,
       max(fecha_hora_consulta_utc) AS last_event
FROM final_store GROUP BY table_name, ciudad
