SELECT 'weather_snapshot' AS table_name, count(*) AS n_rows, count(t) AS n_timed,
       min(t) AS first_event, max(t) AS last_event
FROM (SELECT fecha_hora_consulta_utc AS t FROM weather_snapshot)
UNION ALL
SELECT 'weather_history', count(*), count(t), min(t), max(t)
FROM (SELECT fecha_hora_consulta_utc AS t FROM weather_history)
UNION ALL
SELECT 'monitor_log', count(*), count(t), min(t), max(t)
FROM (SELECT fecha_hora_consulta_utc AS t FROM monitor_log)
