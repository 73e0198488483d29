SELECT ciudad, date_trunc('hour', fecha_hora_consulta_utc) AS hour_start, count(*) AS n_readings,
       avg(temperatura) AS temperatura_promedio, min(temperatura) AS temperatura_minima,
       max(temperatura) AS temperatura_maxima
FROM (SELECT DISTINCT ciudad, temperatura, fecha_hora_consulta_utc FROM monitor_log)
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
