SELECT ciudad, hour(local_time)::INT AS hora_del_dia_local, count(*) AS conteo,
       count(DISTINCT local_time::DATE) AS n_days, avg(temperatura) AS temperatura_promedio,
       avg(humedad) AS humedad_promedio, avg(viento_velocidad) AS viento_promedio
FROM (SELECT *, fecha_hora_consulta_utc - INTERVAL 5 HOUR AS local_time FROM monitor_log)
WHERE ciudad IS NOT NULL AND local_time IS NOT NULL GROUP BY ALL
