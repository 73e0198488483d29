-- uses: history
SELECT ciudad, (t - INTERVAL 5 HOUR)::DATE AS local_date, count(*) AS n_readings,
       avg(temperatura) AS temperatura_media, min(temperatura) AS temperatura_minima,
       max(temperatura) AS temperatura_maxima, avg(humedad) AS humedad_media,
       avg(viento_velocidad) AS velocidad_viento_promedio, avg(presion) AS presion_promedio
FROM (SELECT DISTINCT ciudad, fecha_hora_consulta_utc AS t, temperatura, humedad, presion,
             viento_velocidad
      FROM (FROM history UNION ALL BY NAME FROM monitor_log))
WHERE ciudad IS NOT NULL AND t IS NOT NULL AND temperatura IS NOT NULL
GROUP BY ciudad, local_date
