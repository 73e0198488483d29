SELECT ciudad, count(*) AS n_rows, avg(temperatura) AS temperatura_media,
       min(temperatura) AS temperatura_minima, max(temperatura) AS temperatura_maxima,
       avg(humedad) AS humedad_media, stddev_samp(humedad) AS humedad_std,
       avg(viento_velocidad) AS velocidad_viento_promedio, avg(presion) AS presion_promedio
FROM monitor_log WHERE ciudad IS NOT NULL GROUP BY ciudad
