SELECT DISTINCT ciudad, fecha_hora_consulta_utc, humedad
FROM monitor_log WHERE humedad > 75 AND ciudad IS NOT NULL AND fecha_hora_consulta_utc IS NOT NULL
