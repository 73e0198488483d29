-- uses: extremes
SELECT extreme, obs_id, ciudad, x AS measure_value, fecha_hora_consulta_utc
FROM monitor_log UNPIVOT (x FOR measure IN (temperatura, humedad, viento_velocidad, presion))
JOIN extremes USING (measure)
QUALIFY row_number() OVER (PARTITION BY extreme ORDER BY x * sign, batch_id, obs_id) = 1
