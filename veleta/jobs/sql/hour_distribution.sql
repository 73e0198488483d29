-- uses: local_history
SELECT clock, hour(t)::INT AS hora, count(*) AS n_rows
FROM local_history UNPIVOT (t FOR clock IN (fecha_hora_consulta_utc AS "utc", local_time AS "local"))
GROUP BY clock, hora
