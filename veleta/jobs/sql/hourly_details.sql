SELECT hour(fecha_hora_consulta_utc)::INT AS hora,
       row_number() OVER (PARTITION BY hora ORDER BY batch_id, obs_id) AS pos,
       obs_id, temperatura, humedad, fecha_hora_consulta_utc AS fecha_hora
FROM monitor_log
