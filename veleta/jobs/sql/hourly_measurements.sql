SELECT ciudad, fecha_hora_consulta_utc::DATE AS event_date,
       hour(fecha_hora_consulta_utc)::INT AS hora, count(*) AS conteo,
       list({'temperatura': temperatura, 'humedad': humedad, 'fecha_hora': fecha_hora_consulta_utc}
            ORDER BY batch_id, obs_id) AS mediciones
FROM monitor_log GROUP BY ALL
