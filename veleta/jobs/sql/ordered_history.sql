-- uses: history
SELECT row_number() OVER (ORDER BY fecha_hora_consulta_utc NULLS FIRST, batch_id, obs_id) AS pos,
       obs_id, ciudad, temperatura, humedad, fecha_hora_consulta_utc
FROM history
