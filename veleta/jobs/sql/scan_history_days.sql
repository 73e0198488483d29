-- uses: history
SELECT obs_id, ciudad, viento_velocidad, presion, fecha_hora_consulta_utc, timestamp_insercion
FROM history WHERE fecha_hora_consulta_utc::DATE BETWEEN '2024-02-24' AND '2024-03-01'
