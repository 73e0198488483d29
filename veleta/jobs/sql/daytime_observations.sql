-- uses: local_history
SELECT obs_id, ciudad, temperatura, humedad, fecha_hora_consulta_utc, local_time AS fecha_hora_local,
       hour(fecha_hora_consulta_utc)::INT AS hora_del_dia_utc,
       hour(local_time)::INT AS hora_del_dia_local
FROM local_history WHERE in_daytime
