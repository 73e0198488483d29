-- uses: local_history
SELECT obs_id, batch_id, ciudad, fecha_hora_consulta_utc, in_daytime, measure, x
FROM local_history UNPIVOT INCLUDE NULLS (x FOR measure IN (
    temperatura, sensacion_termica, temp_min, temp_max, humedad, presion, viento_velocidad,
    nubes_porcentaje))
