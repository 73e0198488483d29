-- uses: payloads
SELECT DISTINCT session_id, tick, ciudad, temperatura, humedad, presion, viento_velocidad,
       descripcion_clima, fecha_hora_consulta_utc, polled_at AS timestamp_ingestion
FROM monitor_polls JOIN payloads USING (body)
WHERE http_status BETWEEN 200 AND 299 AND is_reading
