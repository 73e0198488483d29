-- uses: cleaned
SELECT fecha_hora_consulta_utc::DATE AS event_date,
       count(*) FILTER (NOT appended) AS rows_before, count(*) FILTER (appended) AS rows_appended,
       count(*) AS rows_after, max(timestamp_insercion) AS last_insertion
FROM (SELECT fecha_hora_consulta_utc, timestamp_insercion, false AS appended FROM weather_history
      UNION ALL
      SELECT fecha_hora_consulta_utc, TIMESTAMP '2024-04-01', true FROM cleaned)
GROUP BY event_date
