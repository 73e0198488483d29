-- uses: history, snapshot
WITH analysed AS (
    SELECT *, coalesce(hour(fecha_hora_consulta_utc - INTERVAL 5 HOUR) BETWEEN 8 AND 18, false) AS by_day
    FROM (SELECT * EXCLUDE timestamp_insercion FROM history
          UNION ALL
          SELECT * FROM snapshot WHERE NOT EXISTS (FROM history))
    QUALIFY by_day OR NOT bool_or(by_day) OVER ())
SELECT ciudad, printf('%.0f', COLUMNS(* EXCLUDE ciudad) * 100)::DOUBLE / 100
FROM (SELECT ciudad, sum(round(temperatura * 1e6)) / (count(*) * 1e6) AS temperatura_promedio,
             min(temperatura) AS temperatura_minima, max(temperatura) AS temperatura_maxima,
             sum(round(humedad * 1e6)) / (count(humedad) * 1e6) AS humedad_promedio,
             min(humedad) AS humedad_minima, max(humedad) AS humedad_maxima
      FROM analysed GROUP BY ciudad)
