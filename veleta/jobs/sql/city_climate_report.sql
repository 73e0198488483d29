-- uses: cleaned
SELECT ciudad, printf('%.0f', COLUMNS(* EXCLUDE ciudad) * 100)::DOUBLE / 100
FROM (SELECT ciudad, sum(round(temperatura * 1e6)) / (count(*) * 1e6) AS temperatura_media,
             min(temperatura) AS temperatura_minima, max(temperatura) AS temperatura_maxima,
             sum(round(humedad * 1e6)) / (count(humedad) * 1e6) AS humedad_media,
             round(stddev_samp(humedad), 10) AS humedad_std
      FROM cleaned GROUP BY ciudad)
