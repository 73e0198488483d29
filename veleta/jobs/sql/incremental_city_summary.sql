-- uses: usable, history
SELECT ciudad, count(*) AS n_rows, avg(temperatura) AS temperatura_media,
       min(temperatura) AS temperatura_minima, max(temperatura) AS temperatura_maxima,
       avg(humedad) AS humedad_media, stddev_samp(humedad) AS humedad_std
FROM (SELECT ciudad, temperatura, humedad FROM history
      UNION ALL
      SELECT ciudad, temperatura, humedad FROM usable WHERE obs_id = first_id_in_batch)
GROUP BY ciudad
