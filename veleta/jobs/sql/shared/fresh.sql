-- uses: ingested
SELECT min(obs_id) AS obs_id, arg_min(batch_id, obs_id) AS batch_id,
       * EXCLUDE (obs_id, batch_id, city_query)
FROM ingested
WHERE ciudad IS NOT NULL AND temperatura IS NOT NULL AND descripcion_clima IS NOT NULL
GROUP BY ALL
