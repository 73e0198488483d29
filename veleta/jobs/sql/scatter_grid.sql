-- uses: history
SELECT floor(temperatura)::BIGINT AS temperatura_from,
       floor(floor(humedad) / 5)::BIGINT * 5 AS humedad_from,
       count(*) AS n_points, count(DISTINCT ciudad) AS n_cities
FROM history WHERE humedad IS NOT NULL GROUP BY ALL
