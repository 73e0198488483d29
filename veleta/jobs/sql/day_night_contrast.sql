-- uses: local_history
SELECT ciudad, count(*) FILTER (by_day) AS n_day, count(*) FILTER (NOT by_day) AS n_night,
       avg(temperatura) FILTER (by_day) AS temperatura_day,
       avg(temperatura) FILTER (NOT by_day) AS temperatura_night,
       avg(humedad) FILTER (by_day) AS humedad_day, avg(humedad) FILTER (NOT by_day) AS humedad_night
FROM local_history WHERE local_time IS NOT NULL GROUP BY ciudad
