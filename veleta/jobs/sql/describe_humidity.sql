-- uses: history
SELECT count(humedad) AS n_values, avg(humedad) AS mean, stddev_samp(humedad) AS std,
       min(humedad) AS minimum, quantile_cont(humedad, 0.25) AS q25,
       quantile_cont(humedad, 0.5) AS q50, quantile_cont(humedad, 0.75) AS q75, max(humedad) AS maximum
FROM history
