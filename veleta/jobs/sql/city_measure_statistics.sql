-- uses: measure_values
SELECT ciudad, measure, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM measure_values GROUP BY ciudad, measure
