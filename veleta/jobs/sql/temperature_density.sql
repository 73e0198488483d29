WITH grid AS (
    SELECT unnest(range(200))::INT AS point, count(*) AS n, min(temperatura) AS low,
           max(temperatura) - min(temperatura) AS span,
           stddev_samp(temperatura) * pow(count(*), -0.2) AS bandwidth
    FROM weather_history HAVING min(temperatura) < max(temperatura)),
curve AS (
    SELECT *, (SELECT avg(exp(-pow((low + point * span / 199 - temperatura) / bandwidth, 2) / 2))
               FROM weather_history) / (bandwidth * sqrt(2 * pi())) AS density
    FROM grid)
SELECT point, low + point * span / 199 AS temperatura, bandwidth, density,
       density * n * span / 5 AS scaled_count
FROM curve
