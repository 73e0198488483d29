-- uses: history
WITH fits AS (
    SELECT ciudad, count(*) AS n_points, min(x) < max(x) AS x_varies, min(y) < max(y) AS y_varies,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
    FROM (SELECT ciudad, temperatura AS x, humedad AS y FROM history WHERE humedad IS NOT NULL)
    GROUP BY ciudad)
SELECT ciudad, n_points, CASE WHEN x_varies THEN slope END AS slope,
       CASE WHEN x_varies THEN intercept END AS intercept,
       CASE WHEN x_varies AND y_varies THEN r_squared END AS r_squared
FROM fits
