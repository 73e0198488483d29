-- uses: snapshot, extremes
SELECT extreme, obs_id, ciudad, x AS measure_value
FROM snapshot UNPIVOT (x FOR measure IN (temperatura, humedad)) JOIN extremes USING (measure)
WHERE extreme <> 'least_humid'
QUALIFY row_number() OVER (PARTITION BY extreme ORDER BY x * sign, batch_id, obs_id) = 1
